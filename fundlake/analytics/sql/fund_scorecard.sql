-- uses: loaded_prices, loaded_transactions, loaded_assets
WITH price AS (
    SELECT DISTINCT ON (amfi_code) amfi_code, nav_date, nav FROM loaded_prices ORDER BY nav_date DESC
), size AS (
    SELECT DISTINCT ON (amfi_code) amfi_code, period_end_date AS aum_date, aum_cr
    FROM loaded_assets
    ORDER BY period_end_date DESC
), report AS (
    SELECT DISTINCT ON (amfi_code) amfi_code, period_end_date AS performance_date, returns_1y_pct, expense_ratio_pct
    FROM loaded_performance
    ORDER BY period_end_date DESC
), activity AS (
    SELECT amfi_code, count(transaction_id) AS transactions, count(DISTINCT investor_id) AS investors,
        coalesce(sum(inflow), 0)::DOUBLE AS net_flow
    FROM fund_master LEFT JOIN loaded_transactions USING (amfi_code)
    GROUP BY ALL
)
SELECT *
FROM (SELECT amfi_code, scheme_name FROM fund_master)
LEFT JOIN price USING (amfi_code)
LEFT JOIN size USING (amfi_code)
LEFT JOIN report USING (amfi_code)
JOIN activity USING (amfi_code)
