-- uses: traced_prices, traced_transactions, traced_performance
WITH offered(table_name, amfi_code, broken) AS (
    SELECT 'fact_nav', amfi_code, CASE WHEN nav <= 0 THEN 'positive(nav)' END
    FROM traced_prices WHERE reason IS NULL
    UNION ALL
    SELECT 'fact_transactions', amfi_code,
        CASE WHEN transaction_id IS NULL THEN 'not_null(transaction_id)'
             WHEN investor_id IS NULL THEN 'not_null(investor_id)' END
    FROM traced_transactions WHERE reason IS NULL
    UNION ALL
    SELECT 'fact_performance', amfi_code, NULL FROM traced_performance WHERE reason IS NULL
    UNION ALL
    SELECT 'fact_aum', amfi_code,
        CASE WHEN aum_cr IS NULL THEN 'not_null(aum_cr)' WHEN aum_cr <= 0 THEN 'positive(aum_cr)' END
    FROM traced_performance WHERE reason IS NULL
)
SELECT table_name, if(feed_pos IS NULL, 'known_fund', coalesce(broken, 'loaded')) AS outcome,
    count(*) AS row_count, count(DISTINCT amfi_code) AS fund_codes
FROM offered LEFT JOIN fund_master USING (amfi_code)
GROUP BY ALL
