-- uses: traced_rows
WITH counts AS (
    SELECT amfi_code, count(*) FILTER (feed = 'nav_history') AS navs,
        count(*) FILTER (feed = 'investor_transactions') AS transactions,
        count(*) FILTER (feed = 'scheme_performance') AS reports
    FROM traced_rows
    WHERE reason IS NULL AND amfi_code IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT amfi_code, nav_date, nav_date - lag(nav_date) OVER (PARTITION BY amfi_code ORDER BY nav_date) AS gap,
        p.scheme_name <> m.scheme_name AS misnamed
    FROM traced_prices p LEFT JOIN fund_master m USING (amfi_code)
    WHERE reason IS NULL
), series AS (
    SELECT amfi_code, max(nav_date) AS last_nav_date, max(gap) AS gap, count(*) FILTER (misnamed) AS misnamed
    FROM gaps
    GROUP BY ALL
)
SELECT amfi_code, feed_pos IS NOT NULL AS in_master, coalesce(navs, 0) AS nav_rows,
    coalesce(transactions, 0) AS transaction_rows, coalesce(reports, 0) AS performance_rows, last_nav_date,
    gap::INTEGER AS longest_nav_gap_days, coalesce(misnamed, 0) AS name_mismatch_rows
FROM fund_master FULL JOIN (counts LEFT JOIN series USING (amfi_code)) USING (amfi_code)
