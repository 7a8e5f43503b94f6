-- uses: traced_rows
WITH keyed AS (
    SELECT * FROM traced_rows
    WHERE feed <> 'investor_transactions' AND amfi_code IS NOT NULL AND record_date IS NOT NULL
    UNION ALL
    SELECT * REPLACE (NULL AS amfi_code, NULL AS record_date) FROM traced_rows WHERE transaction_id IS NOT NULL
)
SELECT feed, transaction_id, amfi_code, record_date, count(*) AS copies, count(DISTINCT measure) AS distinct_values,
    min(feed_pos) AS first_pos, max(feed_pos) AS last_pos, min(feed_pos) FILTER (reason IS NULL) AS kept_pos
FROM keyed
GROUP BY ALL
HAVING count(*) > 1
