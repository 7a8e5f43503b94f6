-- uses: traced_rows, missing_tokens
WITH transactions AS (
    SELECT 'raw' AS stage, j.* REPLACE (
        if(r.transaction_type IN (FROM missing_tokens), NULL, r.transaction_type) AS transaction_type,
        if(r.kyc_status IN (FROM missing_tokens), NULL, r.kyc_status) AS kyc_status
    )
    FROM traced_transactions j JOIN investor_transactions r USING (feed_pos)
    UNION ALL SELECT 'clean', * FROM traced_transactions WHERE reason IS NULL
), series(stage, feed, amfi_code, record_date, measure) AS (
    SELECT 'raw', feed, amfi_code, record_date, measure FROM traced_rows WHERE feed <> 'investor_transactions'
    UNION ALL SELECT 'clean', 'nav_history', amfi_code, nav_date, nav FROM traced_prices WHERE reason IS NULL
    UNION ALL SELECT 'clean', 'scheme_performance', amfi_code, period_end_date, aum_cr
    FROM traced_performance WHERE reason IS NULL
), outcomes(stage, feed, broken) AS (
    SELECT stage, feed, [
        amfi_code IS NULL OR record_date IS NULL OR measure IS NULL,
        measure <= 0,
        amfi_code IS NOT NULL AND amfi_code NOT IN (SELECT amfi_code FROM fund_master),
        amfi_code IS NOT NULL AND record_date IS NOT NULL
            AND row_number() OVER (PARTITION BY stage, feed, amfi_code, record_date) > 1
    ]
    FROM series
    UNION ALL
    SELECT stage, 'investor_transactions', [
        amfi_code IS NULL OR transaction_date IS NULL OR amount IS NULL
            OR transaction_id || investor_id || transaction_type || kyc_status IS NULL,
        amount <= 0,
        amfi_code IS NOT NULL AND amfi_code NOT IN (SELECT amfi_code FROM fund_master),
        transaction_id IS NOT NULL AND row_number() OVER (PARTITION BY stage, transaction_id) > 1,
        transaction_type NOT IN ('SIP', 'Lumpsum', 'Redemption'),
        kyc_status NOT IN ('Verified', 'Pending', 'Rejected')
    ]
    FROM transactions
    UNION ALL
    SELECT unnest(['raw', 'clean']), feed, []
    FROM unnest(['nav_history', 'investor_transactions', 'scheme_performance']) AS feeds(feed)
), named AS (
    SELECT stage, feed, unnest(broken) AS is_broken,
        unnest(['not_null', 'positive', 'known_fund', 'unique', 'type_allowed', 'kyc_allowed']) AS rule
    FROM outcomes
)
SELECT stage, feed, rule, count(*) FILTER (is_broken) AS violations
FROM named
WHERE feed = 'investor_transactions' OR rule NOT LIKE '%allowed'
GROUP BY ALL
