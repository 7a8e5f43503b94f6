-- uses: traced_prices, traced_transactions, traced_performance
-- What the raw rows of the three feeds have in common.
SELECT 'nav_history' AS feed, feed_pos, received_at, NULL::VARCHAR AS transaction_id, amfi_code,
    nav_date AS record_date, sent_nav AS measure, first_pos, reason
FROM traced_prices
UNION ALL
SELECT 'investor_transactions', feed_pos, received_at, transaction_id, amfi_code,
    transaction_date, amount, first_pos, reason
FROM traced_transactions
UNION ALL
SELECT 'scheme_performance', feed_pos, received_at, NULL, amfi_code, period_end_date, aum_cr, first_pos, reason
FROM traced_performance
