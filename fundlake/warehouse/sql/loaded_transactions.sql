-- uses: traced_transactions, loaded_funds
SELECT row_number() OVER (ORDER BY feed_pos) AS transaction_key, *,
    strftime(transaction_date, '%Y%m%d')::INTEGER AS date_key,
    date_trunc('month', transaction_date)::DATE AS month_start,
    transaction_type <> 'Redemption' AS is_purchase,
    if(transaction_type = 'Redemption', -rupees, rupees) AS inflow
FROM traced_transactions JOIN loaded_funds USING (amfi_code)
WHERE reason IS NULL AND transaction_id IS NOT NULL AND investor_id IS NOT NULL
