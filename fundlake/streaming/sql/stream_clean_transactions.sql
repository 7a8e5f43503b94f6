-- uses: traced_transactions
SELECT transaction_id, investor_id, amfi_code, transaction_type, amount, transaction_date, kyc_status, state, feed_pos
FROM traced_transactions
WHERE reason IS NULL
