-- uses: loaded_transactions
SELECT transaction_key, transaction_id, investor_id, fund_key, date_key, transaction_type, amount, kyc_status, state
FROM loaded_transactions
