-- uses: loaded_transactions
SELECT state, kyc_status, count(*) AS num_investors_txns FROM loaded_transactions GROUP BY ALL
