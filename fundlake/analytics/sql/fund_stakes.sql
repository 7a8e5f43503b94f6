-- uses: loaded_transactions
-- What each investor has paid into each fund.
SELECT amfi_code, investor_id, sum(rupees) AS stake, count(*) OVER (PARTITION BY amfi_code) AS buyers
FROM loaded_transactions
WHERE is_purchase
GROUP BY amfi_code, investor_id
