-- uses: loaded_transactions
SELECT grouping(state, category, year)::INTEGER AS total_level, state, category, year, count(*) AS transactions,
    count(DISTINCT investor_id) AS investors, sum(rupees)::DOUBLE AS gross_amount,
    sum(if(kyc_status = 'Verified', 0, rupees))::DOUBLE AS unverified_amount
FROM (SELECT *, year(transaction_date)::INTEGER AS year FROM loaded_transactions)
GROUP BY CUBE (state, category, year)
HAVING count(*) > 0
