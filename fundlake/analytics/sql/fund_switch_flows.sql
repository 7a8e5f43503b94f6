-- uses: loaded_transactions
WITH moves AS (
    SELECT DISTINCT ON (buy.transaction_id)
        sell.amfi_code AS from_code, buy.amfi_code AS to_code, investor_id, buy.rupees
    FROM loaded_transactions buy JOIN loaded_transactions sell USING (investor_id)
    WHERE buy.transaction_type = 'Lumpsum' AND NOT sell.is_purchase
        AND buy.transaction_date - sell.transaction_date BETWEEN 0 AND 3
    ORDER BY sell.transaction_date DESC, sell.transaction_key DESC
)
SELECT from_code, to_code, count(*) AS switches, count(DISTINCT investor_id) AS investors,
    sum(rupees)::DOUBLE AS switched_amount
FROM moves
WHERE from_code <> to_code
GROUP BY ALL
