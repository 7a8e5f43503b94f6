-- uses: loaded_transactions
WITH states AS (SELECT state, count(*) AS n, sum(rupees) AS total FROM loaded_transactions GROUP BY ALL)
SELECT state, n AS num_transactions, round(total, 2)::DOUBLE AS total_amount,
    ((floor(total * 200)::HUGEINT + n) // (2 * n)) / 1e2 AS avg_amount
FROM states
