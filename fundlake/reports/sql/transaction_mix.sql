-- uses: loaded_transactions
-- Whole numbers, in units of the tenth decimal place, make the rounding exact.
WITH types AS (
    SELECT transaction_type, count(*) AS num_txns, sum(rupees) AS total, (sum(rupees) * 10000000000)::HUGEINT AS n
    FROM loaded_transactions
    GROUP BY ALL
)
SELECT transaction_type, num_txns, ((20000 * num_txns // sum(num_txns) OVER () + 1) // 2) / 1e2 AS pct_of_txns,
    round(total, 2)::DOUBLE AS total_value, ((20000 * n // sum(n) OVER () + 1) // 2) / 1e2 AS pct_of_value
FROM types
