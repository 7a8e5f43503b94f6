-- uses: loaded_transactions, loaded_prices
-- Transactions with their price, and their units as whole ten-thousandths (parts).
WITH next_prices AS (
    SELECT amfi_code, nav_date - wait::INTEGER AS transaction_date, min(nav_date) AS price_date,
        arg_min(ticks, nav_date) AS ticks
    FROM (SELECT *, unnest(range(8)) AS wait FROM loaded_prices)
    GROUP BY ALL
)
SELECT *, (floor(rupees * 200000000)::HUGEINT // ticks + 1) // 2 AS parts
FROM loaded_transactions LEFT JOIN next_prices USING (amfi_code, transaction_date)
