-- uses: loaded_transactions
WITH payments AS (
    SELECT *, month_start - to_months((dense_rank() OVER w)::INTEGER) AS streak
    FROM loaded_transactions
    WHERE transaction_type = 'SIP'
    WINDOW w AS (PARTITION BY investor_id, amfi_code ORDER BY month_start)
), streaks AS (
    SELECT investor_id, amfi_code, min(month_start) AS first_month, max(month_start) AS last_month,
        count(DISTINCT month_start)::INTEGER AS months, count(*) AS instalments, sum(rupees)::DOUBLE AS total_amount
    FROM payments
    GROUP BY investor_id, amfi_code, streak
)
SELECT *, CASE WHEN last_month < max(last_month) OVER (PARTITION BY investor_id, amfi_code) THEN 'resumed'
               WHEN last_month = max(last_month) OVER () THEN 'running'
               ELSE 'stopped' END AS status
FROM streaks
