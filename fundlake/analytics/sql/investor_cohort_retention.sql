-- uses: loaded_transactions
WITH bought AS (
    SELECT investor_id, rupees, month_start, min(month_start) OVER (PARTITION BY investor_id) AS cohort_month,
        max(month_start) OVER () AS last_month
    FROM loaded_transactions
    WHERE is_purchase
), grid AS (
    SELECT cohort_month,
        unnest(generate_series(0, date_diff('month', cohort_month, last_month)))::INTEGER AS months_since,
        count(DISTINCT investor_id) AS cohort_size
    FROM bought
    GROUP BY cohort_month, last_month
)
SELECT g.*, count(DISTINCT investor_id) AS active_investors,
    100 * count(DISTINCT investor_id) / cohort_size AS retention_pct, coalesce(sum(rupees), 0)::DOUBLE AS purchases
FROM grid g
LEFT JOIN bought b ON b.cohort_month = g.cohort_month AND date_diff('month', b.cohort_month, month_start) = months_since
GROUP BY g.cohort_month, months_since, cohort_size
