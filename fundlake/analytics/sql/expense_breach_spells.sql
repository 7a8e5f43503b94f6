-- uses: loaded_performance
WITH runs AS (
    SELECT *, period_end_date = max(period_end_date) OVER (PARTITION BY amfi_code) AS is_latest,
        row_number() OVER (PARTITION BY amfi_code ORDER BY period_end_date)
        - row_number() OVER (PARTITION BY amfi_code, is_expense_ratio_out_of_range ORDER BY period_end_date) AS run
    FROM loaded_performance
)
SELECT amfi_code, min(period_end_date) AS first_date, max(period_end_date) AS last_date, count(*) AS reports,
    min(expense_ratio_pct) AS min_ratio_pct, max(expense_ratio_pct) AS max_ratio_pct, bool_or(is_latest) AS is_open
FROM runs
WHERE is_expense_ratio_out_of_range
GROUP BY amfi_code, run
