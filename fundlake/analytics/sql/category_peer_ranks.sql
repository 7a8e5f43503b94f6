-- uses: loaded_performance
WITH months AS (
    SELECT DISTINCT ON (amfi_code, month_start) amfi_code, month_start, category, returns_1y_pct
    FROM loaded_performance
    WHERE NOT is_return_anomaly
    ORDER BY period_end_date DESC
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY category, month_start) AS peers,
        (rank() OVER (PARTITION BY category, month_start ORDER BY returns_1y_pct DESC))::INTEGER AS peer_rank
    FROM months
), quartiles AS (
    SELECT *, (4 * (peer_rank - 1) // peers + 1)::INTEGER AS quartile FROM ranked
)
SELECT this.*, prior.quartile AS prev_quartile
FROM quartiles this
LEFT JOIN quartiles prior
    ON prior.amfi_code = this.amfi_code AND prior.month_start = this.month_start - INTERVAL 1 MONTH
