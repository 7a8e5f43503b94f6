-- uses: loaded_prices
WITH months AS (
    SELECT amfi_code, month_start, count(*) AS nav_days, arg_min(nav, nav_date) AS open_nav, max(nav) AS high_nav,
        min(nav) AS low_nav, arg_max(nav, nav_date) AS close_nav, sum(ticks) / (1e4 * count(*)) AS avg_nav
    FROM loaded_prices
    GROUP BY ALL
)
SELECT this.*, this.close_nav / prior.close_nav - 1 AS monthly_return
FROM months this
LEFT JOIN months prior ON prior.amfi_code = this.amfi_code AND prior.month_start = this.month_start - INTERVAL 1 MONTH
