-- uses: loaded_prices
WITH ends AS (
    SELECT amfi_code, scheme_name, arg_min(ticks, nav_date) AS opening, arg_max(ticks, nav_date) AS closing
    FROM loaded_prices
    GROUP BY ALL
)
SELECT scheme_name, opening / 1e4 AS start_nav, closing / 1e4 AS end_nav,
    sign(closing - opening) * ((20000 * abs(closing - opening) // opening + 1) // 2) / 1e2 AS pct_growth_over_period
FROM ends
