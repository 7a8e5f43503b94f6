-- uses: loaded_prices
SELECT scheme_name, year(nav_date)::INTEGER AS year, month(nav_date)::INTEGER AS month,
    ((sum(ticks) + 50 * count(*)) // (100 * count(*))) / 1e2 AS avg_nav
FROM loaded_prices
GROUP BY ALL
