-- uses: loaded_prices
-- For each fund and day, its latest price of that day or the seven before.
SELECT amfi_code, nav_date + age::INTEGER AS day, arg_max(nav, nav_date) AS nav, arg_max(ticks, nav_date) AS ticks
FROM (SELECT *, unnest(range(8)) AS age FROM loaded_prices)
GROUP BY ALL
