-- uses: known_daily_returns
SELECT category, nav_date, count(*) AS funds, median(daily_return) AS median_return,
    100 * product(1 + median(daily_return)) OVER (PARTITION BY category ORDER BY nav_date) AS index_level
FROM known_daily_returns
GROUP BY category, nav_date
