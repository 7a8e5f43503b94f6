-- uses: loaded_prices
SELECT amfi_code, nav_date, nav, lag(nav_date) OVER w AS prev_date, lag(nav) OVER w AS prev_nav,
    CASE WHEN nav_date - lag(nav_date) OVER w <= 5 THEN nav / lag(nav) OVER w - 1 END AS daily_return
FROM loaded_prices
WINDOW w AS (PARTITION BY amfi_code ORDER BY nav_date)
