-- uses: loaded_prices
WITH days AS (
    SELECT amfi_code, unnest(generate_series(min(nav_date), max(nav_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM loaded_prices
    GROUP BY amfi_code
)
SELECT d.amfi_code, calendar_date, nav, nav_date AS priced_on, nav_date < calendar_date AS is_carried
FROM days d ASOF JOIN loaded_prices p ON p.amfi_code = d.amfi_code AND nav_date <= calendar_date
