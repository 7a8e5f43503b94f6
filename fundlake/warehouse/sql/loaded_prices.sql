-- uses: traced_prices, loaded_funds
SELECT row_number() OVER (ORDER BY amfi_code, nav_date) AS nav_key, f.*,
    strftime(nav_date, '%Y%m%d')::INTEGER AS date_key, date_trunc('month', nav_date)::DATE AS month_start,
    nav_date, nav, ticks
FROM traced_prices JOIN loaded_funds f USING (amfi_code)
WHERE reason IS NULL AND ticks > 0
