-- uses: traced_performance, loaded_funds
SELECT row_number() OVER (ORDER BY feed_pos) AS performance_key, *,
    strftime(period_end_date, '%Y%m%d')::INTEGER AS date_key,
    date_trunc('month', period_end_date)::DATE AS month_start
FROM traced_performance JOIN loaded_funds USING (amfi_code)
WHERE reason IS NULL
