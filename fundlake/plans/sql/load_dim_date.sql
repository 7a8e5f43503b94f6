-- uses: traced_rows
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS full_date, year(d)::INTEGER AS year,
    quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month, monthname(d) AS month_name, day(d)::INTEGER AS day,
    dayname(d) AS day_of_week, (isodow(d) >= 6)::INTEGER AS is_weekend, (d = last_day(d))::INTEGER AS is_month_end
FROM (SELECT DISTINCT record_date AS d FROM traced_rows WHERE reason IS NULL)
