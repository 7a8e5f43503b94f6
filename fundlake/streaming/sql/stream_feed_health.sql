-- uses: traced_rows
SELECT feed, received_at::DATE AS received_on, count(*) AS row_count, count(*) - count(record_date) AS bad_date_rows,
    count(*) FILTER (coalesce(measure, 0) <= 0) AS bad_value_rows,
    count(*) FILTER (received_at::DATE - record_date > 7) AS late_rows,
    max(received_at::DATE - record_date)::INTEGER AS max_delay_days
FROM traced_rows
GROUP BY ALL
