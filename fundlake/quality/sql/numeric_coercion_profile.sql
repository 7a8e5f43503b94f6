-- uses: raw_cells, missing_tokens, parsed_numbers
SELECT feed, column_name, count(value) AS number_rows,
    (sum(weight) - count(text) + count(token))::BIGINT AS missing_rows,
    count(text) - count(token) - count(value) AS coerced_rows, count(*) FILTER (value <= 0) AS non_positive_rows,
    min(value) AS min_value, max(value) AS max_value
FROM raw_cells LEFT JOIN parsed_numbers USING (text) LEFT JOIN missing_tokens ON token = text
WHERE column_name IN ('nav', 'amount', 'aum_cr') OR column_name LIKE '%pct'
GROUP BY ALL
