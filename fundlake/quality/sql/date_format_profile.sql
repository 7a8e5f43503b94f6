-- uses: raw_cells, missing_tokens, parsed_dates
SELECT feed,
    CASE WHEN text IS NULL OR token IS NOT NULL THEN 'missing'
         WHEN value IS NULL THEN 'invalid'
         WHEN contains(text, '/') THEN 'slashes'
         WHEN regexp_matches(text, '\d{4}-') THEN 'iso'
         ELSE 'dashes' END AS date_form,
    count(*) AS row_count, count(*) FILTER (day(value) <= 12 AND day(value) <> month(value)) AS swappable_rows,
    min(value) AS min_date, max(value) AS max_date
FROM raw_cells LEFT JOIN parsed_dates USING (text) LEFT JOIN missing_tokens ON token = text
WHERE column_name LIKE '%date' AND weight = 1
GROUP BY ALL
