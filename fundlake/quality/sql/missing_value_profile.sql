-- uses: raw_cells, missing_tokens
SELECT feed, column_name, sum(weight)::BIGINT AS total_rows, (sum(weight) - count(text))::BIGINT AS null_rows,
    count(token) AS token_rows, count(DISTINCT text) FILTER (token IS NULL) AS distinct_values
FROM raw_cells LEFT JOIN missing_tokens ON token = text
GROUP BY ALL
