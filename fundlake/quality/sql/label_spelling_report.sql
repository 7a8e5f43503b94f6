-- uses: missing_tokens, parsed_labels
WITH labels AS (
    SELECT feed_pos, unnest(['transaction_type', 'kyc_status']) AS column_name,
        unnest([transaction_type, kyc_status]) AS text
    FROM investor_transactions
)
SELECT column_name, if(token IS NULL, text, NULL) AS raw_value,
    if(column_name = 'kyc_status', as_status, as_type) AS standard_value,
    count(*) AS row_count, min(feed_pos) AS first_pos
FROM labels LEFT JOIN parsed_labels USING (text) LEFT JOIN missing_tokens ON token = text
GROUP BY ALL
