-- uses: missing_tokens, parsed_dates, parsed_numbers, parsed_labels
-- Every raw transaction, typed, with the reason it is dropped for, if any.
WITH typed AS (
    SELECT feed_pos, received_at, amfi_code, t.as_type AS transaction_type, k.as_status AS kyc_status,
        d.value AS transaction_date, n.value AS amount, n.written AS rupees,
        CASE WHEN transaction_id NOT IN (FROM missing_tokens) THEN transaction_id END AS transaction_id,
        CASE WHEN investor_id NOT IN (FROM missing_tokens) THEN investor_id END AS investor_id,
        CASE WHEN state NOT IN (FROM missing_tokens) THEN state END AS state,
        CASE WHEN t.as_type IS NULL THEN 'unmapped_type'
             WHEN k.as_status IS NULL THEN 'unmapped_kyc'
             WHEN d.value IS NULL THEN 'bad_date'
             WHEN n.value <= 0 THEN 'non_positive'
             WHEN n.value IS NULL THEN 'no_amount' END AS fault
    FROM investor_transactions r
    LEFT JOIN parsed_labels t ON t.text = r.transaction_type
    LEFT JOIN parsed_labels k ON k.text = r.kyc_status
    LEFT JOIN parsed_dates d ON d.text = r.transaction_date
    LEFT JOIN parsed_numbers n ON n.text = r.amount
), placed AS (
    SELECT *, min(feed_pos) FILTER (fault IS NULL) OVER (PARTITION BY transaction_id) AS first_pos FROM typed
)
SELECT *, coalesce(fault, CASE WHEN feed_pos > first_pos THEN 'duplicate' END) AS reason FROM placed
