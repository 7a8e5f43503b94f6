-- uses: missing_tokens
WITH lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM branch_csv_lines
    WHERE NOT regexp_full_match(line_text, ' *')
), terminated AS (
    SELECT *, if(is_header AND starts_with(line_text, chr(65279)), line_text[2:], line_text) || ',' AS text FROM lines
), split AS (
    SELECT file_name, line_no, is_header, CASE WHEN regexp_full_match(text, '(("([^"]|"")*"|[^",]*),)+') THEN [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(text, '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
    FROM terminated
), records AS (
    SELECT r.file_name, r.line_no, h.fields AS names,
        CASE WHEN len(r.fields) <= len(h.fields)
             THEN [if(list_contains(tokens, f), NULL, f) FOR f IN r.fields] END AS fields
    FROM (SELECT *, (SELECT list(token) FROM missing_tokens) AS tokens FROM split WHERE NOT is_header) r
    JOIN split h ON h.file_name = r.file_name AND h.is_header
)
SELECT file_name, line_no,
    fields[list_position(names, 'transaction_id')] AS transaction_id,
    fields[list_position(names, 'investor_id')] AS investor_id,
    fields[list_position(names, 'amfi_code')] AS amfi_code,
    fields[list_position(names, 'transaction_type')] AS transaction_type,
    fields[list_position(names, 'amount')] AS amount,
    fields[list_position(names, 'transaction_date')] AS transaction_date,
    fields[list_position(names, 'kyc_status')] AS kyc_status,
    fields[list_position(names, 'state')] AS state,
    fields IS NULL AS is_malformed
FROM records
