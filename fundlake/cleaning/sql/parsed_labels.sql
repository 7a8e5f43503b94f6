-- Every label text, trimmed and in lower case, with the transaction type or KYC status it stands for.
WITH texts(text) AS (
    SELECT transaction_type FROM investor_transactions
    UNION SELECT kyc_status FROM investor_transactions
    UNION SELECT change_type FROM nav_corrections
), normalized AS (
    -- DuckDB lowers the dotted capital I (304) to a plain i, which Unicode does not.
    SELECT text,
        lower(replace(regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), chr(304), '?')) AS word
    FROM texts
)
SELECT text, word,
    CASE WHEN word IN ('sip', 's.i.p.') THEN 'SIP'
         WHEN word IN ('lumpsum', 'lump sum') THEN 'Lumpsum'
         WHEN word IN ('redemption', 'redeem') THEN 'Redemption' END AS as_type,
    CASE WHEN word IN ('verified', 'kyc verified') THEN 'Verified'
         WHEN word = 'pending' THEN 'Pending'
         WHEN word = 'rejected' THEN 'Rejected' END AS as_status
FROM normalized
