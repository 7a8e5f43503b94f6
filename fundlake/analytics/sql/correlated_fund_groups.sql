-- uses: house_fund_correlations
WITH RECURSIVE links AS (
    SELECT unnest([code_a, code_b]) AS here, unnest([code_b, code_a]) AS there
    FROM house_fund_correlations
    WHERE correlation >= 0.9
), reach(amfi_code, here) AS (
    SELECT amfi_code, amfi_code FROM fund_master
    UNION SELECT amfi_code, there FROM reach JOIN links USING (here)
)
SELECT amfi_code, min(here) AS group_code, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.here = amfi_code) AS links
FROM reach
GROUP BY amfi_code
