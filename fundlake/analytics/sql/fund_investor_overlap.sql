-- uses: fund_stakes
SELECT a.amfi_code AS code_a, b.amfi_code AS code_b, a.buyers AS buyers_a, b.buyers AS buyers_b,
    count(*) AS shared_buyers, count(*) / (a.buyers + b.buyers - count(*)) AS jaccard
FROM fund_stakes a JOIN fund_stakes b ON a.investor_id = b.investor_id AND a.amfi_code < b.amfi_code
GROUP BY a.amfi_code, b.amfi_code, a.buyers, b.buyers
HAVING count(*) >= 2
