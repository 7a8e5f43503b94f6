-- uses: fund_stakes
SELECT amfi_code, count(*) AS investors, sum(stake)::DOUBLE AS purchases, median(stake)::DOUBLE AS median_stake,
    list_sum(list(stake ORDER BY stake DESC)[1:10]) / sum(stake) AS top_ten_share,
    sum(stake::DOUBLE ** 2) / sum(stake)::DOUBLE ** 2 AS hhi
FROM fund_stakes
GROUP BY ALL
