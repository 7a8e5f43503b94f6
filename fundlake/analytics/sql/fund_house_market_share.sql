-- uses: loaded_assets
WITH houses AS (
    SELECT fund_house, month_start, count(*) AS funds, sum(crores) AS size
    FROM (SELECT DISTINCT ON (amfi_code, month_start) * FROM loaded_assets ORDER BY period_end_date DESC)
    GROUP BY ALL
)
SELECT fund_house, month_start, funds, size::DOUBLE AS aum_cr,
    100 * size::DOUBLE / sum(size) OVER (PARTITION BY month_start) AS share_pct,
    (rank() OVER (PARTITION BY month_start ORDER BY size DESC))::INTEGER AS house_rank,
    100 * (size - lag(size) OVER w)::DOUBLE / lag(size) OVER w AS growth_pct
FROM houses
WINDOW w AS (PARTITION BY fund_house ORDER BY month_start)
