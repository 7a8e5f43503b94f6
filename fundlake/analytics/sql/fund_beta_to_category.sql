-- uses: category_nav_index
WITH pairs AS (
    SELECT amfi_code, r.category, daily_return AS own, median_return AS peers
    FROM known_daily_returns r
    JOIN category_nav_index i ON i.category IS NOT DISTINCT FROM r.category AND i.nav_date = r.nav_date
)
SELECT amfi_code, category, count(*) AS return_days,
    CASE WHEN min(peers) < max(peers) THEN regr_slope(own, peers) END AS beta,
    CASE WHEN min(peers) < max(peers) AND min(own) < max(own) THEN corr(own, peers) END AS correlation,
    avg(own - peers) * 252 AS excess_return, stddev_samp(own - peers) * sqrt(252) AS tracking_error
FROM pairs
GROUP BY ALL
HAVING count(*) >= 20
