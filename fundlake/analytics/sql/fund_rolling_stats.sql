-- uses: fund_daily_returns
SELECT amfi_code, nav_date, avg(nav) OVER short AS avg_nav_30d,
    stddev_samp(daily_return) OVER short * sqrt(252) AS volatility_30d,
    max(nav) OVER long AS high_365d, min(nav) OVER long AS low_365d
FROM fund_daily_returns
WINDOW short AS (PARTITION BY amfi_code ORDER BY nav_date RANGE INTERVAL 29 DAYS PRECEDING),
    long AS (PARTITION BY amfi_code ORDER BY nav_date RANGE INTERVAL 364 DAYS PRECEDING)
