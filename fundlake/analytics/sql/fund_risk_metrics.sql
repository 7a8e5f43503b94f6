-- uses: known_daily_returns
WITH funds AS (
    SELECT amfi_code, count(*) AS return_days, avg(daily_return) * 252 AS annual_return,
        stddev_samp(daily_return) * sqrt(252) AS volatility,
        list_sort(list(daily_return))[1:(count(*) + 19) // 20] AS worst
    FROM known_daily_returns
    GROUP BY ALL
)
SELECT amfi_code, return_days, annual_return, volatility, (annual_return - 0.06) / nullif(volatility, 0) AS sharpe,
    worst[-1] AS var_95, list_avg(worst) AS cvar_95
FROM funds
WHERE return_days >= 20
