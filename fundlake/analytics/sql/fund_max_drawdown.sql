-- uses: loaded_prices
WITH peaks AS (
    SELECT amfi_code, nav_date, ticks, max(ticks) OVER (PARTITION BY amfi_code ORDER BY nav_date) AS peak
    FROM loaded_prices
), troughs AS (
    SELECT amfi_code, 1 - ticks / peak AS max_drawdown, peak, if(ticks < peak, nav_date, NULL) AS trough_date
    FROM peaks
    QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY ticks / peak, nav_date) = 1
)
SELECT amfi_code, max_drawdown, min(nav_date) FILTER (ticks = peak AND nav_date < trough_date) AS peak_date,
    trough_date, min(nav_date) FILTER (ticks >= peak AND nav_date > trough_date) AS recovery_date
FROM troughs JOIN loaded_prices USING (amfi_code)
GROUP BY ALL
