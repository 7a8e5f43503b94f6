-- uses: loaded_performance, standing_prices
SELECT r.amfi_code, period_end_date, returns_1y_pct AS reported_pct, s.nav AS start_nav, e.nav AS end_nav,
    100 * (e.nav / s.nav - 1) AS implied_pct,
    abs(200 * (e.ticks - s.ticks) - 2 * written_return * s.ticks) > s.ticks AS is_mismatch
FROM loaded_performance r
LEFT JOIN standing_prices s ON s.amfi_code = r.amfi_code AND s.day = period_end_date - INTERVAL 1 YEAR
LEFT JOIN standing_prices e ON e.amfi_code = r.amfi_code AND e.day = period_end_date
