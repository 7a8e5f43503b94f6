-- uses: loaded_assets, loaded_transactions, standing_prices
WITH steps AS (
    SELECT amfi_code, period_end_date AS aum_date, lag(period_end_date) OVER w AS prev_date,
        (crores - lag(crores) OVER w)::DOUBLE AS aum_change_cr, lag(aum_cr) OVER w AS prev_size
    FROM loaded_assets
    WINDOW w AS (PARTITION BY amfi_code ORDER BY period_end_date)
)
SELECT a.amfi_code, aum_date, prev_date, aum_change_cr, prev_size * (e.nav / s.nav - 1) AS market_effect_cr,
    aum_change_cr - market_effect_cr AS implied_flow_cr,
    (
        SELECT coalesce(sum(inflow), 0)::DOUBLE / 1e7 FROM loaded_transactions t
        WHERE t.amfi_code = a.amfi_code AND transaction_date > prev_date AND transaction_date <= aum_date
    ) AS recorded_flow_cr
FROM steps a
LEFT JOIN standing_prices s ON s.amfi_code = a.amfi_code AND s.day = prev_date
LEFT JOIN standing_prices e ON e.amfi_code = a.amfi_code AND e.day = aum_date
WHERE prev_date IS NOT NULL
