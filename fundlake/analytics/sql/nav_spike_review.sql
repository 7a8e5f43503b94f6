-- uses: loaded_prices
WITH flanked AS (
    SELECT *, lag(ticks) OVER w AS earlier, lead(ticks) OVER w AS later
    FROM loaded_prices
    WINDOW w AS (PARTITION BY amfi_code ORDER BY nav_date)
)
SELECT amfi_code, nav_date, nav, earlier / 1e4 AS prev_nav, later / 1e4 AS next_nav,
    if(ticks > earlier, 'up', 'down') AS direction, nav / ((prev_nav + next_nav) / 2) AS ratio
FROM flanked
WHERE (5 * ticks > 6 * earlier AND 5 * ticks > 6 * later) OR (5 * ticks < 4 * earlier AND 5 * ticks < 4 * later)
