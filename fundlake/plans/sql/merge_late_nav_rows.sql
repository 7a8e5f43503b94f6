-- uses: traced_prices
WITH old_copies AS (
    SELECT amfi_code, nav_date, sent_ticks FROM traced_prices
    WHERE received_at < TIMESTAMP '2026-01-01' AND amfi_code IS NOT NULL AND nav_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY amfi_code, nav_date ORDER BY feed_pos) = 1
), old_state AS (
    SELECT amfi_code, nav_date, coalesce(
        last_value(sent_ticks IGNORE NULLS) OVER (PARTITION BY amfi_code ORDER BY nav_date),
        last_value(sent_ticks IGNORE NULLS) OVER (PARTITION BY amfi_code ORDER BY nav_date DESC)
    ) / 1e4 AS old_nav
    FROM old_copies
), new_state AS (
    SELECT amfi_code, nav_date, nav AS new_nav FROM traced_prices WHERE reason IS NULL
)
SELECT amfi_code, nav_date,
    CASE WHEN old_nav IS NULL THEN 'insert' WHEN new_nav IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    old_nav, new_nav
FROM old_state FULL JOIN new_state USING (amfi_code, nav_date)
WHERE old_nav IS DISTINCT FROM new_nav
