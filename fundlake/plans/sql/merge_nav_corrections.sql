-- uses: loaded_prices, parsed_labels
WITH winners AS (
    SELECT amfi_code, d.value AS nav_date, p.ticks / 1e4 AS nav, l.word AS action, correction_id
    FROM nav_corrections c
    JOIN loaded_funds USING (amfi_code)
    JOIN parsed_dates d ON d.text = c.nav_date
    JOIN parsed_labels l ON l.text = c.change_type
    LEFT JOIN parsed_prices p ON p.text = c.nav
    WHERE l.word = 'delete' OR (l.word = 'upsert' AND p.ticks > 0)
    QUALIFY row_number() OVER (PARTITION BY amfi_code, d.value ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT amfi_code, nav_date, coalesce(w.nav, p.nav) AS nav,
    CASE WHEN w.nav IS NULL THEN 'feed' WHEN p.nav IS NULL THEN 'inserted' ELSE 'updated' END AS origin, correction_id
FROM loaded_prices p FULL JOIN winners w USING (amfi_code, nav_date)
WHERE action IS DISTINCT FROM 'delete'
