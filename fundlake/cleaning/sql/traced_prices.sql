-- uses: missing_tokens, parsed_dates, parsed_numbers, parsed_prices
-- Every raw price row, typed and filled, with the reason it is dropped for, if any.
WITH typed AS (
    SELECT feed_pos, received_at, amfi_code, d.value AS nav_date, n.value AS sent_nav, p.ticks AS sent_ticks,
        CASE WHEN scheme_name NOT IN (FROM missing_tokens) THEN scheme_name END AS scheme_name,
        min(feed_pos) OVER (PARTITION BY amfi_code, d.value) AS first_pos
    FROM nav_history r
    LEFT JOIN parsed_dates d ON d.text = r.nav_date
    LEFT JOIN parsed_numbers n ON n.text = r.nav
    LEFT JOIN parsed_prices p ON p.text = r.nav
), valid AS (
    SELECT * FROM typed WHERE feed_pos = first_pos AND nav_date IS NOT NULL AND sent_nav > 0
)
SELECT t.*, coalesce(earlier.sent_ticks, later.sent_ticks) AS ticks,
    coalesce(earlier.sent_ticks, later.sent_ticks) / 1e4 AS nav,
    coalesce(earlier.nav_date, later.nav_date) AS priced_on,
    CASE WHEN t.nav_date IS NULL THEN 'bad_date'
         WHEN t.feed_pos > t.first_pos THEN 'duplicate'
         WHEN earlier.nav_date IS NULL AND later.nav_date IS NULL THEN 'unfillable' END AS reason
FROM typed t
ASOF LEFT JOIN valid earlier ON earlier.amfi_code = t.amfi_code AND earlier.nav_date <= t.nav_date
ASOF LEFT JOIN valid later ON later.amfi_code = t.amfi_code AND later.nav_date >= t.nav_date
