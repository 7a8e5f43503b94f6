-- uses: traced_prices
SELECT amfi_code, nav_date, nav, if(sent_nav IS NULL, 'no_number', 'non_positive') AS cause,
    if(priced_on < nav_date, 'forward', 'backward') AS direction, priced_on AS source_date,
    abs(nav_date - priced_on)::INTEGER AS gap_days
FROM traced_prices
WHERE reason IS NULL AND coalesce(sent_nav, 0) <= 0
