-- uses: traced_prices
SELECT DISTINCT ON (amfi_code) amfi_code, nav_date, nav, priced_on
FROM traced_prices
WHERE reason IS NULL
ORDER BY nav_date DESC
