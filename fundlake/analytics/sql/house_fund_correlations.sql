-- uses: known_daily_returns
SELECT fund_house, a.amfi_code AS code_a, b.amfi_code AS code_b, count(*) AS common_days,
    CASE WHEN min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
         THEN corr(a.daily_return, b.daily_return) END AS correlation
FROM known_daily_returns a JOIN known_daily_returns b USING (fund_house, nav_date)
WHERE a.amfi_code < b.amfi_code
GROUP BY ALL
HAVING count(*) >= 60
