-- uses: fund_daily_returns
SELECT amfi_code, fund_house, category, nav_date, daily_return
FROM fund_daily_returns JOIN fund_master USING (amfi_code)
WHERE daily_return IS NOT NULL
