-- uses: loaded_performance
SELECT scheme_name, category, returns_3y_pct
FROM loaded_performance
QUALIFY period_end_date = max(period_end_date) OVER (PARTITION BY amfi_code)
ORDER BY returns_3y_pct DESC, fund_key
LIMIT 5
