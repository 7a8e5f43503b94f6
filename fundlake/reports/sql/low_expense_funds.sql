-- uses: loaded_performance
SELECT scheme_name, fund_house, expense_ratio_pct, period_end_date AS full_date
FROM loaded_performance
QUALIFY period_end_date = max(period_end_date) OVER (PARTITION BY amfi_code) AND expense_ratio_pct < 1
