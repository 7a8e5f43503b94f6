-- uses: loaded_performance
SELECT performance_key, fund_key, date_key, returns_1y_pct, returns_3y_pct, returns_5y_pct, expense_ratio_pct,
    is_return_anomaly::INTEGER AS is_return_anomaly,
    is_expense_ratio_out_of_range::INTEGER AS is_expense_ratio_out_of_range
FROM loaded_performance
