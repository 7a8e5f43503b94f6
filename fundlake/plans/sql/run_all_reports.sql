-- uses: top_funds_by_aum, monthly_avg_nav, sip_yoy_growth, transactions_by_state, low_expense_funds
-- uses: top_funds_by_3y_return, transaction_mix, kyc_by_state, category_performance, nav_growth
SELECT 1 AS report_no, 'top_funds_by_aum' AS report, count(*) AS row_count FROM top_funds_by_aum
UNION ALL SELECT 2, 'monthly_avg_nav', count(*) FROM monthly_avg_nav
UNION ALL SELECT 3, 'sip_yoy_growth', count(*) FROM sip_yoy_growth
UNION ALL SELECT 4, 'transactions_by_state', count(*) FROM transactions_by_state
UNION ALL SELECT 5, 'low_expense_funds', count(*) FROM low_expense_funds
UNION ALL SELECT 6, 'top_funds_by_3y_return', count(*) FROM top_funds_by_3y_return
UNION ALL SELECT 7, 'transaction_mix', count(*) FROM transaction_mix
UNION ALL SELECT 8, 'kyc_by_state', count(*) FROM kyc_by_state
UNION ALL SELECT 9, 'category_performance', count(*) FROM category_performance
UNION ALL SELECT 10, 'nav_growth', count(*) FROM nav_growth
