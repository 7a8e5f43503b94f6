-- Every value of the three feeds as text, plus a placeholder of weight 0 for each column.
WITH columns(feed, column_name, texts) AS (
    SELECT 'nav_history', unnest(['amfi_code', 'scheme_name', 'nav_date', 'nav']),
        unnest([list(amfi_code::VARCHAR), list(scheme_name), list(nav_date), list(nav)])
    FROM nav_history
    UNION ALL
    SELECT 'investor_transactions',
        unnest([
            'transaction_id', 'investor_id', 'amfi_code', 'transaction_type',
            'amount', 'transaction_date', 'kyc_status', 'state'
        ]),
        unnest([
            list(transaction_id), list(investor_id), list(amfi_code::VARCHAR), list(transaction_type),
            list(amount), list(transaction_date), list(kyc_status), list(state)
        ])
    FROM investor_transactions
    UNION ALL
    SELECT 'scheme_performance',
        unnest([
            'amfi_code', 'period_end_date', 'returns_1y_pct', 'returns_3y_pct',
            'returns_5y_pct', 'expense_ratio_pct', 'aum_cr'
        ]),
        unnest([
            list(amfi_code::VARCHAR), list(period_end_date), list(returns_1y_pct), list(returns_3y_pct),
            list(returns_5y_pct), list(expense_ratio_pct), list(aum_cr)
        ])
    FROM scheme_performance
)
SELECT feed, column_name, unnest(texts) AS text, 1 AS weight FROM columns
UNION ALL
SELECT feed, column_name, NULL, 0 FROM columns
