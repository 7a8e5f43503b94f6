-- uses: traced_rows, missing_tokens, parsed_numbers
WITH metrics(feed, metric) AS (
    SELECT 'nav_history', unnest(['raw_rows', 'clean_rows', 'bad_date', 'duplicate', 'non_positive', 'unfillable'])
    UNION ALL
    SELECT 'investor_transactions', unnest([
        'raw_rows', 'clean_rows', 'unmapped_type', 'unmapped_kyc', 'bad_date', 'non_positive', 'no_amount', 'duplicate'
    ])
    UNION ALL
    SELECT 'scheme_performance', unnest([
        'raw_rows', 'clean_rows', 'coerced_1y', 'coerced_3y', 'coerced_5y', 'missing_return', 'return_anomaly',
        'expense_out_of_range', 'bad_date', 'duplicate'
    ])
), sent_returns(metric, text) AS (
    SELECT unnest(['coerced_1y', 'coerced_3y', 'coerced_5y']), unnest([returns_1y_pct, returns_3y_pct, returns_5y_pct])
    FROM scheme_performance
), counted(feed, metric) AS (
    SELECT feed, unnest(['raw_rows', coalesce(reason, 'clean_rows')]) FROM traced_rows
    UNION ALL
    SELECT 'nav_history', 'non_positive' FROM traced_prices
    WHERE sent_nav <= 0 AND nav_date IS NOT NULL AND feed_pos = first_pos
    UNION ALL
    SELECT 'scheme_performance', metric FROM sent_returns
    WHERE text NOT IN (FROM missing_tokens) AND text NOT IN (SELECT text FROM parsed_numbers)
    UNION ALL
    SELECT 'scheme_performance', 'return_anomaly' FROM traced_performance
    WHERE reason IS DISTINCT FROM 'missing_return' AND is_return_anomaly
    UNION ALL
    SELECT 'scheme_performance', 'expense_out_of_range' FROM traced_performance
    WHERE reason IS DISTINCT FROM 'missing_return' AND is_expense_ratio_out_of_range
)
SELECT feed, metric, count(counted.metric) AS row_count
FROM metrics LEFT JOIN counted USING (feed, metric)
GROUP BY ALL
