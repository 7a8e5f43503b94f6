-- Every text in a measure column that is a number, as a double and as the written decimal.
WITH texts(text) AS (
    SELECT nav FROM nav_history
    UNION SELECT nav FROM nav_corrections
    UNION SELECT amount FROM investor_transactions
    UNION SELECT unnest([returns_1y_pct, returns_3y_pct, returns_5y_pct, expense_ratio_pct, aum_cr])
    FROM scheme_performance
)
SELECT text, try_cast(text AS DOUBLE) AS value, try_cast(text AS DECIMAL(28, 10)) AS written
FROM texts
WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(text AS DOUBLE))
