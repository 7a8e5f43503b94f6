-- Every text in a date column that names a day, with that day.
WITH texts(text) AS (
    SELECT nav_date FROM nav_history
    UNION SELECT transaction_date FROM investor_transactions
    UNION SELECT period_end_date FROM scheme_performance
    UNION SELECT nav_date FROM nav_corrections
    UNION SELECT launch_date FROM fund_master
    UNION SELECT launch_date FROM fund_changes
), parsed AS (
    SELECT text, CASE
        WHEN regexp_full_match(text, ' *\d{4}-\d\d?-\d\d? *') THEN try_strptime(trim(text), '%Y-%m-%d')
        WHEN regexp_full_match(text, ' *\d\d?-\d\d?-\d{4} *') THEN try_strptime(trim(text), '%d-%m-%Y')
        WHEN regexp_full_match(text, ' *\d\d?/\d\d?/\d{4} *') THEN try_strptime(trim(text), '%d/%m/%Y')
    END::DATE AS value
    FROM texts
)
SELECT * FROM parsed WHERE year(value) BETWEEN 1678 AND 2261
