-- uses: parsed_dates, parsed_numbers
-- Every raw performance row, typed and flagged, with the reason it is dropped for, if any.
WITH typed AS (
    SELECT feed_pos, received_at, amfi_code, d.value AS period_end_date,
        y1.value AS returns_1y_pct, y3.value AS returns_3y_pct, y5.value AS returns_5y_pct,
        e.value AS expense_ratio_pct, a.value AS aum_cr,
        y1.written AS written_return, e.written AS written_ratio, a.written AS crores,
        least(y1.value, y3.value, y5.value) < -80 OR greatest(y1.value, y3.value, y5.value) > 150 AS is_return_anomaly,
        coalesce(e.value < 0.1 OR e.value > 2.5, false) AS is_expense_ratio_out_of_range,
        CASE WHEN y1.value IS NULL OR y3.value IS NULL OR y5.value IS NULL THEN 'missing_return'
             WHEN d.value IS NULL THEN 'bad_date' END AS fault
    FROM scheme_performance r
    LEFT JOIN parsed_dates d ON d.text = r.period_end_date
    LEFT JOIN parsed_numbers y1 ON y1.text = r.returns_1y_pct
    LEFT JOIN parsed_numbers y3 ON y3.text = r.returns_3y_pct
    LEFT JOIN parsed_numbers y5 ON y5.text = r.returns_5y_pct
    LEFT JOIN parsed_numbers e ON e.text = r.expense_ratio_pct
    LEFT JOIN parsed_numbers a ON a.text = r.aum_cr
), placed AS (
    SELECT *, min(feed_pos) FILTER (fault IS NULL) OVER (PARTITION BY amfi_code, period_end_date) AS first_pos
    FROM typed
)
SELECT *, coalesce(fault, CASE WHEN feed_pos > first_pos THEN 'duplicate' END) AS reason FROM placed
