-- uses: loaded_assets
WITH latest AS (
    SELECT DISTINCT ON (amfi_code) category, plan_type = 'Direct' AS direct, aum_cr, aum_cr * expense_ratio_pct AS fee
    FROM loaded_assets
    WHERE expense_ratio_pct BETWEEN 0.1 AND 2.5 AND plan_type IN ('Direct', 'Regular')
    ORDER BY period_end_date DESC
)
SELECT category, count(*) FILTER (direct) AS direct_funds, count(*) FILTER (NOT direct) AS regular_funds,
    sum(fee) FILTER (direct) / sum(aum_cr) FILTER (direct) AS direct_ratio_pct,
    sum(fee) FILTER (NOT direct) / sum(aum_cr) FILTER (NOT direct) AS regular_ratio_pct,
    sum(fee) / 100 AS yearly_fees_cr
FROM latest
GROUP BY ALL
