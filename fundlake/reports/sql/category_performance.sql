-- uses: loaded_performance
WITH categories AS (
    SELECT category, sum(written_return) AS returns, count(*) AS reports, sum(written_ratio) AS ratios,
        count(written_ratio) AS ratio_reports, count(DISTINCT amfi_code) AS num_funds
    FROM loaded_performance
    GROUP BY ALL
)
SELECT category,
    sign(returns) * ((floor(abs(returns) * 200)::HUGEINT // reports + 1) // 2) / 1e2 AS avg_1y_return,
    sign(ratios) * ((floor(abs(ratios) * 200)::HUGEINT // ratio_reports + 1) // 2) / 1e2 AS avg_expense_ratio,
    num_funds
FROM categories
