-- uses: loaded_transactions
WITH classified AS (
    SELECT DISTINCT ON (transaction_id) month_start, is_purchase, rupees, t.category AS listed,
        if(change_id IS NULL, t.category, c.category) AS category
    FROM loaded_transactions t
    LEFT JOIN fund_changes c ON c.amfi_code = t.amfi_code AND effective_date <= transaction_date
    ORDER BY effective_date DESC, change_id DESC
)
SELECT category, month_start, count(*) AS transactions, sum(if(is_purchase, rupees, 0))::DOUBLE AS purchases,
    sum(if(is_purchase, 0, rupees))::DOUBLE AS redemptions,
    count(*) FILTER (category IS DISTINCT FROM listed) AS reclassified
FROM classified
GROUP BY ALL
