-- uses: traced_transactions
WITH spells AS (
    SELECT *, count(*) FILTER (kyc_status = 'Verified') OVER (PARTITION BY investor_id ORDER BY feed_pos) AS spell
    FROM traced_transactions
    WHERE reason IS NULL AND transaction_id IS NOT NULL AND investor_id IS NOT NULL
), totals AS (
    SELECT *, sum(rupees) OVER w AS total, count(*) OVER w AS unverified_purchases
    FROM spells
    WHERE kyc_status <> 'Verified' AND transaction_type <> 'Redemption'
    WINDOW w AS (PARTITION BY investor_id, spell ORDER BY feed_pos)
)
SELECT transaction_id, investor_id, transaction_date, total::DOUBLE AS unverified_total, unverified_purchases
FROM totals
WHERE total > 50000 AND total - rupees <= 50000
