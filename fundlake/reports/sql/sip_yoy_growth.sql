-- uses: loaded_transactions
-- Whole numbers, in units of the tenth decimal place, make the rounding exact.
WITH years AS (
    SELECT year(transaction_date)::INTEGER AS year, sum(rupees) AS total, (sum(rupees) * 10000000000)::HUGEINT AS n
    FROM loaded_transactions
    WHERE transaction_type = 'SIP'
    GROUP BY ALL
)
SELECT this.year, this.total::DOUBLE AS total_sip, prior.total::DOUBLE AS prev_year_sip,
    sign(this.n - prior.n) * ((20000 * abs(this.n - prior.n) + prior.n) // (2 * prior.n)) / 1e2 AS yoy_growth_pct
FROM years this ASOF LEFT JOIN years prior ON prior.year < this.year
