-- uses: allotments
WITH trades AS (
    SELECT *, date_trunc('month', price_date)::DATE AS traded FROM allotments WHERE price_date IS NOT NULL
), months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month
    FROM loaded_prices
), closes AS (
    SELECT amfi_code, month, arg_max(ticks, nav_date) AS close FROM loaded_prices JOIN months ON month_start <= month
    GROUP BY ALL
), balances AS (
    SELECT investor_id, amfi_code, month, sum(if(is_purchase, parts, -parts)) AS balance,
        sum(if(traded = month AND is_purchase, rupees, 0)) AS paid_in,
        sum(if(traded = month AND NOT is_purchase, rupees, 0)) AS paid_out
    FROM trades JOIN months ON traded <= month
    GROUP BY ALL
), totals AS (
    SELECT investor_id, month, sum(paid_in)::DOUBLE AS invested, sum(paid_out)::DOUBLE AS withdrawn,
        sum(greatest(balance, 0) * close) / 1e8 AS closing_value, count(*) FILTER (balance > 0) AS funds_held
    FROM balances JOIN closes USING (amfi_code, month)
    GROUP BY ALL
)
SELECT investor_id, month AS month_start,
    lag(closing_value, 1, 0) OVER (PARTITION BY investor_id ORDER BY month) AS opening_value,
    invested, withdrawn, closing_value, funds_held
FROM totals
