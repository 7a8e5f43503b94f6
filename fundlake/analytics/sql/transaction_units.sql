-- uses: allotments
SELECT transaction_id, investor_id, amfi_code, transaction_date, transaction_type, amount, price_date,
    ticks / 1e4 AS nav, parts / 1e4 AS units
FROM allotments
