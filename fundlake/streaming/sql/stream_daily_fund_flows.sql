-- uses: loaded_transactions
SELECT amfi_code, transaction_date, count(*) AS transactions, sum(if(is_purchase, rupees, 0))::DOUBLE AS purchases,
    sum(if(is_purchase, 0, rupees))::DOUBLE AS redemptions, sum(inflow)::DOUBLE AS net_flow
FROM loaded_transactions
GROUP BY ALL
