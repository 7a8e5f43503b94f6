-- uses: loaded_transactions
SELECT amfi_code, month_start,
    sum(if(transaction_type = 'SIP', rupees, 0))::DOUBLE AS sip_amount,
    sum(if(transaction_type = 'Lumpsum', rupees, 0))::DOUBLE AS lumpsum_amount,
    sum(if(is_purchase, 0, rupees))::DOUBLE AS redemption_amount,
    sum(inflow)::DOUBLE AS net_flow,
    (sum(sum(inflow)) OVER (PARTITION BY amfi_code ORDER BY month_start))::DOUBLE AS cumulative_net_flow,
    count(DISTINCT investor_id) AS investors
FROM loaded_transactions
GROUP BY amfi_code, month_start
