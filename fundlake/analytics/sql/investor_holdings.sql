-- uses: allotments
SELECT investor_id, amfi_code, sum(if(is_purchase, rupees, 0))::DOUBLE AS invested,
    sum(if(is_purchase, 0, rupees))::DOUBLE AS withdrawn, sum(if(is_purchase, parts, 0)) / 1e4 AS units_bought,
    sum(if(is_purchase, 0, parts)) / 1e4 AS units_redeemed, sum(if(is_purchase, parts, -parts)) / 1e4 AS net_units,
    greatest(sum(if(is_purchase, parts, -parts)), 0) * any_value(latest_ticks) / 1e8 AS market_value
FROM allotments
JOIN (SELECT amfi_code, arg_max(ticks, nav_date) AS latest_ticks FROM loaded_prices GROUP BY ALL) USING (amfi_code)
WHERE price_date IS NOT NULL
GROUP BY ALL
