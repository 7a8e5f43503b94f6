-- uses: loaded_prices
SELECT nav_key, fund_key, date_key, nav FROM loaded_prices
