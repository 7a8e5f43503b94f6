-- uses: loaded_assets
SELECT aum_key, fund_key, date_key, aum_cr FROM loaded_assets
