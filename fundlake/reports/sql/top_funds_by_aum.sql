-- uses: loaded_assets
SELECT scheme_name, fund_house, aum_cr, period_end_date AS full_date
FROM loaded_assets
QUALIFY period_end_date = max(period_end_date) OVER ()
ORDER BY aum_cr DESC, fund_key
LIMIT 5
