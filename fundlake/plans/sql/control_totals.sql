-- uses: load_dim_date, loaded_prices, loaded_transactions, loaded_assets
SELECT 'clean_nav_history' AS output_name, count(*) AS row_count, sum(ticks) / 1e4 AS control_total
FROM traced_prices WHERE reason IS NULL
UNION ALL SELECT 'clean_investor_transactions', count(*), sum(rupees)::DOUBLE
FROM traced_transactions WHERE reason IS NULL
UNION ALL SELECT 'clean_scheme_performance', count(*), sum(written_return)::DOUBLE
FROM traced_performance WHERE reason IS NULL
UNION ALL SELECT 'dim_fund', count(*), NULL FROM loaded_funds
UNION ALL SELECT 'dim_date', count(*), NULL FROM load_dim_date
UNION ALL SELECT 'fact_nav', count(*), sum(ticks) / 1e4 FROM loaded_prices
UNION ALL SELECT 'fact_transactions', count(*), sum(rupees)::DOUBLE FROM loaded_transactions
UNION ALL SELECT 'fact_performance', count(*), sum(written_return)::DOUBLE FROM loaded_performance
UNION ALL SELECT 'fact_aum', count(*), sum(crores)::DOUBLE FROM loaded_assets
