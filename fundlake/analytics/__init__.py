"""Price, fund and investor analytics.

Function parameters are named after the `fundlake.warehouse.views.Warehouse` tables they expect: `funds`, `prices`,
`transactions`, `performance` and `assets`. Every table except `transactions` has at most one row per fund and day,
so the size of a per-fund window partition is bounded by the date range. Transactions are either aggregated by day
or month before any window function is applied, or processed by operators that split skewed keys.
"""
