"""Analytics query entry points. Each reads a directory containing either a stored warehouse or the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.analytics import (
    flows,
    investors,
    peers,
    returns,
    risk,
    similarity,
    sketches,
    statements,
)
from fundlake.scratch import materialize, materialize_scoped, scratch_table
from fundlake.session import job_settings
from fundlake.sources.feeds import FUND_CHANGES, read_feed
from fundlake.sources.store import Store
from fundlake.warehouse.history import resolve_merger_survivors
from fundlake.warehouse.schema import FACT_TRANSACTIONS
from fundlake.warehouse.views import open_warehouse


def nav_daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's NAV for every calendar day, forward-filled over weekends, holidays and other gaps."""
    return returns.forward_fill_daily_prices(open_warehouse(spark, data_dir).prices)


def fund_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's daily returns, which underlie the risk metrics."""
    daily_returns = returns.daily_returns(open_warehouse(spark, data_dir).prices)
    return daily_returns.select(
        "amfi_code", "nav_date", "nav", "prev_date", "prev_nav", "daily_return"
    )


def fund_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's monthly open, high, low, close and return."""
    return returns.monthly_returns(open_warehouse(spark, data_dir).prices)


def fund_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's moving average, rolling volatility and 52-week range for every NAV date."""
    return scratch_table(
        returns.rolling_stats(open_warehouse(spark, data_dir).prices), "rolling-stats"
    )


def nav_spike_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-day price spikes, such as misplaced decimal points, that cleaning does not catch."""
    return returns.price_spikes(open_warehouse(spark, data_dir).prices)


def reported_vs_nav_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported one-year returns against NAV-implied returns."""
    warehouse = open_warehouse(spark, data_dir)
    return returns.compare_reported_and_implied_returns(
        warehouse.performance, warehouse.prices
    )


def fund_sip_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a monthly SIP in each fund to compute its annualized return."""
    return returns.sip_backtest(open_warehouse(spark, data_dir).prices)


def fund_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's annualized return, volatility, Sharpe ratio and value at risk."""
    return risk.risk_metrics(open_warehouse(spark, data_dir).prices)


def fund_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's maximum drawdown and recovery date."""
    return risk.max_drawdown(open_warehouse(spark, data_dir).prices)


def category_nav_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily benchmark index for each category from the median return of its funds."""
    return risk.category_index(open_warehouse(spark, data_dir).prices)


def fund_beta_to_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's beta, correlation, excess return and tracking error against its category."""
    return risk.beta_to_category(open_warehouse(spark, data_dir).prices)


def fund_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one denormalized row per fund from all four fact tables."""
    warehouse = open_warehouse(spark, data_dir)
    return peers.build_scorecard(
        warehouse.funds,
        warehouse.prices,
        warehouse.assets,
        warehouse.performance,
        warehouse.transactions,
    )


def category_peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's monthly rank and quartile transitions within its category."""
    return peers.peer_ranks(open_warehouse(spark, data_dir).performance)


def fund_house_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund house's monthly AUM, market share, rank and growth."""
    return peers.market_share(open_warehouse(spark, data_dir).assets)


def plan_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the expense ratios of Direct and Regular plans in each category."""
    return peers.plan_costs(open_warehouse(spark, data_dir).sized_performance)


def expense_breach_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive reports in which a fund's expense ratio was out of range."""
    return peers.find_expense_breach_periods(
        open_warehouse(spark, data_dir).performance
    )


def fund_merger_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each fund code to its surviving fund after all mergers. Requires `fund_changes` in `data_dir`."""
    return resolve_merger_survivors(
        open_warehouse(spark, data_dir).funds, read_feed(spark, data_dir, FUND_CHANGES)
    )


def fund_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's monthly inflows, outflows and cumulative net flow."""
    return flows.monthly_flows(open_warehouse(spark, data_dir).transactions)


def category_flows_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly flows by fund category as of the transaction date. Requires `fund_changes` in `data_dir`."""
    warehouse = open_warehouse(spark, data_dir)
    return flows.category_flows(
        warehouse.transactions,
        warehouse.funds,
        read_feed(spark, data_dir, FUND_CHANGES),
    )


def aum_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each change in a fund's AUM into market effect and flows."""
    warehouse = open_warehouse(spark, data_dir)
    return flows.aum_attribution(
        warehouse.assets, warehouse.prices, warehouse.transactions
    )


def state_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions by state, category and year with all subtotals, for dashboards."""
    return flows.activity_cube(open_warehouse(spark, data_dir).transactions)


def fund_switch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate switches from one fund to another within a few days, per fund pair."""
    return flows.switch_flows(open_warehouse(spark, data_dir).transactions)


def investor_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each investor's monthly statement: opening value, purchases, redemptions and closing value."""
    warehouse = open_warehouse(spark, data_dir)
    return statements.monthly_statements(warehouse.transactions, warehouse.prices)


def sip_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive monthly SIP payments and label each as running, resumed or stopped."""
    return investors.sip_streaks(open_warehouse(spark, data_dir).transactions)


def investor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort of new investors that makes a purchase in each later month."""
    return investors.cohort_retention(open_warehouse(spark, data_dir).transactions)


def kyc_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in investors' KYC status, with transaction totals under the previous status."""
    warehouse = open_warehouse(spark, data_dir)
    with job_settings(spark, input_bytes=warehouse.size_in_bytes(FACT_TRANSACTIONS)):
        return materialize_scoped(
            spark, lambda: investors.kyc_changes(warehouse.transactions), "changes"
        )


def kyc_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 1% stratified audit sample that covers every state and KYC status."""
    return investors.audit_sample(open_warehouse(spark, data_dir).transactions)


def fund_investor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each fund's inflows are among its investors."""
    return investors.investor_concentration(
        open_warehouse(spark, data_dir).transactions
    )


def house_fund_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise fund correlations within each fund house to identify overlapping products."""
    return similarity.house_correlations(open_warehouse(spark, data_dir).prices)


def correlated_fund_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster highly correlated funds within each fund house."""
    warehouse = open_warehouse(spark, data_dir)
    return similarity.correlated_groups(warehouse.funds, warehouse.prices)


def approx_similar_funds(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Find each fund's five approximate nearest neighbors by monthly returns in `year`, across all fund houses."""
    return similarity.similar_funds(open_warehouse(spark, data_dir).prices, year)


def fund_investor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of funds purchased by the same investors."""
    return similarity.buyer_overlap(open_warehouse(spark, data_dir).transactions)


def approx_active_investors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct investors per category by month, by year and overall, from stored monthly sketches."""
    store = Store.at(spark, output_dir)
    warehouse = open_warehouse(spark, data_dir)
    with job_settings(
        spark, sketches.SKETCH_DEFAULTS, warehouse.size_in_bytes(FACT_TRANSACTIONS)
    ):
        stored_sketches = store.replace(
            "investor_sketches", sketches.investor_sketches(warehouse.transactions)
        )
    store.publish()
    return sketches.active_investors(stored_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of transaction amounts per type, category and year."""
    return materialize(
        sketches.amount_quantiles(open_warehouse(spark, data_dir).transactions)
    )


def approx_heavy_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: investors with a disproportionate share of all transactions, such as pooled accounts."""
    return materialize(
        sketches.find_heavy_hitter_investors(
            open_warehouse(spark, data_dir).transactions
        )
    )
