"""Peer comparisons across funds, categories and fund houses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lag,
    lead,
    when,
)

from fundlake.analytics.terms import fund_window, inflow
from fundlake.functions.dates import month_start
from fundlake.functions.exact import exact_net, exact_sum
from fundlake.operators.ordered import rank_descending
from fundlake.operators.selection import keep_last
from fundlake.scratch import materialize


def _get_latest_monthly_reports(reports: DataFrame) -> DataFrame:
    monthly = reports.withColumn("month_start", month_start("period_end_date"))
    return keep_last(monthly, ["amfi_code", "month_start"], ["period_end_date"])


def build_scorecard(
    funds: DataFrame,
    prices: DataFrame,
    assets: DataFrame,
    performance: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Build one row per fund with its latest NAV, AUM, return and expense ratio, their dates, and investor activity."""
    report_date = col("period_end_date")
    metrics_by_date_col = {
        "nav_date": prices.select("amfi_code", "nav_date", "nav"),
        "aum_date": assets.select("amfi_code", report_date.alias("aum_date"), "aum_cr"),
        "performance_date": performance.select(
            "amfi_code",
            report_date.alias("performance_date"),
            "returns_1y_pct",
            "expense_ratio_pct",
        ),
    }
    activity = transactions.groupBy("amfi_code").agg(
        count("*").alias("transactions"),
        count_distinct("investor_id").alias("investors"),
        exact_sum(inflow()).alias("net_flow"),
    )
    scorecard = funds.select("amfi_code", "scheme_name")
    for date_col, metrics in metrics_by_date_col.items():
        scorecard = scorecard.join(
            keep_last(metrics, ["amfi_code"], [date_col]), "amfi_code", "left"
        )
    return scorecard.join(activity, "amfi_code", "left").fillna(
        0, ["transactions", "investors", "net_flow"]
    )


def peer_ranks(performance: DataFrame) -> DataFrame:
    """Compute each fund's monthly rank and quartile within its category by one-year return, excluding anomalies."""
    valid_reports = _get_latest_monthly_reports(
        performance.filter(col("is_return_anomaly") == 0)
    )
    returns = valid_reports.select(
        "amfi_code", "month_start", "category", "returns_1y_pct"
    )
    ranked = rank_descending(
        returns,
        ["category", "month_start"],
        "returns_1y_pct",
        "amfi_code",
        "peer_rank",
        "peers",
    )
    quartile = floor(4 * (col("peer_rank") - 1) / col("peers")) + 1
    window = fund_window("month_start")
    is_consecutive_month = lag("month_start").over(window) == add_months(
        "month_start", -1
    )
    return ranked.select(
        *returns.columns,
        "peers",
        col("peer_rank").cast("int"),
        quartile.cast("int").alias("quartile"),
    ).withColumn(
        "prev_quartile", when(is_consecutive_month, lag("quartile").over(window))
    )


def market_share(assets: DataFrame) -> DataFrame:
    """Compute each fund house's monthly AUM, market share, rank and growth since its previous reported month."""
    house_aum = materialize(
        _get_latest_monthly_reports(assets)
        .groupBy("fund_house", "month_start")
        .agg(count("*").alias("funds"), exact_sum("aum_cr").alias("aum_cr"))
    )
    # Safe to broadcast: there is only one row per month.
    market_totals = broadcast(
        house_aum.groupBy("month_start").agg(exact_sum("aum_cr").alias("market"))
    )
    prev_aum = lag("aum_cr").over(
        Window.partitionBy("fund_house").orderBy("month_start")
    )
    return (
        rank_descending(
            house_aum, ["month_start"], "aum_cr", "fund_house", "house_rank"
        )
        .join(market_totals, "month_start")
        .withColumn("earlier", prev_aum)
        .select(
            *house_aum.columns,
            (100 * col("aum_cr") / col("market")).alias("share_pct"),
            col("house_rank").cast("int"),
            (100 * exact_net(["aum_cr"], ["earlier"]) / col("earlier")).alias(
                "growth_pct"
            ),
        )
    )


def plan_costs(sized_performance: DataFrame) -> DataFrame:
    """Compute AUM-weighted Direct and Regular expense ratios per category, using each fund's latest valid ratio."""
    expense_ratio = col("expense_ratio_pct")
    aum = col("aum_cr")
    is_direct = col("plan_type") == "Direct"
    is_regular = col("plan_type") == "Regular"
    has_valid_ratio = expense_ratio.isNotNull() & (
        col("is_expense_ratio_out_of_range") == 0
    )
    valid_reports = sized_performance.filter((is_direct | is_regular) & has_valid_ratio)

    def weighted_ratio(plan_filter: Column) -> Column:
        return F.sum(when(plan_filter, expense_ratio * aum)) / F.sum(
            when(plan_filter, aum)
        )

    return (
        keep_last(valid_reports, ["amfi_code"], ["period_end_date"])
        .groupBy("category")
        .agg(
            count_if(is_direct).alias("direct_funds"),
            count_if(is_regular).alias("regular_funds"),
            weighted_ratio(is_direct).alias("direct_ratio_pct"),
            weighted_ratio(is_regular).alias("regular_ratio_pct"),
            (F.sum(expense_ratio * aum) / 100).alias("yearly_fees_cr"),
        )
    )


def find_expense_breach_periods(performance: DataFrame) -> DataFrame:
    """Find each fund's runs of consecutive reports with an out-of-range expense ratio.

    A month without a report does not end a run.
    """
    is_breach = col("is_expense_ratio_out_of_range") == 1
    # Gaps and islands: the running count of in-range reports is constant within a breach period.
    with_period_id = performance.withColumns(
        {
            "spell": count_if(~is_breach).over(fund_window("period_end_date")),
            "is_latest": lead("period_end_date")
            .over(fund_window("period_end_date"))
            .isNull(),
        }
    )
    return (
        with_period_id.filter(is_breach)
        .groupBy("amfi_code", "spell")
        .agg(
            F.min("period_end_date").alias("first_date"),
            F.max("period_end_date").alias("last_date"),
            count("*").alias("reports"),
            F.min("expense_ratio_pct").alias("min_ratio_pct"),
            F.max("expense_ratio_pct").alias("max_ratio_pct"),
            bool_or("is_latest").alias("is_open"),
        )
        .drop("spell")
    )
