"""Monthly account statements for every investor."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    lag,
    lead,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from fundlake.analytics.holdings import allotted_units
from fundlake.analytics.terms import is_purchase
from fundlake.functions.dates import month_number_to_date, month_number
from fundlake.functions.exact import exact_sum, exact_sum_if, exact_market_value
from fundlake.operators.joins import join_group_summary
from fundlake.operators.running import WindowedGroups, compute_running_aggregates
from fundlake.scratch import scratch_table

_TRADES_PER_TASK = 400_000


def _with_end_month(df: DataFrame, keys: list[str], last_month: Column) -> DataFrame:
    """Add `until`, the last month a row is valid: the month before the key's next `since`, or else `last_month`."""
    end_month = coalesce(
        lead("since").over(Window.partitionBy(*keys).orderBy("since")) - 1, "last_month"
    )
    return (
        df.withColumn("last_month", last_month)
        .withColumn("until", end_month)
        .drop("last_month")
    )


def _month_end_prices(prices: DataFrame, last_month: Column) -> DataFrame:
    """Return one row per fund with `navs`, an array of forward-filled month-end prices starting at `first_month`."""
    closing_prices = prices.groupBy(
        "amfi_code", month_number("nav_date").alias("since")
    ).agg(max_by("nav", "nav_date").alias("nav"))
    interval = struct(
        "since", array_repeat("nav", col("until") - col("since") + 1).alias("navs")
    )
    navs = flatten(sort_array(collect_list(interval))["navs"])
    price_intervals = _with_end_month(closing_prices, ["amfi_code"], last_month)
    return price_intervals.groupBy("amfi_code").agg(
        F.min("since").alias("first_month"), navs.alias("navs")
    )


def _build_statements(
    trades: DataFrame,
    groups: type[WindowedGroups],
    month_ends: DataFrame,
    last_month: Column,
) -> DataFrame:
    """Join each balance to the prices for its validity interval, explode it by month, and aggregate each month.

    Regular investors are repartitioned before each aggregation, so the exploded rows are never shuffled.
    Pooled accounts are skewed keys, so they are partially aggregated before the shuffle instead.
    """
    holding_keys = ["investor_id", "amfi_code"]
    is_unskewed = groups is WindowedGroups
    monthly_flows = (
        (trades.repartition(*holding_keys) if is_unskewed else trades)
        .groupBy(*holding_keys, "since")
        .agg(
            exact_sum_if(col("buys"), "amount").alias("invested"),
            exact_sum_if(~col("buys"), "amount").alias("withdrawn"),
            exact_sum(when(col("buys"), col("units")).otherwise(-col("units"))).alias(
                "units"
            ),
        )
        .withColumn(
            "balance",
            exact_sum("units", Window.partitionBy(*holding_keys).orderBy("since")),
        )
    )
    navs = F.slice(
        "navs", col("since") - col("first_month") + 1, col("until") - col("since") + 1
    )
    balances = join_group_summary(
        _with_end_month(monthly_flows, holding_keys, last_month),
        month_ends,
        ["amfi_code"],
    ).select(
        "investor_id", "since", "invested", "withdrawn", "balance", navs.alias("navs")
    )
    if is_unskewed:
        # Set the partition count explicitly, since Spark would size partitions by the data before the explode.
        num_partitions = max(
            trades.count() // _TRADES_PER_TASK,
            trades.sparkSession.sparkContext.defaultParallelism,
        )
        balances = balances.repartition(num_partitions, "investor_id")
    is_trade_month = col("age") == 0
    is_held = col("balance") > 0
    opening_value = lag("closing_value", 1, 0.0).over(
        Window.partitionBy("investor_id").orderBy("month")
    )
    return (
        balances.select("*", posexplode("navs").alias("age", "nav"))
        .withColumn("worth", exact_market_value("balance", "nav"))
        .groupBy("investor_id", (col("since") + col("age")).alias("month"))
        .agg(
            exact_sum_if(is_trade_month, "invested").alias("invested"),
            exact_sum_if(is_trade_month, "withdrawn").alias("withdrawn"),
            exact_sum_if(is_held, "worth").alias("closing_value"),
            count_if(is_held).alias("funds_held"),
        )
        .select(
            "investor_id",
            month_number_to_date("month").alias("month_start"),
            opening_value.alias("opening_value"),
            "invested",
            "withdrawn",
            "closing_value",
            "funds_held",
        )
    )


def monthly_statements(transactions: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each investor's monthly values, cash flows and funds held, from their first trade to the latest price.

    A trade is assigned to the month of its price date. Holdings are valued at the latest price as of month end,
    however stale, and a negative balance is carried forward at zero value. Trades are pre-aggregated per fund and
    month, so every window is bounded by the number of months, even for a pooled account.
    """
    prices = scratch_table(prices.select("amfi_code", "nav_date", "nav"), "prices")
    last_month = prices.agg(F.max(month_number("nav_date"))).scalar()
    # Force a sort-merge join: Spark's size estimate ignores array lengths, so it could pick an oversized broadcast.
    month_ends = _month_end_prices(prices, last_month).hint("merge")
    trades = (
        allotted_units(transactions, prices)
        .dropna(subset="price_date")
        .withColumns({"since": month_number("price_date"), "buys": is_purchase()})
        .select("investor_id", "amfi_code", "since", "buys", "amount", "units")
    )
    return compute_running_aggregates(
        trades,
        ["investor_id"],
        partial(_build_statements, month_ends=month_ends, last_month=last_month),
    )
