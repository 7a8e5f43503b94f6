"""Fund inflows, outflows and switches between funds. Amounts are summed exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping_id,
    lag,
    lit,
    struct,
    when,
    year,
)

from fundlake.analytics.returns import with_price_as_of
from fundlake.analytics.terms import (
    flow_aggregates,
    fund_window,
    inflow,
    is_lumpsum,
    is_redemption,
    is_sip,
    is_verified,
)
from fundlake.functions.dates import month_start
from fundlake.functions.exact import exact_net, exact_sum, exact_sum_if, exact_sums
from fundlake.operators.joins import asof_join
from fundlake.operators.screening import sum_counts
from fundlake.operators.selection import keep_last, union_all
from fundlake.scratch import materialize
from fundlake.warehouse.history import build_fund_versions

RUPEES_PER_CRORE = 10_000_000


def monthly_flows(transactions: DataFrame) -> DataFrame:
    """Aggregate amounts by transaction type, net flow, cumulative net flow and investor count per fund and month."""
    type_filters = {
        "sip_amount": is_sip(),
        "lumpsum_amount": is_lumpsum(),
        "redemption_amount": is_redemption(),
    }
    amount_aggs = [
        exact_sum_if(condition, "amount").alias(name)
        for name, condition in type_filters.items()
    ]
    return (
        transactions.groupBy(
            "amfi_code", month_start("transaction_date").alias("month_start")
        )
        .agg(*amount_aggs, count_distinct("investor_id").alias("investors"))
        .withColumn(
            "net_flow",
            exact_net(["sip_amount", "lumpsum_amount"], ["redemption_amount"]),
        )
        .withColumn(
            "cumulative_net_flow", exact_sum("net_flow", fund_window("month_start"))
        )
        .select(
            "amfi_code",
            "month_start",
            *type_filters,
            "net_flow",
            "cumulative_net_flow",
            "investors",
        )
    )


def category_flows(
    transactions: DataFrame, funds: DataFrame, fund_changes: DataFrame
) -> DataFrame:
    """Aggregate monthly flows by each fund's category as of the transaction date.

    `reclassified` counts the transactions for which that category differs from the one in the fund master.
    """
    txn_date = col("transaction_date")
    daily_flows = transactions.groupBy(
        "amfi_code", txn_date, col("category").alias("listed")
    ).agg(*flow_aggregates())
    versions = build_fund_versions(funds, fund_changes, ["category"])
    has_started = col("valid_from").isNull() | (col("valid_from") <= txn_date)
    has_not_ended = col("is_current") | (txn_date < col("valid_to"))
    reclassified_count = when(
        ~col("category").eqNullSafe(col("listed")), col("transactions")
    )
    return (
        daily_flows.join(versions, "amfi_code")
        .filter(has_started & has_not_ended)
        .withColumn("reclassified", reclassified_count)
        .groupBy("category", month_start(txn_date).alias("month_start"))
        .agg(
            *sum_counts("transactions"),
            *exact_sums("purchases", "redemptions"),
            *sum_counts("reclassified"),
        )
    )


def aum_attribution(
    assets: DataFrame, prices: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Decompose each change in a fund's AUM into market effect and implied flow, alongside the recorded flow."""
    reports = assets.select(
        "amfi_code", col("period_end_date").alias("aum_date"), "aum_cr"
    )
    daily_flows = transactions.groupBy("amfi_code", "transaction_date").agg(
        exact_sum(inflow()).alias("flow")
    )
    # Order reports and flows by descending date, so a running min assigns each flow to the first report on or after it.
    descending_window = fund_window(coalesce("aum_date", "transaction_date").desc())
    periods = (
        union_all([with_price_as_of(reports, prices, "aum_date", "nav"), daily_flows])
        .withColumn("aum_date", F.min("aum_date").over(descending_window))
        .filter(col("aum_date").isNotNull())
        .groupBy("amfi_code", "aum_date")
        .agg(
            F.max("aum_cr").alias("aum_cr"),
            F.max("nav").alias("nav"),
            *exact_sums("flow"),
        )
        .withColumn(
            "prev",
            lag(struct("aum_date", "aum_cr", "nav")).over(fund_window("aum_date")),
        )
    )
    aum_change = exact_net(["aum_cr"], ["prev.aum_cr"])
    market_effect = col("prev.aum_cr") * (col("nav") / col("prev.nav") - 1)
    return periods.filter(col("prev").isNotNull()).select(
        "amfi_code",
        "aum_date",
        col("prev.aum_date").alias("prev_date"),
        aum_change.alias("aum_change_cr"),
        market_effect.alias("market_effect_cr"),
        (aum_change - market_effect).alias("implied_flow_cr"),
        (coalesce("flow", lit(0.0)) / RUPEES_PER_CRORE).alias("recorded_flow_cr"),
    )


def activity_cube(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions over every grouping set of state, category and year.

    `total_level` is the grouping id, a bitmask of the rolled-up dimensions (state = 4, category = 2, year = 1) that
    distinguishes subtotals from actual nulls. Rows are pre-aggregated per investor and dimension values because the
    cube expands each row eightfold.
    """
    dimensions = ["state", "category", "year"]
    return (
        transactions.withColumn("year", year("transaction_date"))
        .groupBy(*dimensions, "investor_id")
        .agg(
            count("*").alias("transactions"),
            exact_sum("amount").alias("gross_amount"),
            exact_sum_if(~is_verified(), "amount").alias("unverified_amount"),
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            *sum_counts("transactions"),
            count_distinct("investor_id").alias("investors"),
            *exact_sums("gross_amount", "unverified_amount"),
        )
        .select(
            "total_level",
            *dimensions,
            "transactions",
            "investors",
            "gross_amount",
            "unverified_amount",
        )
    )


def switch_flows(transactions: DataFrame, within_days: int = 3) -> DataFrame:
    """Aggregate switches per source and target fund.

    A switch is a lump-sum purchase made within `within_days` of the investor's latest redemption, where that
    redemption was from a different fund.
    """
    trades = materialize(
        transactions.filter(~is_sip()).select(
            "investor_id",
            "transaction_date",
            "transaction_key",
            "transaction_type",
            "amfi_code",
            "amount",
        )
    )
    sells = keep_last(
        trades.filter(is_redemption()),
        ["investor_id", "transaction_date"],
        ["transaction_key"],
    ).select(
        "investor_id",
        col("transaction_date").alias("redeemed_on"),
        col("amfi_code").alias("from_code"),
    )
    return (
        asof_join(
            trades.filter(is_lumpsum()),
            sells,
            ["investor_id"],
            "transaction_date",
            "redeemed_on",
            within_days,
        )
        .filter(col("from_code") != col("amfi_code"))
        .groupBy("from_code", col("amfi_code").alias("to_code"))
        .agg(
            count("*").alias("switches"),
            count_distinct("investor_id").alias("investors"),
            exact_sum("amount").alias("switched_amount"),
        )
    )
