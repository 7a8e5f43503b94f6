"""Approximate aggregations using bounded-size sketches, for queries where an exact result would shuffle every row."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    year,
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_HLL_BITS = 14
# Frequent-items sketches are merged in this many tasks before a final single-task merge.
_MERGE_TASKS = 256

SKETCH_DEFAULTS = {
    # By default, Spark falls back to sort-based aggregation above 128 groups per task.
    # This many investor sketches use at most 64 MB.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def investor_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and a HyperLogLog sketch of investor IDs per category and month."""
    return transactions.groupBy(
        "category", trunc("transaction_date", "month").alias("month_start")
    ).agg(
        count("*").alias("transactions"),
        hll_sketch_agg("investor_id", _HLL_BITS).alias("investors"),
    )


def active_investors(sketches: DataFrame) -> DataFrame:
    """Roll up `investor_sketches` into approximate distinct investors per category by month, year and `all`."""
    periods = array(
        date_format("month_start", "yyyy-MM"),
        date_format("month_start", "yyyy"),
        lit("all"),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("transactions").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("investors")).alias("approx_investors"),
        )
    )


def amount_quantiles(transactions: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Estimate amount quantiles per type, category and year. Each is an observed amount with an approximate rank."""
    keys = ["transaction_type", "category", "year"]
    estimates = percentile_approx(
        "amount", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    aggregated = (
        transactions.withColumn("year", year("transaction_date"))
        .groupBy(*keys)
        .agg(
            count("*").alias("transactions"),
            estimates.alias("quantiles"),
            F.max("amount").alias("max_amount"),
        )
    )
    quantile_cols = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return aggregated.select(*keys, "transactions", *quantile_cols, "max_amount")


def find_heavy_hitter_investors(
    transactions: DataFrame, share: float = 0.001
) -> DataFrame:
    """Return all investors with more than `share` of the transactions, and none with less than half of `share`.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count, which here is under a
    quarter of `share`. The threshold is midway between the two bounds, so both guarantees hold.
    """
    num_counters = math.ceil(15 / share)
    top_k = math.ceil(2 / share)
    partial_sketches = transactions.groupBy(
        (spark_partition_id() % _MERGE_TASKS).alias("task")
    ).agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(investor_id, {num_counters})").alias("sketch"),
    )
    # Group by a constant key so that empty input yields no rows; a global aggregate would still emit one.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("total_transactions"),
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    return (
        merged.select(
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")),
            "total_transactions",
        )
        .filter(col("count") >= 0.75 * share * col("total_transactions"))
        .toDF("investor_id", "approx_transactions", "total_transactions")
    )
