"""Fund similarity based on returns and on shared buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    size,
    sort_array,
    struct,
)

from fundlake.analytics.returns import known_daily_returns, monthly_returns
from fundlake.analytics.terms import is_purchase
from fundlake.operators.correlation import correlate_within_groups, link_within_groups
from fundlake.operators.graphs import connected_components
from fundlake.operators.joins import join_group_summary
from fundlake.operators.neighbours import nearest_neighbours
from fundlake.operators.overlap import find_overlapping_sets
from fundlake.scratch import materialize


def _get_fund_house_returns(prices: DataFrame) -> DataFrame:
    return known_daily_returns(prices, "fund_house").filter(
        col("fund_house").isNotNull()
    )


def house_correlations(
    prices: DataFrame, min_days: int = 60, threshold: float | None = None
) -> DataFrame:
    """Compute pairwise correlations of daily returns within each fund house, over days when both funds have a return.

    Without a minimum correlation `threshold`, the output size is quadratic in the number of funds per house.
    """
    pairs = correlate_within_groups(
        _get_fund_house_returns(prices), min_days, threshold
    )
    return pairs.withColumnsRenamed(
        {"group": "fund_house", "id_a": "code_a", "id_b": "code_b"}
    )


def correlated_groups(
    funds: DataFrame, prices: DataFrame, threshold: float = 0.9, min_days: int = 60
) -> DataFrame:
    """Group each house's funds into connected components, where an edge is a correlation of at least `threshold`.

    A group is usually one portfolio sold under several plans. Its `group_code` is its lowest fund code.
    """
    edges = materialize(
        link_within_groups(_get_fund_house_returns(prices), min_days, threshold)
    )
    link_counts = edges.groupBy("id").sum("links")
    components = connected_components(edges.select("id", "reaches")).toDF(
        "amfi_code", "group_code"
    )
    group_sizes = components.groupBy("group_code").agg(
        (count("*") + 1).alias("group_size")
    )
    grouped = (
        funds.join(link_counts.toDF("amfi_code", "links"), "amfi_code", "left")
        .join(components, "amfi_code", "left")
        .withColumn("group_code", coalesce("group_code", "amfi_code"))
    )
    with_sizes = join_group_summary(grouped, group_sizes, ["group_code"], "left")
    return with_sizes.select("amfi_code", "group_code", "group_size", "links").fillna(
        {"group_size": 1, "links": 0}
    )


def similar_funds(prices: DataFrame, year: int, k: int = 5) -> DataFrame:
    """Find the approximate `k` nearest neighbours by monthly returns for each fund with all 12 returns in `year`."""
    return_vectors = (
        monthly_returns(prices)
        .filter((F.year("month_start") == year) & col("monthly_return").isNotNull())
        .groupBy("amfi_code")
        .agg(
            sort_array(collect_list(struct("month_start", "monthly_return"))).alias(
                "months"
            )
        )
        .filter(size("months") == 12)
        .select("amfi_code", "months.monthly_return")
    )
    neighbours = nearest_neighbours(return_vectors, k).select(
        "id", "neighbour", "rank", "distance"
    )
    return neighbours.toDF("amfi_code", "similar_code", "similar_rank", "distance")


def buyer_overlap(transactions: DataFrame) -> DataFrame:
    """Return every pair of funds that shares at least two buyers, with the Jaccard index of their buyer sets."""
    pairs = find_overlapping_sets(
        transactions.filter(is_purchase()).select("amfi_code", "investor_id")
    )
    jaccard = col("shared") / (col("size_a") + col("size_b") - col("shared"))
    return pairs.select("*", jaccard).toDF(
        "code_a", "code_b", "buyers_a", "buyers_b", "shared_buyers", "jaccard"
    )
