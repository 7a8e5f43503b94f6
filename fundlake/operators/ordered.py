"""Row numbers, ranks and medians over groups of any size.

A window function processes each group in a single task, which fails when one group is a third of the table or all
of it. These operators range-partition by key and sort order instead, splitting a large group into consecutive
partitions (*slices*) of normal size. Each partition is processed independently, and a one-row summary provides the
offset for the next: a standard two-level parallel prefix sum.

The `order_by` columns must be unique within a group. Ties cannot be split across partitions and have no defined order.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    when,
)

from fundlake.functions import ColumnOrName, as_column
from fundlake.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    join_group_summary,
)
from fundlake.scratch import scratch_table

SLICE_COL = "_slice"
SEQUENCE_COL = "_sequence"

# Approximate number of rows that `build_range_predicates` samples to choose range boundaries.
_BOUNDARY_SAMPLE_ROWS = 100_000


def build_range_predicates(
    df: DataFrame, column: str, row_count: int, num_ranges: int, step: int = 1
) -> list[Column]:
    """Build predicates that split `df` into at most `num_ranges` similarly sized, ascending integer ranges of `column`.

    Every row matches exactly one predicate, and nulls match the first. Boundaries are multiples of `step`.
    """
    if num_ranges == 1:
        return [lit(True)]
    value = col(column)
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    sample = df.select(column).sample(
        min(1.0, _BOUNDARY_SAMPLE_ROWS / row_count), seed=0
    )
    quantiles = (
        sample.agg(percentile_approx(value, probabilities, 100)).first()[0] or []
    )
    boundaries = sorted({quantile // step * step for quantile in quantiles})
    lower_bounds = [lit(True), *[value >= boundary for boundary in boundaries]]
    upper_bounds = [
        *[value.isNull() | (value < boundary) for boundary in boundaries],
        lit(True),
    ]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]


def range_partition_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort the rows, then add a partition id and a sequence number that is consecutive within each partition.

    Spark picks range boundaries by random sampling, so the result is written to a scratch table to keep them stable.
    """
    position_cols = {
        SLICE_COL: spark_partition_id(),
        SEQUENCE_COL: monotonically_increasing_id(),
    }
    return scratch_table(
        df.orderBy(*keys, *order_by).withColumns(position_cols), "slices", deltas=True
    )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], row_num_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from `start`. Collects one summary row per partition to compute offsets."""
    partitioned = range_partition_groups(df, [], order_by)
    offsets: list[int] = []
    for index, size, min_seq in sorted(
        partitioned.groupBy(SLICE_COL).agg(count("*"), F.min(SEQUENCE_COL)).collect()
    ):
        offsets += [start - min_seq] * (index + 1 - len(offsets))
        start += size
    # Pass the list as JSON so it reaches the JVM in one call, regardless of the number of partitions.
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), SLICE_COL)
    return partitioned.withColumn(row_num_col, col(SEQUENCE_COL) + offset).drop(
        SLICE_COL, SEQUENCE_COL
    )


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    row_num_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. If `size_col` is given, also add the group's row count."""
    partitioned = range_partition_groups(df, keys, order_by)
    stats = partitioned.groupBy(*keys, SLICE_COL).agg(
        count("*").alias("_rows"), F.max(SEQUENCE_COL).alias("_last")
    )
    group_window = Window.partitionBy(*keys)
    running_count = F.sum("_rows").over(group_window.orderBy(SLICE_COL))
    size_exprs = [F.sum("_rows").over(group_window).alias(size_col)] if size_col else []
    offsets = stats.select(
        *keys, SLICE_COL, (running_count - col("_last")).alias("_shift"), *size_exprs
    )
    return (
        join_null_safe(partitioned, broadcast_if_small(offsets), [*keys, SLICE_COL])
        .withColumn(row_num_col, col(SEQUENCE_COL) + col("_shift"))
        .drop(SLICE_COL, SEQUENCE_COL, "_shift")
    )


def rank_descending(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    id_col: str,
    rank_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Rank each group's rows by descending value. As with SQL `RANK`, ties share a rank and leave gaps."""
    numbered = with_group_row_number(
        df, keys, [desc(value_col), id_col], "_number", size_col
    )
    ranks = numbered.groupBy(*keys, value_col).agg(F.min("_number").alias(rank_col))
    return join_group_summary(numbered, ranks, [*keys, value_col]).drop("_number")


def median_by_row_number(
    value_col: ColumnOrName, row_num_col: str, size_col: str
) -> Column:
    """Return an aggregate for the exact median of a group numbered in `value_col` order by `with_group_row_number`."""
    is_middle_row = (col(row_num_col) * 2 - col(size_col)).between(0, 2)
    return avg(when(is_middle_row, as_column(value_col)))
