"""Row selection: deduplication by key, latest snapshot and top-k.

Every per-key operator reduces rows map-side before the shuffle, so even a key with billions of rows does not
overload a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, min_by, row_number, struct

from fundlake.functions import ColumnOrName


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable,
    extra_aggs: dict[str, Column],
) -> DataFrame:
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    # Aggregate each column separately, rather than as one struct, so Spark can prune unused columns.
    column_aggs = {
        name: agg_func(name, sort_key) for name in rows.columns if name not in keys
    }
    agg_exprs = [expr.alias(name) for name, expr in (column_aggs | extra_aggs).items()]
    return (
        rows.groupBy(*keys)
        .agg(*agg_exprs)
        .select(*dict.fromkeys([*rows.columns, *extra_aggs]))
    )


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest `order_by` values. Null keys are treated as equal.

    `extra_aggs` are computed over all rows of each key, and either add columns or replace those of the same name.
    """
    return _deduplicate_by_key(rows, keys, order_by, min_by, extra_aggs)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Deduplicate like `keep_first`, but keep the row with the highest `order_by` values."""
    return _deduplicate_by_key(rows, keys, order_by, max_by, extra_aggs)


def first_and_last(
    rows: DataFrame, keys: Sequence[str], order_by: str, value_col: str
) -> DataFrame:
    """Return each key's first and last value by `order_by` as `start_<value_col>` and `end_<value_col>` in one scan."""
    return rows.groupBy(*keys).agg(
        min_by(value_col, order_by).alias(f"start_{value_col}"),
        max_by(value_col, order_by).alias(f"end_{value_col}"),
    )


def latest_snapshot(rows: DataFrame, order_by: str) -> DataFrame:
    """Return the rows whose `order_by` value equals the table-wide maximum."""
    return rows.filter(col(order_by) == rows.agg(F.max(order_by)).scalar())


def top_k(rows: DataFrame, value_col: str, k: int, tiebreak_col: str) -> DataFrame:
    """Return the top `k` rows by `value_col` descending, breaking ties by `tiebreak_col` ascending."""
    return rows.orderBy(desc(value_col), tiebreak_col).limit(k)


def first_k_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows per key by `order_by`, with a 1-based row number in `rank_col`.

    For `k` up to 1,000, Spark applies the limit in each task before the shuffle, so hot keys are safe.
    """
    ranked_df = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= k)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
