"""Running aggregates per key for skewed data, where a few keys may have far too many rows for one task.

`compute_running_aggregates` splits groups by row count. Normal-sized groups use standard windows, which share one
shuffle. Hot groups are range-partitioned into slices as described in `fundlake.operators.ordered`. Both paths expose
the same interface, so callers write their logic once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, last, lit, struct, when

from fundlake.functions.exact import split_for_exact_sum
from fundlake.operators.joins import broadcast_if_small, join_null_safe
from fundlake.operators.ordered import SEQUENCE_COL, SLICE_COL, range_partition_groups
from fundlake.scratch import scratch_table

# Maximum number of rows from a single group to process in one task.
MAX_GROUP_ROWS_SETTING = "spark.fundlake.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

NamedColumns = Mapping[str, Column]


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


class WindowedGroups:
    """Running aggregates over ordered groups, using one window partition per group.

    For each named expression, the methods add an aggregate over the group's preceding rows, excluding the current
    row. They accept `self.rows` or any DataFrame derived from it by filtering and adding columns.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self.rows = rows
        self.keys = keys
        self.order = order_by

    def sums_before(self, rows: DataFrame, **exprs: Column) -> DataFrame:
        """Add the sum of each expression over the preceding rows, or 0 on a group's first row."""
        sums_df = self._fold(
            rows,
            exprs,
            F.sum,
            lambda local, carry: coalesce(local + carry, local, carry),
        )
        return sums_df.withColumns({name: coalesce(name, lit(0)) for name in exprs})

    def tally_before(
        self, rows: DataFrame, count_expr: Column, amount_col: str, output_col: str
    ) -> DataFrame:
        """Add the count and amount totals of the preceding rows as a struct, for use with `running_total_delta`."""
        decimal_part, remainder = split_for_exact_sum(amount_col)
        sum_exprs = {
            "_count": count_expr,
            "_decimals": decimal_part,
            "_rest": remainder,
        }
        return (
            self.sums_before(rows, **sum_exprs)
            .withColumn(output_col, struct(*sum_exprs))
            .drop(*sum_exprs)
        )

    def maxima_before(self, rows: DataFrame, **exprs: Column) -> DataFrame:
        """Add the maximum of each expression over the preceding rows, or null on a group's first row."""
        return self._fold(rows, exprs, F.max, greatest)

    def latest_before(self, rows: DataFrame, **exprs: Column) -> DataFrame:
        """Add the last non-null value of each expression over the preceding rows."""
        window = _preceding_rows_window(self.keys, self.order)
        return rows.withColumns(
            {name: last(expr, True).over(window) for name, expr in exprs.items()}
        )

    def _fold(
        self,
        rows: DataFrame,
        exprs: NamedColumns,
        agg_func: Callable,
        merge_func: Callable,
    ) -> DataFrame:
        """Apply `agg_func` over the preceding rows. Subclasses use `merge_func` to merge two partial aggregates."""
        window = _preceding_rows_window(self.keys, self.order)
        return rows.withColumns(
            {name: agg_func(expr).over(window) for name, expr in exprs.items()}
        )


class SlicedGroups(WindowedGroups):
    """Skew-safe `WindowedGroups` that uses one window partition per slice and merges in earlier slices' aggregates."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        # Use one task per slice. The window's default hash partitioning would distribute the slices unevenly.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        super().__init__(
            range_partition_groups(rows, keys, order_by).repartitionById(
                num_partitions, SLICE_COL
            ),
            [*keys, SLICE_COL],
            [SEQUENCE_COL],
        )
        self.group_keys = keys

    def latest_before(self, rows: DataFrame, **exprs: Column) -> DataFrame:
        # Structs compare field by field, so the maximum (sequence number, value) pair holds the latest value.
        sequenced = {
            name: when(expr.isNotNull(), struct(SEQUENCE_COL, expr.alias("value")))
            for name, expr in exprs.items()
        }
        return self.maxima_before(rows, **sequenced).withColumns(
            {name: col(name)["value"] for name in exprs}
        )

    def _fold(
        self,
        rows: DataFrame,
        exprs: NamedColumns,
        agg_func: Callable,
        merge_func: Callable,
    ) -> DataFrame:
        slice_aggs_df = rows.groupBy(*self.keys).agg(
            *[agg_func(expr).alias(name) for name, expr in exprs.items()]
        )
        preceding_slices = _preceding_rows_window(self.group_keys, [SLICE_COL])
        carry_struct = struct(
            *[agg_func(name).over(preceding_slices).alias(name) for name in exprs]
        )
        carry_df = broadcast_if_small(
            slice_aggs_df.select(*self.keys, carry_struct.alias("_carried"))
        )
        joined_df = join_null_safe(
            super()._fold(rows, exprs, agg_func, merge_func),
            carry_df,
            self.keys,
            "left",
        )
        merged_aggs = {
            name: merge_func(col(name), col("_carried")[name]) for name in exprs
        }
        return joined_df.withColumns(merged_aggs).drop("_carried")


def running_total_delta(
    start_total: Column, end_total: Column
) -> tuple[Column, Column]:
    """Return the count and exact amount added between two running totals. A null `start_total` is treated as zero."""
    count, decimal_part, remainder = (
        end_total[field].cast(dtype) - coalesce(start_total[field].cast(dtype), lit(0))
        for field, dtype in (
            ("_count", "long"),
            ("_decimals", "decimal(37,10)"),
            ("_rest", "double"),
        )
    )
    return count, decimal_part.cast("double") + remainder


def compute_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, type[WindowedGroups]], DataFrame],
) -> DataFrame:
    """Apply `transform` with `WindowedGroups` for normal keys and `SlicedGroups` for hot keys; union the results."""
    max_rows = int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    rows = scratch_table(rows, "groups")
    hot_keys_df = broadcast_if_small(
        rows.groupBy(*keys).count().filter(col("count") > max_rows).select(*keys)
    )
    if hot_keys_df.isEmpty():
        return transform(rows, WindowedGroups)
    normal_df, hot_df = (
        join_null_safe(rows, hot_keys_df, keys, how)
        for how in ("left_anti", "left_semi")
    )
    return transform(normal_df, WindowedGroups).unionByName(
        transform(hot_df, SlicedGroups)
    )
