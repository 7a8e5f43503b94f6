"""Window operations on time series.

Every operator requires at most one row per key and date, so deduplicate or aggregate by day first. Window size is
then bounded by the date range, regardless of how many raw rows a key had.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    explode,
    first,
    floor,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)

from fundlake.functions import ColumnOrName
from fundlake.functions.exact import exact_net, exact_sum, rounded_percent


def forward_fill(column: ColumnOrName, window: WindowSpec) -> Column:
    """Return the last non-null value up to and including the current row of an ordered window, with no gap limit."""
    return last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def fill_gaps(column: ColumnOrName, window: WindowSpec) -> Column:
    """Forward-fill nulls, and backfill leading nulls with the first non-null value of the series.

    The first value is computed once over the whole partition, because a frame starting at the current row would
    be re-evaluated for every row.
    """
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return coalesce(
        forward_fill(column, window), first(column, ignorenulls=True).over(full_window)
    )


def expand_to_daily(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    output_col: str,
    direction: Literal["later", "earlier"] = "later",
    max_days: int | None = None,
) -> DataFrame:
    """Expand each row to one row per day, from `date_col` up to but excluding the key's adjacent row in `direction`.

    The day is written to `output_col`. With `max_days`, a row is extended by at most that many days, including past
    the end of its series. Without it, gaps of any length are filled but the series is not extended.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    adjacent_date, step = (
        (lead(date_col), 1) if direction == "later" else (lag(date_col), -1)
    )
    gap_days = F.abs(datediff(adjacent_date.over(window), date_col)) - 1
    fill_days = (
        coalesce(gap_days, lit(0))
        if max_days is None
        else least(gap_days, lit(max_days))
    )
    return (
        df.withColumn("_reach", fill_days)
        .withColumn("_offset", explode(sequence(lit(0), "_reach")))
        .withColumn(output_col, date_add(date_col, col("_offset") * step))
        .drop("_reach", "_offset")
    )


def with_growth(
    df: DataFrame, old_col: str, new_col: str, growth_col: str
) -> DataFrame:
    """Add the percentage change from `old_col` to `new_col`, rounded to two decimal places."""
    return df.withColumn(growth_col, exact_net([new_col], [old_col])).withColumn(
        growth_col, rounded_percent(growth_col, old_col)
    )


def trailing_extremes(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    days: int,
    max_col: str,
    min_col: str,
) -> DataFrame:
    """Add the rolling maximum and minimum per key over the trailing `days` days, including the current day.

    A sliding window would rescan its whole frame for every row. Instead, dates are split into blocks of `days` days,
    so each frame is a suffix of one block plus a prefix of the next, and both are running aggregates.
    """
    is_original = col("_own")
    epoch_day = unix_date(date_col)
    exploded_df = df.withColumn("_own", explode(lit([True, False]))).withColumns(
        {
            "_block": floor(epoch_day / days) + (~is_original).cast("int"),
            "_place": pmod(epoch_day, lit(days)),
        }
    )
    block_window = Window.partitionBy(*keys, "_block")
    prefix = block_window.orderBy("_place")
    suffix = block_window.orderBy(desc("_place")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    segments = [
        (when(is_original, col(value_col)), prefix),
        (when(~is_original, col(value_col)), suffix),
    ]
    rolling_aggs = {
        max_col: greatest(*[F.max(expr).over(window) for expr, window in segments]),
        min_col: least(*[F.min(expr).over(window) for expr, window in segments]),
    }
    return (
        exploded_df.withColumns(rolling_aggs)
        .filter(is_original)
        .drop("_own", "_block", "_place")
    )


def with_period_growth(
    df: DataFrame, period_col: str, value_col: str, prev_col: str, growth_col: str
) -> DataFrame:
    """Add the previous available period's value and the percentage change from it. Expects one row per period."""
    return with_growth(
        df.withColumn(prev_col, lag(value_col).over(Window.orderBy(period_col))),
        prev_col,
        value_col,
        growth_col,
    )


def with_share_of_total(df: DataFrame, **share_cols: str) -> DataFrame:
    """Add each row's percentage of the given columns' grand totals. Expects input already aggregated to a few rows."""
    totals_df = df.withColumns(
        {
            name: exact_sum(column, Window.partitionBy())
            for name, column in share_cols.items()
        }
    )
    return totals_df.withColumns(
        {name: rounded_percent(column, name) for name, column in share_cols.items()}
    )
