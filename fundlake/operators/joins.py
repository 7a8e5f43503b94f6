"""Join operators that are not built into Spark.

No table that grows with the data is broadcast without a size check, including the fund list. Plain joins leave the
strategy to Spark, which broadcasts a side it has measured to be small, and otherwise shuffles both sides and splits
skewed partitions across tasks (see `fundlake.session.RUNTIME_DEFAULTS`).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from fundlake.operators.series import expand_to_daily
from fundlake.scratch import materialize

MAX_BROADCAST_ROWS_SETTING = "spark.fundlake.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 200_000

# The Bloom filter bitmap has at most 2^19 64-bit words.
_BITMAP_WORD_BITS = 19


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if its row count is within the configured limit.

    Otherwise Spark would only learn its size after starting to shuffle the other side.
    """
    max_rows = int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS)
        )
    )
    materialized = materialize(df)
    return broadcast(materialized) if materialized.count() <= max_rows else materialized


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality. Supports inner, left, semi and anti joins."""
    renamed = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a summary that was just aggregated by the same, possibly skewed, keys.

    A plain join would reuse the aggregation's partitioning, but Spark's skew join optimization only applies when both
    sides come directly from a shuffle. A null-safe join hashes its keys differently, which forces both shuffles.
    """
    return join_null_safe(df, summary, keys, how)


def asof_join(
    events: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    event_date_col: str,
    series_date_col: str,
    max_days: int,
    direction: Literal["backward", "forward"] = "backward",
) -> DataFrame:
    """Left join each event to the nearest series row with the same key, within `max_days` in the given direction.

    `series` has one row per key and date. Each row is expanded to the days for which it is the nearest match,
    which turns the search into an equi-join on key and day. No window is applied to the events, and the events
    of a hot key are distributed by day.
    """
    fill_direction = "later" if direction == "backward" else "earlier"
    daily = expand_to_daily(
        series, keys, series_date_col, event_date_col, fill_direction, max_days
    )
    # Force a sort-merge join: Spark's size estimate ignores the row expansion and could pick an oversized broadcast.
    return events.join(daily.hint("merge"), [*keys, event_date_col], "left")


def with_bloom_filter_flag(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is false only if the row's key is definitely not in `lookup_df`. Matching is null-safe.

    Only a fixed-size Bloom filter is broadcast, so a later exact join only needs to shuffle the flagged rows.
    The false positive rate is 3% with a million keys in `lookup_df`, and close to 100% with a hundred million.
    """
    key_hash = xxhash64(*keys)
    word_index = shiftrightunsigned(key_hash, 64 - _BITMAP_WORD_BITS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = materialize(
        lookup_df.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )
    joined = df.join(broadcast(bitmap), word_index == col("_word"), "left")
    return joined.withColumn(
        flag_col, coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    ).drop("_word", "_bits")
