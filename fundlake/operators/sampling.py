"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, shiftright, xxhash64

from fundlake.operators.joins import broadcast_if_small, join_null_safe
from fundlake.operators.ordered import with_group_row_number
from fundlake.scratch import materialize

_BAND_BITS = 10


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample ceil(n / `one_in`) rows from each stratum of n rows, adding `stratum_rows` and a sampling `weight`.

    The rows with the lowest hashes of the unique `id_col` are selected, so the result is independent of
    partitioning and row order. A histogram of the hashes identifies the bucket in which each stratum reaches its
    sample size, and only the rows up to and including that bucket are sorted.
    """
    hashed_df = materialize(df.withColumn("_lot", xxhash64(lit(seed), id_col)))
    bucket = shiftright("_lot", 64 - _BAND_BITS)
    stratum_window = Window.partitionBy(*strata)
    quota = ceil(col("stratum_rows") / one_in)
    cutoffs_df = (
        hashed_df.groupBy(*strata, bucket.alias("_band"))
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn("_reached", F.sum("count").over(stratum_window.orderBy("_band")))
        .filter(col("_reached") >= quota)
        .groupBy(*strata, "stratum_rows")
        .agg(F.min("_band").alias("_band"))
    )
    candidates_df = join_null_safe(
        hashed_df, broadcast_if_small(cutoffs_df), strata
    ).filter(bucket <= col("_band"))
    sample_df = with_group_row_number(
        candidates_df, strata, ["_lot", id_col], "_draw"
    ).filter(col("_draw") <= quota)
    return sample_df.select(
        *df.columns, "stratum_rows", (col("stratum_rows") / quota).alias("weight")
    )
