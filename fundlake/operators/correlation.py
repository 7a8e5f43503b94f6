"""Pairwise Pearson correlations between the series in a group, computed by tiled matrix multiplication.

A self-join on date would shuffle one row per pair and day. Instead, each series is collected into one row, each
group is split into blocks of bounded size, and a task multiplies one pair of blocks (a tile). A task holds at most
two blocks and emits only final results that meet the thresholds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    unix_date,
)

from fundlake.operators.ordered import with_group_row_number
from fundlake.scratch import materialize
from fundlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_SERIES = 128

# A variance this small relative to the sum of squares may be just floating-point cancellation error.
_CANCELLATION_THRESHOLD = 1e-6


def _pearson(x: np.ndarray, y: np.ndarray) -> float:
    """Return a numerically stable correlation over two series' common days, or NaN if either is constant on them."""
    common = ~np.isnan(x) & ~np.isnan(y)
    x, y = x[common], y[common]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan


def _correlate_blocks(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return common day counts and correlations between the rows of two matrices. NaN marks a missing day."""
    mask_x, mask_y = (np.isfinite(block).astype(float) for block in (left, right))
    x, y = (
        np.nan_to_num(block - np.nanmedian(block, axis=1, keepdims=True))
        for block in (left, right)
    )
    days = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    sum_sq_x = x**2 @ mask_y.T
    sum_sq_y = mask_x @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / days
        sq_dev_y = sum_sq_y - sum_y**2 / days
        correlation = (x @ y.T - sum_x * sum_y / days) / np.sqrt(sq_dev_x * sq_dev_y)
    is_unstable = (sq_dev_x < _CANCELLATION_THRESHOLD * sum_sq_x) | (
        sq_dev_y < _CANCELLATION_THRESHOLD * sum_sq_y
    )
    for i, j in np.argwhere(is_unstable & (days >= min_days)):
        correlation[i, j] = _pearson(left[i], right[j])
    return days.astype(np.int64), np.clip(correlation, -1.0, 1.0)


def _correlate_tile(
    tile: pa.Table, min_days: int, min_correlation: float | None
) -> pa.Table:
    days = tile["days"].combine_chunks()
    values = tile["values"].combine_chunks()
    unique_days, day_indices = np.unique(days.flatten().to_numpy(), return_inverse=True)
    matrix = np.full((len(tile), len(unique_days)), np.nan)
    matrix[days.value_parent_indices().to_numpy(), day_indices] = (
        values.flatten().to_numpy()
    )

    block = tile["block"].to_numpy()
    ids = tile["id"].to_numpy()
    left = block == tile["left_block"].to_numpy()
    right = block == tile["right_block"].to_numpy()
    common_days, correlation = _correlate_blocks(matrix[left], matrix[right], min_days)
    is_candidate = (ids[left, None] < ids[None, right]) & (common_days >= min_days)
    i, j = np.nonzero(
        is_candidate
        if min_correlation is None
        else is_candidate & (correlation >= min_correlation)
    )
    return pa.table(
        {
            "group": pa.repeat(tile["group"][0], len(i)),
            "id_a": ids[left][i],
            "id_b": ids[right][j],
            "common_days": common_days[i, j],
            "correlation": pa.array(
                correlation[i, j], mask=np.isnan(correlation[i, j])
            ),
        }
    )


def _link_tile(tile: pa.Table, min_days: int, min_correlation: float) -> pa.Table:
    """Return each linked series' degree and the minimum id of its connected component, both within this tile."""
    pairs = _correlate_tile(tile, min_days, min_correlation)
    endpoint_ids = np.concatenate([pairs["id_a"].to_numpy(), pairs["id_b"].to_numpy()])
    ids, src, degrees = np.unique(endpoint_ids, return_inverse=True, return_counts=True)
    dst = np.roll(src, len(pairs))
    labels = np.arange(len(ids))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
    return pa.table({"id": ids, "links": degrees, "reaches": ids[labels]})


def _group_by_block_pair(
    observations: DataFrame, min_days: int, block_size: int
) -> GroupedData:
    """Split each group's series into blocks, then replicate and group them by block pair."""
    series = materialize(
        observations.toDF("group", "id", "day", "value")
        .groupBy("group", "id")
        .agg(
            collect_list(struct(unix_date("day").alias("day"), "value")).alias("points")
        )
        .filter(size("points") >= min_days)
        .select(
            "group",
            "id",
            col("points.day").alias("days"),
            col("points.value").alias("values"),
        )
    )
    block, last_block = (
        floor((col(name) - 1) / block_size) for name in ("place", "members")
    )
    tiles = (
        with_group_row_number(series, ["group"], ["id"], "place", "members")
        .withColumns({"block": block, "partner": explode(sequence(lit(0), last_block))})
        .withColumns(
            {
                "left_block": least("block", "partner"),
                "right_block": greatest("block", "partner"),
            }
        )
    )
    return tiles.groupBy("group", "left_block", "right_block")


def correlate_within_groups(
    observations: DataFrame,
    min_days: int,
    min_correlation: float | None = None,
    block_size: int = BLOCK_SERIES,
) -> DataFrame:
    """Correlate each pair of series in a group over their common days, requiring at least `min_days` of them.

    `observations` has the columns (group, id, date, value), with one row per id and date and no nulls. The
    result has (`group`, `id_a`, `id_b`, `common_days`, `correlation`), with `id_a` < `id_b`. A correlation is null
    if either series is constant on the common days. If `min_correlation` is set, only pairs that meet it are kept.
    """
    (_, group_type), (_, id_type), *_ = observations.dtypes
    schema = f"`group` {group_type}, id_a {id_type}, id_b {id_type}, common_days bigint, correlation double"
    return _group_by_block_pair(observations, min_days, block_size).applyInArrow(
        lambda tile: _correlate_tile(tile, min_days, min_correlation), schema
    )


def link_within_groups(
    observations: DataFrame,
    min_days: int,
    min_correlation: float,
    block_size: int = BLOCK_SERIES,
) -> DataFrame:
    """Summarize the graph of `correlate_within_groups` pairs per tile, without emitting individual pairs.

    Returns one row of (`id`, `links`, `reaches`) per linked series and tile. A series' `links` sum to its degree,
    and the edges from `id` to `reaches` have the same connected components as the full graph.
    """
    _, (_, id_type), *_ = observations.dtypes
    return _group_by_block_pair(observations, min_days, block_size).applyInArrow(
        lambda tile: _link_tile(tile, min_days, min_correlation),
        f"id {id_type}, links bigint, reaches {id_type}",
    )
