"""Approximate nearest neighbour search without an all-pairs comparison.

Points are randomly rotated and sorted along a Z-order curve, so that nearby points tend to sort together, and each
block of a few hundred is searched by brute force. Different rotations miss different neighbours, so rotations are
added until the recall measured on a fixed set of probe points reaches the target. Block size does not depend on how
the points cluster, so the cost scales with the number of points rather than the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, ceil, col, floor, xxhash64

from fundlake.operators.ordered import with_group_row_number
from fundlake.operators.selection import first_k_per_key
from fundlake.scratch import materialize
from fundlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_POINTS = 512
MAX_PROBE_POINTS = 256
ROTATIONS_PER_PASS = 4
MAX_ROTATIONS = 256

_PAIRS_SCHEMA = "id bigint, neighbour bigint, distance double"


def _ids_and_vectors(
    points: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors sorted by id, so that a stable sort by distance breaks ties by id."""
    points = pa.table(points).sort_by("id")
    vectors = points["vector"].combine_chunks().flatten().to_numpy()
    return points["id"].to_numpy(), vectors.reshape(len(points), -1)


def _brute_force_knn(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return the `k` nearest candidates for each query point, excluding the point itself."""
    (query_ids, query_vecs), (candidate_ids, candidate_vecs) = _ids_and_vectors(
        queries
    ), _ids_and_vectors(candidates)
    sq_dists = sum(
        (query_vecs[:, dim, None] - candidate_vecs[None, :, dim]) ** 2
        for dim in range(query_vecs.shape[1])
    )
    sq_dists[query_ids[:, None] == candidate_ids[None, :]] = np.inf
    top_k = np.argsort(sq_dists, axis=1, kind="stable")[:, :k]
    distances = np.sqrt(np.take_along_axis(sq_dists, top_k, axis=1))
    rows, ranks = np.nonzero(np.isfinite(distances))
    neighbours = candidate_ids[top_k[rows, ranks]]
    return pa.table(
        {
            "id": query_ids[rows],
            "neighbour": neighbours,
            "distance": distances[rows, ranks],
        }
    )


def _z_order_keys(vectors: np.ndarray, seed: int) -> list[bytes]:
    """Randomly rotate the vectors and interleave their coordinate bits. The arctangent bounds outliers."""
    rng, (count, dims) = np.random.default_rng(seed), vectors.shape
    rotation, _ = np.linalg.qr(rng.normal(size=(dims, dims)))
    normalized = (np.arctan(vectors @ rotation) / np.pi + 0.5 + rng.random(dims)) / 2
    bits = np.unpackbits(
        (normalized * 2**32).astype(">u4").view(np.uint8).reshape(count, dims, 4),
        axis=2,
    )
    return [
        row.tobytes()
        for row in np.packbits(bits.transpose(0, 2, 1).reshape(count, -1), axis=1)
    ]


def _search_blocks(
    points: DataFrame, rotation_seeds: range, k: int, block_size: int
) -> DataFrame:
    """Find each point's `k` nearest neighbours within its block, for every rotation."""

    def add_z_order_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            for seed in rotation_seeds:
                tagged = batch.append_column("turn", pa.repeat(seed, len(batch)))
                yield tagged.append_column(
                    "position", pa.array(_z_order_keys(vectors, seed), pa.binary())
                )

    keyed = points.mapInArrow(
        add_z_order_keys,
        "id bigint, vector array<double>, turn bigint, position binary",
    )
    numbered = with_group_row_number(
        keyed, ["turn"], ["position", "id"], "place", "points"
    )
    # Use evenly sized blocks, since a small remainder block could leave a point with fewer than k candidates.
    block = floor((col("place") - 1) / col("points") * ceil(col("points") / block_size))
    blocks = numbered.select("turn", block.alias("block"), "id", "vector").groupBy(
        "turn", "block"
    )
    return blocks.applyInArrow(
        lambda members: _brute_force_knn(members, members, k), _PAIRS_SCHEMA
    )


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    return first_k_per_key(
        pairs.distinct(), ["id"], ["distance", "neighbour"], k, "rank"
    )


def _exact_kth_distances(points: DataFrame, k: int) -> DataFrame:
    """Compute the exact k-th nearest neighbour distance for up to `MAX_PROBE_POINTS` points in one scan."""
    probes = points.orderBy(xxhash64("id")).limit(MAX_PROBE_POINTS).toArrow()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _brute_force_knn(probes, batch, k).to_batches()

    nearest = first_k_per_key(
        points.mapInArrow(search, _PAIRS_SCHEMA), ["id"], ["distance"], k, "rank"
    )
    return materialize(nearest.groupBy("id").agg(F.max("distance").alias("radius")))


def nearest_neighbours(
    points: DataFrame,
    k: int,
    target_recall: float = 0.96,
    block_size: int = BLOCK_POINTS,
) -> DataFrame:
    """Return (`id`, `neighbour`, `distance`, `rank`) rows for `k` neighbours per point, or all if there are fewer.

    `points` has a unique bigint id and a vector of doubles, mostly of magnitude one or less. Distances are exact
    and Euclidean. The fraction of rows that are true nearest neighbours is approximately `target_recall` or higher.
    Raises `RuntimeError` if that recall cannot be reached.
    """
    points = materialize(points.toDF("id", "vector"))
    if points.count() <= block_size:
        return _top_k_neighbours(_search_blocks(points, range(1), k, block_size), k)
    radii = _exact_kth_distances(points, k)
    top_k = None
    for first_seed in range(0, MAX_ROTATIONS, ROTATIONS_PER_PASS):
        pairs = _search_blocks(
            points, range(first_seed, first_seed + ROTATIONS_PER_PASS), k, block_size
        )
        top_k = materialize(
            _top_k_neighbours(
                pairs if top_k is None else pairs.unionByName(top_k.drop("rank")), k
            )
        )
        is_true_neighbour = (col("distance") <= col("radius")).cast("double")
        recall = (
            top_k.join(broadcast(radii), "id").agg(avg(is_true_neighbour)).first()[0]
        )
        if recall >= target_recall:
            return top_k
    raise RuntimeError(
        f"Only {recall:.0%} of the true neighbours were found in {MAX_ROTATIONS} turns; use larger blocks"
    )
