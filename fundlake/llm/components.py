"""Connected components of a large graph, using alternating star contractions (Kiveris et al., 2014).

Each iteration first contracts every task's edges into stars in memory, which saves many distributed iterations, and
then redirects each edge to its parent's minimum neighbour. Edges are partitioned by their higher endpoint to avoid
skew: the root of a huge component is never a grouping key. Each iteration is written to the shared scratch directory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from fundlake.llm.batches import rebatch_by_key
from fundlake.operators.joins import join_group_summary
from fundlake.scratch import scratch_table

EDGE_SCHEMA = "node long, parent long"
_EDGES_PER_BLOCK = 1_000_000


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Convert node pairs to `EDGE_SCHEMA` edges from each non-root node to the minimum node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(left))
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[roots[is_leaf]]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_key(batches, "node", _EDGES_PER_BLOCK):
        yield to_star_edges(block["node"].to_numpy(), block["parent"].to_numpy())


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return the `root` of each non-root `node`. Edges must match `EDGE_SCHEMA` and point to the lower node."""
    while True:
        partitioned_df = (
            edges.select("node", "parent")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        stars_df = scratch_table(
            partitioned_df.mapInArrow(_contract_edges, EDGE_SCHEMA), "stars"
        )
        parents_df = stars_df.groupBy("node").agg(
            F.min("parent").alias("lowest"), F.max("parent").alias("highest")
        )
        grandparents_df = parents_df.select(col("node").alias("parent"), "lowest")
        redirected_df = join_group_summary(
            stars_df, grandparents_df, ["parent"], "left"
        ).select(
            "node",
            coalesce("lowest", "parent").alias("parent"),
            col("lowest").isNotNull().alias("unsettled"),
        )
        merge_edges_df = parents_df.filter(col("lowest") < col("highest")).select(
            "highest", "lowest", lit(True)
        )
        edges = scratch_table(redirected_df.union(merge_edges_df), "links")
        if not edges.filter("unsettled").count():
            return edges.select("node", col("parent").alias("root")).distinct()
