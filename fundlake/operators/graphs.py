"""Graph traversal in a number of iterations that is logarithmic in the length of the longest chain.

Every iteration is checkpointed, so query plans stay small and losing an executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from fundlake.operators.selection import union_all
from fundlake.scratch import materialize


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Find each node's terminal node (`end`) and distance to it (`hops`), given one (`node`, `next`) row per node.

    A terminal node has no outgoing edge. Both columns are null for a node whose path leads into a cycle.

    Uses pointer doubling: each iteration replaces a node's pointer with its target's pointer. A chain of length n
    contains chains of all shorter lengths, so once an iteration resolves no chain, the rest must lead into cycles.
    """
    state = materialize(
        edges.select(
            "node", "next", lit(1).cast("long").alias("hops"), lit(False).alias("ended")
        )
    )
    prev_unresolved = None
    num_unresolved = state.count()
    while num_unresolved and num_unresolved != prev_unresolved:
        successors = state.select(
            col("node").alias("next"), struct("next", "hops", "ended").alias("ahead")
        )
        advanced = (
            state.filter(~col("ended"))
            .join(successors, "next", "left")
            .select(
                "node",
                coalesce("ahead.next", "next").alias("next"),
                (col("hops") + coalesce("ahead.hops", lit(0))).alias("hops"),
                coalesce("ahead.ended", lit(True)).alias("ended"),
            )
        )
        state = materialize(advanced.unionByName(state.filter("ended")))
        prev_unresolved = num_unresolved
        num_unresolved = state.filter(~col("ended")).count()
    ended = col("ended")
    return state.select(
        "node",
        when(ended, col("next")).alias("end"),
        when(ended, col("hops")).alias("hops"),
    )


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, if it has one."""
    lookup = roots.toDF(column, "_root")
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_root", column))
        .drop("_root")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with the minimum node of its connected component (`component`).

    The minimum nodes themselves are omitted. Each iteration points nodes at their smallest neighbour and contracts
    the resulting trees to their roots, which at least halves a component every two iterations.
    """
    edges = edges.toDF("low", "high")
    labels = edges.limit(0).toDF("node", "component")
    while True:
        canonical_edges = edges.select(
            least("low", "high").alias("low"), greatest("low", "high").alias("high")
        )
        edges = materialize(canonical_edges.filter(col("low") < col("high")).distinct())
        if edges.isEmpty():
            return labels
        parents = edges.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("next")
        )
        roots = resolve_chains(parents).select("node", col("end").alias("component"))
        labels = materialize(
            union_all([roots, _replace_with_roots(labels, "component", roots)])
        )
        edges = _replace_with_roots(
            _replace_with_roots(edges, "low", roots), "high", roots
        )
