"""An exact set overlap join that finds pairs of sets with at least two members in common.

A member of n sets generates n * n / 2 candidate pairs, so a member of nearly every set would generate nearly all
pairs, most with no other overlap. Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006) avoids this with no
false negatives. Each set's prefix excludes its most frequent member, the one in the most sets. The rarer of two
common members is in both prefixes, so the pair is still generated, and one lookup then completes the count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fundlake.operators.joins import join_group_summary
from fundlake.scratch import materialize

BLOCK_SETS = 256


def _count_pairs(memberships: DataFrame, block_size: int) -> DataFrame:
    """Count common members per pair of sets, salting the self-join to split a frequent member's sets into blocks."""
    num_blocks = ceil(col("width") / block_size)
    salt = pmod(xxhash64("set"), num_blocks)
    all_salts = explode(sequence(lit(0), num_blocks - 1))
    left = memberships.select("member", col("set").alias("set_a"), salt.alias("block"))
    right = memberships.select(
        "member", col("set").alias("set_b"), all_salts.alias("block")
    )
    # Force a sort-merge join: a broadcast join would not redistribute a member's blocks across tasks.
    pairs = left.join(right.hint("merge"), ["member", "block"]).filter(
        col("set_a") < col("set_b")
    )
    return pairs.groupBy("set_a", "set_b").agg(count("*").alias("shared"))


def find_overlapping_sets(
    memberships: DataFrame, block_size: int = BLOCK_SETS
) -> DataFrame:
    """Return overlapping pairs as (`set_a`, `set_b`, `size_a`, `size_b`, `shared`) from non-null (set, member) rows."""
    deduped = materialize(memberships.toDF("set", "member").distinct())
    frequencies = deduped.groupBy("member").agg(count("*").alias("width"))
    ranked = join_group_summary(deduped, frequencies, ["member"]).withColumn(
        "breadth", struct("width", "member")
    )
    set_stats = materialize(
        ranked.groupBy("set").agg(
            count("*").alias("size"), F.max("breadth").alias("widest")
        )
    )
    prefixes = (
        ranked.filter(col("width") > 1)
        .join(set_stats, "set")
        .filter(col("breadth") < col("widest"))
    )

    # Look up only the rarer excluded member: if the more frequent one were in both sets, both would have excluded it.
    a_is_rarer = col("widest_a") <= col("widest_b")
    lookup_keys = {
        "member": least("widest_a", "widest_b")["member"],
        "set": when(a_is_rarer, col("set_b")).otherwise(col("set_a")),
    }
    return (
        _count_pairs(prefixes, block_size)
        .join(set_stats.toDF("set_a", "size_a", "widest_a"), "set_a")
        .join(set_stats.toDF("set_b", "size_b", "widest_b"), "set_b")
        .withColumns(lookup_keys)
        .join(deduped.withColumn("found", lit(1)), ["set", "member"], "left")
        .withColumn("shared", col("shared") + coalesce("found", lit(0)))
        .filter(col("shared") >= 2)
        .select("set_a", "set_b", "size_a", "size_b", "shared")
    )
