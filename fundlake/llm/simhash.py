"""SimHash near-duplicate detection, with candidates pruned by the pigeonring principle (Qin and Xiao, 2018).

Arrange a fingerprint's bits as a ring of m segments. If two fingerprints differ in at most d bits, there is a start
from which every chain of l consecutive segments differs in at most l * d / m bits. With m = d + 1 the first segment
must match exactly, so it serves as a bucket key. Within a bucket the longer chains prune the candidates, and the full
Hamming distance is only computed for the remaining pairs.

Fingerprints are deduplicated first. A bucket that is still oversized is split rather than truncated: its members
share the key bits, so their remaining bits form a smaller ring with the same d, which is bucketed again. Each bucket
emits spanning star edges instead of all matching pairs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    from_json,
    lit,
    posexplode,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fundlake.llm.batches import TextBatch, rebatch_by_key
from fundlake.llm.components import (
    EDGE_SCHEMA,
    to_star_edges,
    find_connected_components,
)
from fundlake.llm.corpus import map_texts, row_key, unique_column_name, text_bytes
from fundlake.llm.sieve import BloomFilteredTable
from fundlake.operators.joins import join_group_summary
from fundlake.operators.selection import union_all
from fundlake.scratch import scratch_table

HASH_SEED = 42

_SPACE = re.compile(rb"\s")
_BLOCK_BYTES, _BLOCK_ROWS = 1 << 18, 1 << 16
# Bit masks are signed 64-bit integers, matching how Spark stores them.
_ALL_BITS_MASK = -1


def _iter_word_blocks(text: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(text):
        whitespace = _SPACE.search(text, start + _BLOCK_BYTES)
        end = whitespace.start() if whitespace else len(text)
        yield text[start:end].lower().split()
        start = end


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of the ASCII-lowercased text: the bits set in over half of its shingles' XXH64 hashes."""
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for block in _iter_word_blocks(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + block
        shingles = map(
            b" ".join, zip(*[words[shift:] for shift in range(shingle_words)])
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return xxh64_intdigest(b" ".join(words), HASH_SEED)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Add a 64-bit `fingerprint`. Text shorter than a shingle is hashed as one shingle; text with no words gets 0."""

    def hash_batch(texts: TextBatch) -> list[np.ndarray]:
        return [
            np.array(
                [fingerprint(text, shingle_words) for text in texts.to_list()],
                np.uint64,
            ).view(np.int64)
        ]

    return map_texts(docs, text_bytes(), "fingerprint long", lambda: hash_batch)


def _segment_masks(ring: int, max_distance: int) -> list[int]:
    """Split a ring's bits into `max_distance` + 1 segments and return their masks."""
    bits = np.int64(1) << np.arange(64)
    return [
        int(np.bitwise_or.reduce(part))
        for part in np.array_split(bits[bits & ring != 0], max_distance + 1)
    ]


def _bucket_by_first_segment(
    fingerprints: DataFrame, rings: list[int], max_distance: int
) -> DataFrame:
    """Explode each (`fingerprint`, `ring`) row by chain `start`, adding its `bucket` and remaining bit mask, `rest`."""
    remaining_masks = {
        ring: [ring & ~segment for segment in _segment_masks(ring, max_distance)]
        for ring in rings
    }
    masks = from_json(lit(json.dumps(remaining_masks)), "map<string,array<bigint>>")[
        col("ring").cast("string")
    ]
    key_bits = col("fingerprint").bitwiseAND(bitwise_not("rest"))
    exploded = fingerprints.select(
        "fingerprint", "ring", posexplode(masks).alias("start", "rest")
    )
    return exploded.withColumn("bucket", xxhash64("ring", "start", key_bits))


def _build_bounded_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Build buckets of at most `max_bucket_size` fingerprints; every close pair shares one at a valid chain start."""
    pending = fingerprints.withColumn("ring", lit(_ALL_BITS_MASK).cast("long"))
    rings = [_ALL_BITS_MASK]
    completed = []
    # A ring with fewer bits than segments cannot be split, but holds at most 2**max_distance fingerprints.
    limit = max(max_bucket_size, 2**max_distance)
    while True:
        bucketed = _bucket_by_first_segment(pending, rings, max_distance)
        oversized = scratch_table(
            bucketed.groupBy("bucket", "rest").count().filter(col("count") > limit),
            "crowded",
        )
        rings = [row.rest for row in oversized.select("rest").distinct().collect()]
        if not rings:
            return union_all([*completed, bucketed]).drop("rest")
        completed.append(bucketed.join(oversized, "bucket", "left_anti"))
        to_split = bucketed.join(oversized, "bucket", "left_semi").select(
            "fingerprint", col("rest").alias("ring")
        )
        pending = scratch_table(to_split.distinct(), "members")


def find_close_pairs(
    hashes: np.ndarray, buckets: np.ndarray, ring: int, start: int, max_distance: int
) -> np.ndarray:
    """Return a 2 x N array of same-bucket pairs within `max_distance` that pass every chain threshold from `start`."""
    segment_masks = np.roll(_segment_masks(ring, max_distance), -start)
    chain_masks = np.bitwise_or.accumulate(segment_masks).view(np.uint64)
    left_indices = np.arange(len(hashes))
    pairs = [np.empty((2, 0), np.int64)]
    for offset in count(1):
        left_indices = left_indices[left_indices + offset < len(hashes)]
        left_indices = left_indices[
            buckets[left_indices] == buckets[left_indices + offset]
        ]
        if not len(left_indices):
            return np.concatenate(pairs, axis=1)
        candidates = left_indices
        diffs = (hashes[left_indices] ^ hashes[left_indices + offset]).view(np.uint64)
        for length in range(2, len(chain_masks)):
            in_budget = np.bitwise_count(
                diffs & chain_masks[length - 1]
            ) <= length * max_distance // len(chain_masks)
            candidates = candidates[in_budget]
            diffs = diffs[in_budget]
        matches = candidates[np.bitwise_count(diffs) <= max_distance]
        pairs.append(np.stack([hashes[matches], hashes[matches + offset]]))


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return edges that give distinct fingerprints the same connected components as all pairs within `max_distance`."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "bucket", _BLOCK_ROWS):
            hashes = block["fingerprint"].to_numpy()
            buckets = block["bucket"].to_numpy()
            rings = block["ring"].to_numpy()
            starts = block["start"].to_numpy()
            pairs = []
            for ring, start in set(zip(rings.tolist(), starts.tolist())):
                in_group = (rings == ring) & (starts == start)
                pairs.append(
                    find_close_pairs(
                        hashes[in_group], buckets[in_group], ring, start, max_distance
                    )
                )
            yield to_star_edges(*np.concatenate(pairs, axis=1))

    bucketed = _build_bounded_buckets(
        fingerprints.select("fingerprint"), max_distance, max_bucket_size
    )
    return (
        bucketed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(build_edges, EDGE_SCHEMA)
    )


def _assign_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each document's `key`, `fingerprint` and canonical key (`keeper`), the lowest key in its group."""
    hashed = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    fingerprints = scratch_table(
        hashed.select(row_key().alias("key"), "fingerprint"), "fingerprints"
    )
    distinct = scratch_table(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("lowest")),
        "distinct",
    )
    roots = find_connected_components(
        build_fingerprint_edges(distinct, max_distance, max_bucket_size)
    ).toDF("fingerprint", "root")
    components = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    canonical = join_group_summary(
        components,
        components.groupBy("root").agg(F.min("lowest").alias("keeper")),
        ["root"],
    )
    return fingerprints.join(canonical.select("fingerprint", "keeper"), "fingerprint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`, the lowest id in its connected component.

    Fingerprints cover the full text and are connected when their Hamming distance is at most `max_distance`.
    `max_bucket_size` only affects partitioning, not the result. Texts with no words, including nulls, have fingerprint
    0 and are matched like any other. Duplicate rows are preserved, and empty input gives empty output. `component_id`
    is null only if every id in the group is null. Other input columns are dropped.
    """
    return _assign_canonical_keys(
        docs, shingle_words, max_distance, max_bucket_size
    ).select("key.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Keep the row with the lowest id in each of the `near_duplicate_groups`, with its columns unchanged.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    counts = (
        _assign_canonical_keys(docs, shingle_words, max_distance, max_bucket_size)
        .groupBy("key", "keeper")
        .count()
    )
    is_canonical = col("key") == col("keeper")
    key_col = unique_column_name(docs, "key")
    duplicates = counts.filter(~is_canonical | (col("count") > 1)).select(
        col("key").alias(key_col), is_canonical.alias("stays")
    )
    lookup = BloomFilteredTable(duplicates, key_col)
    keyed = docs.withColumn(key_col, row_key())
    deduped = lookup.unlisted(keyed)
    tied_keys = lookup.listed.filter("stays").select(key_col)
    if tied_keys.count():
        deduped = deduped.unionByName(
            BloomFilteredTable(tied_keys, key_col)
            .matching(keyed)
            .dropDuplicates([key_col])
        )
    return deduped.drop(key_col)
