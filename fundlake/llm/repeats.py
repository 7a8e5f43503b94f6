"""Exact substring deduplication: remove long passages that occur more than once in a corpus, using suffix arrays.

A corpus-wide suffix array would shuffle several bytes per byte of text. Instead, suffixes are partitioned into blocks
by the anchor of their leading window, so identical windows always land in the same block:

1. Scan once to list the anchored segments, without their bytes. A segment with a unique anchor has no repeats.
2. Extract the remaining segments and deduplicate them, which collapses large groups of copies.
3. Build a suffix array for each block of segments, one bucket at a time, to find the repeated windows.
4. If an anchor has too many bytes for one block, repeat these steps on its segments with longer, more selective
   anchors. No segments are dropped.

Anchors are only used for partitioning. Repeats are detected by comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    length,
    lit,
    make_valid_utf8,
    sha2,
    sort_array,
    struct,
    unhex,
)

from fundlake.llm.anchors import Segments, anchored_segments
from fundlake.llm.batches import TextBatch, expand_counts, rebatch_by_key
from fundlake.llm.corpus import (
    row_key,
    unique_column_name,
    text_bytes,
    with_struct_fields,
)
from fundlake.llm.suffix_array import find_repeated_windows
from fundlake.operators.joins import join_group_summary
from fundlake.scratch import scratch_table

_BLOCK_BYTES = 2 << 20
# Factor by which the span shrinks when an oversized anchor's segments are split again.
_SPAN_REFINEMENT_FACTOR = 18


def _list_segments(texts: DataFrame, window_size: int, span: int) -> DataFrame:
    """Return each segment's `key`, `start`, `windows`, `anchor` and `weight` (its contribution to the anchor count)."""

    def scan_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for text_batch in TextBatch.of(batch["data"]).batches():
                if chunks := list(anchored_segments(text_batch, window_size, span)):
                    segments = Segments(*map(np.concatenate, zip(*chunks)))
                    yield pa.record_batch(
                        {
                            "key": batch["key"].take(row_offset + segments.owners),
                            "start": segments.starts.astype(np.int32),
                            "windows": segments.windows.astype(np.int32),
                            "anchor": segments.anchors.view(np.int64),
                            "weight": batch["copies"].to_numpy()[
                                row_offset + segments.owners
                            ]
                            + segments.echoes,
                        }
                    )
                row_offset += text_batch.rows

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        scan_segments,
        f"key {key_type}, start int, windows int, anchor long, weight long",
    )


def _extract_shared_segments(
    texts: DataFrame, window_size: int, span: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, as `key`, `copies`, `start`, `anchor` and `data`."""
    rows_per_batch = _BLOCK_BYTES // (window_size + span) + 1

    def slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_batch = TextBatch.of(batch["data"])
            segments = batch["segments"].flatten()
            parents = batch["segments"].value_parent_indices().to_numpy()
            for offset in range(0, len(segments), rows_per_batch):
                row_indices = parents[offset : offset + rows_per_batch]
                starts, windows, anchors = segments[
                    offset : offset + rows_per_batch
                ].flatten()
                lows = text_batch.offsets[row_indices] + starts.to_numpy()
                highs = lows + windows.to_numpy() + window_size - 1
                data = pa.array(
                    [
                        text_batch.data[low:high].tobytes()
                        for low, high in zip(lows, highs)
                    ],
                    pa.binary(),
                )
                parent_columns = {
                    name: batch[name].take(row_indices) for name in ("key", "copies")
                }
                yield pa.record_batch(
                    {**parent_columns, "start": starts, "anchor": anchors, "data": data}
                )

    all_segments = scratch_table(_list_segments(texts, window_size, span), "anchors")
    shared = (
        all_segments.groupBy("anchor")
        .agg(F.sum("weight").alias("total"))
        .filter(col("total") > 1)
        .select("anchor")
    )
    segments_by_text = (
        join_group_summary(all_segments, shared, ["anchor"], "left_semi")
        .groupBy("key")
        .agg(collect_set(struct("start", "windows", "anchor")).alias("segments"))
        # When sorted, a text's overlapping segments compress to little more than the size of the text.
        .withColumn("segments", sort_array("segments"))
    )
    schema = f"key {texts.schema['key'].dataType.simpleString()}, copies long, start int, anchor long, data binary"
    return texts.join(segments_by_text, "key").mapInArrow(slice_segments, schema)


def _find_repeats_in_blocks(
    segments: DataFrame, window_size: int, span: int
) -> DataFrame:
    """For each distinct segment, return the [`low`, `high`) start offsets of windows repeated within its block."""

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(
            batches, "anchor", _BLOCK_BYTES // (window_size + span) + 1
        ):
            text_batch = TextBatch.of(block["data"])
            row_indices, window_offsets = expand_counts(
                text_batch.sizes - window_size + 1
            )
            starts = text_batch.offsets[row_indices] + window_offsets
            is_repeated = find_repeated_windows(text_batch.data, starts, window_size)
            is_repeated[starts[block["copies"].to_numpy()[row_indices] > 1]] = True
            lows, highs = (
                np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
            )
            row_indices = np.searchsorted(text_batch.offsets, lows, "right") - 1
            offsets = text_batch.offsets[row_indices]
            yield pa.record_batch(
                {
                    "key": block["key"].take(row_indices),
                    "low": lows - offsets,
                    "high": highs - offsets,
                }
            )

    partitioned = (
        segments.select("anchor", "key", "copies", "data")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return partitioned.mapInArrow(search_blocks, "key binary, low long, high long")


def _find_repeat_start_ranges(
    texts: DataFrame, window_size: int, span: int, max_anchor_bytes: int
) -> DataFrame:
    """Return the [`low`, `high`) start offsets of repeated windows, given rows of `key`, `copies` and `data`."""
    extracted = _extract_shared_segments(texts, window_size, span)
    segments = scratch_table(
        extracted.withColumn("content", unhex(sha2("data", 256))), "segments"
    )
    merged = segments.groupBy("anchor", col("content").alias("key"), "data").agg(
        F.sum("copies").alias("copies")
    )
    distinct = scratch_table(merged.withColumn("size", length("data")), "distinct")
    anchor_sizes = distinct.groupBy("anchor").agg(F.sum("size").alias("total"))
    oversized = scratch_table(
        anchor_sizes.filter(col("total") > max_anchor_bytes).select("anchor"), "crowded"
    )
    # At span 1 an anchor is the hash of a whole window, whose copies have already been deduplicated.
    if span > 1 and oversized.count():
        to_split = distinct.join(oversized, "anchor", "left_semi").select(
            "key", "copies", "data"
        )
        repeats = _find_repeats_in_blocks(
            distinct.join(oversized, "anchor", "left_anti"), window_size, span
        ).union(
            _find_repeat_start_ranges(
                to_split,
                window_size,
                max(span // _SPAN_REFINEMENT_FACTOR, 1),
                max_anchor_bytes,
            )
        )
    else:
        repeats = _find_repeats_in_blocks(distinct, window_size, span)
    occurrences = segments.join(
        scratch_table(repeats.withColumnRenamed("key", "content"), "found"), "content"
    )
    return occurrences.select(
        "key", *[(col("start") + col(bound)).alias(bound) for bound in ("low", "high")]
    )


def _remove_byte_ranges(data: Column, ranges: Column) -> Column:
    """Remove the sorted `ranges` from `data`, returning a struct of the merged `spans` and remaining `kept_bytes`."""
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

    def remove_ranges(text: bytes, ranges: list[dict]) -> tuple[list[dict], bytes]:
        spans = []
        for byte_range in ranges:
            if spans and byte_range["start"] <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], byte_range["end"])
            else:
                spans.append(byte_range)
        boundaries = [
            0,
            *[span[bound] for span in spans for bound in ("start", "end")],
            len(text),
        ]
        return spans, b"".join(
            text[low:high] for low, high in zip(boundaries[::2], boundaries[1::2])
        )

    @arrow_udf("spans array<struct<start:bigint,end:bigint>>, kept_bytes binary")
    def remove_ranges_udf(texts: pa.Array, range_lists: pa.Array) -> pa.Array:
        spans, kept_bytes = zip(
            *[
                remove_ranges(text.as_py(), r.as_py() or [])
                for text, r in zip(texts, range_lists)
            ]
        )
        columns = [pa.array(spans, span_type), pa.array(kept_bytes, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["spans", "kept_bytes"])

    return remove_ranges_udf(data, ranges)


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, max_anchor_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries. Adds `spans` (the maximal removed ranges, as `start` and `end` UTF-8 byte offsets),
    `kept_bytes` (the remaining bytes) and `kept_text` (those bytes decoded, with split characters replaced by U+FFFD).
    `max_anchor_bytes` only affects partitioning, not the result.

    Texts that are null or shorter than `min_bytes` have nothing removed, and long texts are searched in full.
    Duplicate rows count as repeats of each other. The three output columns are overwritten if present, and all other
    columns are preserved. Empty input gives empty output.
    """
    if min_bytes < 2:
        raise ValueError("A repeated string must have at least two bytes")
    texts = docs.select(
        row_key().alias("key"),
        lit(1).cast("long").alias("copies"),
        text_bytes().alias("data"),
    )
    starts = _find_repeat_start_ranges(
        texts, min_bytes, min_bytes - min_bytes // 4, max_anchor_bytes
    )
    key_col = unique_column_name(docs, "key")
    ranges_col = unique_column_name(docs, "ranges")
    byte_range = struct(
        col("low").alias("start"), (col("high") + min_bytes - 1).alias("end")
    )
    ranges = starts.groupBy(col("key").alias(key_col)).agg(
        sort_array(collect_set(byte_range)).alias(ranges_col)
    )
    joined = docs.withColumn(key_col, row_key()).join(
        scratch_table(ranges, "ranges"), key_col, "left"
    )
    cleaned = with_struct_fields(
        joined, _remove_byte_ranges(text_bytes(), col(ranges_col))
    ).drop(key_col, ranges_col)
    return cleaned.withColumn(
        "kept_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )
