"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Texts are tokenized once, and bin packing uses only the piece lengths. Pieces shorter than a full sequence are sorted
by length and assigned to groups round-robin, so each group fits in one task and has the same length distribution as
the whole corpus. Packing the groups independently therefore adds very few extra sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from fundlake.llm.batches import TextBatch, expand_counts
from fundlake.llm.bin_search import best_fit_decreasing, improve_by_swaps
from fundlake.llm.byte_bpe import ID_TYPE
from fundlake.llm.corpus import text_bytes
from fundlake.llm.tokenizing import BatchEncoder, TokenizerFile
from fundlake.operators.ordered import number_rows
from fundlake.scratch import scratch_table


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split into pieces of `max_length`. The first may be shorter."""
    tokenizer_file = TokenizerFile.read(tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or BatchEncoder(tokenizer_file)
            row_offset = 0
            for texts in TextBatch.of(batch["data"]).batches():
                token_ids, token_counts = encoder.ids(texts)
                token_bytes = np.insert(
                    token_ids.astype(ID_TYPE), np.cumsum(token_counts), eos_id
                ).view(np.uint8)
                doc_indices, piece_indices = expand_counts(
                    token_counts // max_length + 1
                )
                ends = (
                    token_counts[doc_indices] % max_length
                    + 1
                    + piece_indices * max_length
                )
                lengths = np.minimum(ends, max_length)
                byte_offsets = np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_offset + doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": ends - lengths,
                        "length": lengths,
                        "ids": TextBatch(token_bytes, byte_offsets)
                        .to_arrow()
                        .cast(pa.binary()),
                    }
                )
                row_offset += texts.rows

    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("data"))
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, max_length: int, group_pieces: int
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece, given its unique `piece_id` and its `length`.

    A sequence uses the id of its first piece. Each task packs at most `group_pieces` pieces at a time.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "ascending"), ("piece_id", "ascending")])
        bins = improve_by_swaps(
            best_fit_decreasing(group["length"].to_pylist(), max_length), max_length
        )
        lengths = np.array([length for bin_lengths in bins for length in bin_lengths])
        piece_ids = np.empty_like(lengths)
        piece_ids[np.argsort(lengths, kind="stable")] = group["piece_id"].to_numpy()
        _, positions = expand_counts(
            np.array([len(bin_lengths) for bin_lengths in bins])
        )
        bin_starts = np.arange(len(lengths)) - positions
        offsets = np.cumsum(lengths) - lengths
        return pa.table(
            {
                "piece_id": piece_ids,
                "sequence_id": piece_ids[bin_starts],
                "offset": offsets - offsets[bin_starts],
            }
        )

    ranked = number_rows(
        pieces.select("piece_id", "length"), ["length", "piece_id"], "rank"
    )
    num_groups = max(1, -(-ranked.count() // group_pieces))
    grouped = ranked.select(
        "piece_id", "length", (col("rank") % num_groups).alias("group")
    )
    # Repartition explicitly: the rows are so small that size-based coalescing would put many groups in one task.
    repartitioned = grouped.repartition(
        min(num_groups, 4 * pieces.sparkSession.sparkContext.defaultParallelism),
        "group",
    )
    return repartitioned.groupBy("group").applyInArrow(
        pack_group, "piece_id long, sequence_id long, offset long"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    group_pieces: int = 25_000,
) -> DataFrame:
    """Tokenize all documents and bin-pack them into sequences of at most `max_length` tokens.

    Returns one row per piece: `doc_id`, the zero-based `piece` index, `start` within the document, `length`, the
    binary token `ids`, `ids_crc32`, `sequence_id` and `offset` within the sequence. Other input columns are dropped.
    Null or empty text yields one piece containing only `eos_id`, and empty input returns no rows. Duplicate rows are
    each packed, and the placement of equal-length pieces is interchangeable.
    """
    metadata_columns = {
        "ids_crc32": crc32("ids"),
        "piece_id": monotonically_increasing_id(),
    }
    pieces = scratch_table(
        tokenize_and_chunk(docs, tokenizer_path, max_length, eos_id).withColumns(
            metadata_columns
        ),
        "pieces",
    )
    is_full = col("length") == max_length
    full_pieces = pieces.filter(is_full).withColumns(
        {"sequence_id": col("piece_id"), "offset": lit(0).cast("long")}
    )
    # Assignments grow with the corpus. Force a sort-merge join to avoid a broadcast and keep the plan stable at any size.
    assignments = assign_pieces_to_sequences(
        pieces.filter(~is_full), max_length, group_pieces
    ).hint("merge")
    partial_pieces = pieces.filter(~is_full).join(assignments, "piece_id")
    return full_pieces.unionByName(partial_pieces).drop("piece_id")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output to one row per sequence: concatenated `ids`, ordered `doc_ids` and `lengths`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("members.doc_id").alias("doc_ids"),
            col("members.length").alias("lengths"),
        )
    )
