"""Tests for token counts, byte-level BPE and packing against the tokenizer libraries run on unsplit texts."""

from __future__ import annotations

import base64
import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from fundlake.llm.batches import TextBatch
from fundlake.llm.bin_search import best_fit_decreasing, improve_by_swaps
from fundlake.llm.byte_bpe import SPLIT_PATTERN, BpeTokenizer, decode_ids, encode_texts
from fundlake.llm.packing import assemble_sequences, pack_documents
from fundlake.llm.queries import RANK_FILE, TOKENIZER_FILE
from fundlake.llm.tokenizing import (
    BatchEncoder,
    TokenizerFile,
    count_tokens,
    tokenizer_path,
)
from tests.llm.samples import bag, documents, edge_case_rows, generate_prose, rows_of
from tests.support import group_rows_by

_TEXT_FRAGMENTS = [
    *" \n\t\r.,'!a1é日\x85\xa0 　\x1c",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    " " * 300,
]
edge_case_texts = st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def whole_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def rank_ids():
    lines = Path(tokenizer_path(RANK_FILE)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def small_batches():
    return BatchEncoder(
        TokenizerFile.read(tokenizer_path(TOKENIZER_FILE)), batch_bytes=13
    )


@pytest.fixture(scope="module")
def small_parts():
    return BpeTokenizer(Path(tokenizer_path(RANK_FILE)).read_bytes(), part_chars=3)


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=4))
def test_batching_preserves_token_ids(small_batches, whole_ids, texts):
    ids, counts = small_batches.ids(TextBatch.of(pa.array(texts)))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [
        whole_ids(text) for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(edge_case_texts)
def test_chunking_preserves_bpe_ranks(small_parts, rank_ids, text):
    assert small_parts.encode(text) == pack_token_ids(rank_ids(text))
    assert small_parts.decode(small_parts.encode(text)) == text.encode()


def test_invalid_utf8_is_tokenized_as_replacement_characters(small_batches, whole_ids):
    # The text is deliberately corrupted for the test.
    invalid_utf8 = b"one \xff two\xc3 three"
    assert small_batches.ids(TextBatch.of(pa.array([invalid_utf8])))[
        0
    ].tolist() == whole_ids(invalid_utf8.decode(errors="replace"))


def test_long_text_without_safe_split_point_round_trips():
    tokenizer = BpeTokenizer(Path(tokenizer_path(RANK_FILE)).read_bytes())
    text = " " * 1_200_000 + "ab" * 600_000
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_token_counts_match_reference_tokenizer(spark, whole_ids):
    rows = rows_of(
        count_tokens(
            documents(spark, edge_case_rows()), tokenizer_path(TOKENIZER_FILE)
        ),
        "n_tokens",
    )
    expected = [
        (doc_id, len((text or "").encode()), len(whole_ids(text)))
        for doc_id, text in edge_case_rows()
    ]
    assert bag(rows, "doc_id", "n_bytes", "n_tokens") == Counter(expected)


def test_tokenizers_without_safe_split_points_receive_unsplit_texts():
    texts = ["", "Hello  World", generate_prose(1), " x"]
    sentencepiece_path = tokenizer_path("piece_bpe_32k.model")
    word_bpe_path = tokenizer_path("word_bpe_49k.json")
    expected = {
        sentencepiece_path: SentencePieceProcessor(
            model_file=sentencepiece_path
        ).encode(texts),
        word_bpe_path: Tokenizer.from_file(word_bpe_path).encode_batch(
            texts, add_special_tokens=False
        ),
    }
    for path, encoded in expected.items():
        counts = BatchEncoder(TokenizerFile.read(path), batch_bytes=50).counts(
            TextBatch.of(pa.array(texts))
        )
        assert counts.tolist() == [len(ids) for ids in encoded]


def test_encoding_matches_tiktoken_and_round_trips(spark, rank_ids):
    rows = rows_of(
        encode_texts(
            documents(spark, edge_case_rows()),
            tokenizer_path(RANK_FILE),
            round_trip=True,
        ),
        "ids",
    )
    expected = [
        (doc_id, pack_token_ids(rank_ids(text or "")), (text or "").encode())
        for doc_id, text in edge_case_rows()
    ]
    assert bag(rows, "doc_id", "ids", "decoded") == Counter(expected)


def test_decoding_returns_raw_bytes(spark, rank_ids):
    ids_df = spark.createDataFrame(
        pa.table(
            {"ids": [pack_token_ids(rank_ids("🙂")[:1]), None, pack_token_ids([50256])]}
        )
    ).coalesce(1)
    truncated, missing, special = [
        row.decoded for row in decode_ids(ids_df, tokenizer_path(RANK_FILE)).collect()
    ]
    assert "🙂".encode().startswith(truncated) and 0 < len(truncated) < 4
    assert (missing, special) == (b"", b"<|endoftext|>")


@pytest.mark.parametrize(
    "bins",
    [
        [[6], [4]],
        [[4, 4], [3, 3, 3], [3]],
        [[5, 2, 2], [5, 3], [3]],
        [[5, 4], [2, 3, 4], [2]],
    ],
    ids=["move", "one for one", "two for one", "one for two"],
)
def test_swaps_eliminate_one_bin(bins):
    improved = improve_by_swaps(bins, 10)
    assert [sum(items) for items in improved] == [10] * (len(bins) - 1)
    assert sorted(sum(improved, [])) == sorted(sum(bins, []))


def test_local_search_improves_on_best_fit_for_triplet_instances():
    rng, lengths = random.Random(1), []
    for _ in range(300):
        first = rng.randint(380, 490)
        second = rng.randint(260, 270)
        lengths += [first, second, 1024 - first - second]
    baseline = best_fit_decreasing(lengths, 1024)
    improved = improve_by_swaps(baseline, 1024)
    assert len(improved) < len(baseline) and max(map(sum, improved)) <= 1024
    assert sum(sum(items) ** 2 for items in improved) > sum(
        sum(items) ** 2 for items in baseline
    )
    assert sorted(sum(improved, [])) == sorted(lengths)


def test_packing_includes_every_token_exactly_once(wide_spark, whole_ids):
    capacity = 128
    rows = (
        edge_case_rows()
        + [(100 + n, generate_prose(n, 1 + n % 60)) for n in range(400)]
        + [(99, " the" * (capacity - 1))]
    )
    packed_df = pack_documents(
        documents(wide_spark, rows),
        tokenizer_path(TOKENIZER_FILE),
        capacity,
        2,
        group_pieces=150,
    )
    pieces = packed_df.toArrow().to_pylist()
    expected = Counter()
    for doc_id, text in rows:
        ids = [*whole_ids(text), 2]
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id,
                piece_index,
                start,
                end - start,
                zlib.crc32(pack_token_ids(ids[start:end])),
            ] += 1
    assert bag(pieces, "doc_id", "piece", "start", "length", "ids_crc32") == expected

    sequences = {
        row["sequence_id"]: row
        for row in assemble_sequences(packed_df).toArrow().to_pylist()
    }
    for (sequence_id,), sequence_pieces in group_rows_by(
        sorted(pieces, key=lambda piece: piece["offset"]), "sequence_id"
    ).items():
        *offsets, total = accumulate(
            [piece["length"] for piece in sequence_pieces], initial=0
        )
        assert [
            piece["offset"] for piece in sequence_pieces
        ] == offsets and total <= capacity
        assert sequences[sequence_id]["ids"] == b"".join(
            piece["ids"] for piece in sequence_pieces
        )
    assert len(sequences) <= sum(piece["length"] for piece in pieces) / capacity + 10


def test_empty_input_yields_empty_output(spark):
    empty_df = documents(spark, [])
    path = tokenizer_path(TOKENIZER_FILE)
    assert count_tokens(empty_df, path).collect() == []
    assert (
        encode_texts(empty_df, tokenizer_path(RANK_FILE), round_trip=True).collect()
        == []
    )
    assert pack_documents(empty_df, path, 1024, 2).collect() == []
