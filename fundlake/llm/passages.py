"""Split texts into passages and extract a language-agnostic feature vector for each passage."""

from __future__ import annotations

import string
import zlib

import numpy as np

from fundlake.llm.batches import TextBatch, expand_counts
from fundlake.llm.words import WordIndex

# Unlisted bytes, such as control characters, fall into one additional class.
_BYTE_CLASSES = (
    b"aeiouy",
    b"bcdfghjklmnpqrstvwxz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".,;:",
    b"!?",
    b"\"'()[]-",
    b"#*$%&@^~+=_",
    b"|<>/\\{}`",
    bytes(range(0x80, 0x100)),
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES, 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_LENGTHS, _WORD_BUCKETS = 16, 64

NUM_FEATURES = _NUM_BYTE_CLASSES**2 + _WORD_LENGTHS + _WORD_BUCKETS + 3


def split_into_passages(
    texts: TextBatch, passage_bytes: int
) -> tuple[TextBatch, np.ndarray]:
    """Return evenly sized passages of at most `passage_bytes` and their count per text. Empty text yields one."""
    counts = np.maximum(-(-texts.sizes // passage_bytes), 1)
    text_indices, passage_indices = expand_counts(counts)
    starts = (
        texts.offsets[text_indices]
        + passage_indices * texts.sizes[text_indices] // counts[text_indices]
    )
    return TextBatch(texts.data, np.append(starts, len(texts.data))), counts


def _sqrt_frequencies(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int, num_bins: int
) -> np.ndarray:
    """Return the square root of each value's relative frequency per row, which gives rare values more weight."""
    counts = np.bincount(
        row_indices * num_bins + values, minlength=num_rows * num_bins
    ).reshape(num_rows, num_bins)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def extract_passage_features(passages: TextBatch) -> np.ndarray:
    """Return `NUM_FEATURES` values per passage: byte-class bigrams, word lengths, hashed words, repetition and size."""
    byte_classes = _BYTE_TO_CLASS[passages.data]
    num_rows = passages.rows
    words = WordIndex(passages)
    prev_classes = np.append(np.uint8(0), byte_classes)
    prev_classes[passages.offsets] = 0
    length_bins = np.minimum(words.vocabulary.sizes, _WORD_LENGTHS) - 1
    hash_buckets = (
        np.fromiter(map(zlib.crc32, words.vocabulary.to_list()), np.int64)
        % _WORD_BUCKETS
    )
    return np.column_stack(
        [
            _sqrt_frequencies(
                np.repeat(np.arange(num_rows), passages.sizes),
                prev_classes[:-1] * _NUM_BYTE_CLASSES + byte_classes,
                num_rows,
                _NUM_BYTE_CLASSES**2,
            ),
            _sqrt_frequencies(
                words.owners, length_bins[words.entries], num_rows, _WORD_LENGTHS
            ),
            _sqrt_frequencies(
                words.owners, hash_buckets[words.entries], num_rows, _WORD_BUCKETS
            ),
            words.repeated(1) / np.maximum(words.counts, 1),
            words.repeated(3) / np.maximum(words.counts, 1),
            np.log1p(passages.sizes),
        ]
    )
