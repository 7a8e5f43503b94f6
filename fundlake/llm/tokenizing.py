"""Batch tokenization and token counting with a `tokenizers` or `sentencepiece` file.

A byte-level BPE tokenizer never merges across word boundaries. Splitting texts at those boundaries gives batches of
similar byte size regardless of text length, and lets a task encode each distinct word only once. Tokenizers without
this guarantee receive whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fundlake.llm.batches import BATCH_BYTES, TextBatch, in_range, is_space
from fundlake.llm.corpus import TextKernel, map_texts, text_bytes

# Size limit for a task's cache of distinct words and their token ids. The cache is cleared when it is exceeded.
_MEMORY_BYTES = 32 << 20
_PARTS_PER_CALL = 10_000


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def _can_split_at_words(config: dict) -> bool:
    """Return whether the byte-level regex is the only preprocessing step and no added token spans a word boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        )
    )


class TokenizerFile(NamedTuple):
    """An in-memory tokenizer file. It is serialized with the tasks, so executors need no local copy."""

    content: bytes
    is_json: bool
    splits_at_words: bool

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Read a tokenizer file: `.json` for `tokenizers`, any other extension for `sentencepiece`."""
        content = Path(path).read_bytes()
        is_json = path.endswith(".json")
        return cls(
            content, is_json, is_json and _can_split_at_words(json.loads(content))
        )


def _find_word_boundaries(data: np.ndarray, low: int, high: int) -> np.ndarray:
    """Return the offsets from `low` (at least 1) up to `high` where the pre-tokenizer regex always starts a match.

    These are whitespace after a non-whitespace character, and a period or comma after a lowercase ASCII letter.
    """
    curr = data[low:high]
    prev = data[low - 1 : high - 1]
    is_punct = (curr == ord(".")) | (curr == ord(","))
    boundaries = low + np.flatnonzero(
        is_space(curr) & (prev > 0x20) | is_punct & in_range(prev, ord("a"), ord("z"))
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    after_multibyte_space = (data[boundaries - 2] == 0xC2) | in_range(
        data[boundaries - 3], 0xE1, 0xE3
    )
    return boundaries[~after_multibyte_space]


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. A byte-level vocabulary uses one character per byte."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


class BatchEncoder:
    """Encodes like the tokenizer library, without BOS/EOS tokens, truncation or padding. Instantiated per task."""

    def __init__(self, file: TokenizerFile, batch_bytes: int = BATCH_BYTES):
        self._file, self._batch_bytes = file, batch_bytes
        if file.is_json:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._library = Tokenizer.from_buffer(file.content)
            self._library.no_truncation()
            self._library.no_padding()
        else:
            self._library = SentencePieceProcessor(model_proto=file.content)
        self._token_bytes = (
            _token_bytes(self._library) if file.splits_at_words else None
        )
        self._forget()

    def counts(self, texts: TextBatch) -> np.ndarray:
        """Return the token count of each text."""
        return sum(
            (counts for _, counts in self._encode(texts)),
            np.zeros(texts.rows, np.int64),
        )

    def ids(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        id_chunks = [np.empty(0, np.int32)]
        totals = np.zeros(texts.rows, np.int64)
        for cache_indices, counts in self._encode(texts):
            id_chunks.append(self._ids.take(cache_indices).flatten().to_numpy())
            totals += counts
        return np.concatenate(id_chunks), totals

    def _encode(self, texts: TextBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each batch, yield the cache indices of its segments and the number of tokens it adds to each text."""
        for splits in self._cut(texts):
            indices = self._look_up(TextBatch.between(texts.data, splits).to_arrow())
            token_offsets = np.append(
                0, np.cumsum(self._ids.value_lengths().to_numpy()[indices])
            )
            yield indices, np.diff(
                token_offsets[
                    np.searchsorted(splits, texts.offsets.clip(splits[0], splits[-1]))
                ]
            )

    def _cut(self, texts: TextBatch) -> Iterator[np.ndarray]:
        """Yield the segment offsets of each batch. A batch ends at the last safe split point in its byte range."""
        start, size = 0, len(texts.data)
        for low in range(1, size + 1, self._batch_bytes):
            high = low + self._batch_bytes
            is_split = np.zeros(self._batch_bytes, bool)
            is_split[
                texts.offsets[(texts.offsets >= low) & (texts.offsets < high)] - low
            ] = True
            if self._file.splits_at_words:
                is_split[
                    _find_word_boundaries(texts.data, low, min(high, size)) - low
                ] = True
            splits = np.append(start, low + np.flatnonzero(is_split))
            if len(splits) > 1:
                yield splits
                start = splits[-1]

    def _look_up(self, segments: pa.Array) -> np.ndarray:
        """Encode and cache any uncached segments, then return each segment's index in `_ids`."""
        if self._parts.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        num_cached = len(self._parts)
        dict_array = pa.concat_arrays([self._parts, segments]).dictionary_encode()
        self._parts = dict_array.dictionary
        chunk_starts = range(num_cached, len(self._parts), _PARTS_PER_CALL)
        encode = (
            self._encode_joined if self._file.splits_at_words else self._call_library
        )
        encoded = [
            encode(self._parts[start : start + _PARTS_PER_CALL])
            for start in chunk_starts
        ]
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return dict_array.indices.to_numpy()[num_cached:]

    def _encode_joined(self, segments: pa.Array) -> pa.Array:
        """Encode segments concatenated at safe word boundaries, as the tokenizer is twice as fast on long strings."""
        data, offsets = TextBatch.of(segments)
        merged_offsets = offsets[
            ~np.isin(offsets, _find_word_boundaries(data, 1, len(data)))
        ]
        ids = self._call_library(TextBatch(data, merged_offsets).to_arrow()).flatten()
        byte_offsets = np.append(0, np.cumsum(self._token_bytes[ids.to_numpy()]))
        if byte_offsets[-1] != len(data):
            # Some bytes are invalid UTF-8 or have no token, so token lengths cannot locate the segment boundaries.
            return self._call_library(segments)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(byte_offsets, offsets), ids
        )

    def _call_library(self, segments: pa.Array) -> pa.Array:
        strings = [segment.decode(errors="replace") for segment in segments.to_pylist()]
        if self._file.is_json:
            ids = [
                encoding.ids
                for encoding in self._library.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
        else:
            ids = self._library.encode(strings, num_threads=1)
        return pa.array(ids, self._ids.type)

    def _forget(self) -> None:
        self._parts, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.large_list(pa.int32())
        )


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Add `n_bytes` and `n_tokens` to each document, using the tokenizer file at `path`.

    Python workers return only these counts. Both are 0 for a null or empty text. Long texts are not truncated and
    duplicate rows are each counted. Special token strings follow the library's default handling. Existing columns
    with these two names are overwritten, all others are preserved, and empty input gives empty output.
    """
    file = TokenizerFile.read(path)

    def make_kernel() -> TextKernel:
        encoder = BatchEncoder(file)
        return lambda texts: (texts.sizes, encoder.counts(texts))

    return map_texts(docs, text_bytes(), "n_bytes long, n_tokens long", make_kernel)
