"""Byte-level BPE tokenization using tiktoken and a local rank file.

Token IDs are packed as little-endian uint32 into one binary value per document. Training data loaders can memory-map
this format, and transferring it between Python and the JVM takes a single copy.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tiktoken import Encoding

from fundlake.functions.text import WHITESPACE_CHARS
from fundlake.llm.batches import TextBatch
from fundlake.llm.corpus import TextKernel, map_texts, text_bytes

# The published pre-tokenization pattern for the rank files. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_OF_TEXT = "<|endoftext|>"
ID_TYPE = np.dtype("<u4")
CHUNK_CHARS = 1 << 15

# No `SPLIT_PATTERN` match crosses from non-whitespace into whitespace, so splitting there preserves the tokens.
_WORD_END = re.compile(f"[^{WHITESPACE_CHARS}](?=[{WHITESPACE_CHARS}])")
# A long whitespace run that forms a single match. These overflow the stack in tiktoken's regex engine.
_LONG_WHITESPACE_RUN = re.compile(
    f"([{WHITESPACE_CHARS}]{{256,}}(?![^{WHITESPACE_CHARS}]))"
)


def split_at_word_boundaries(text: str, min_chars: int) -> Iterator[str]:
    """Split text into chunks, ending each at the first word end once it has `min_chars` characters."""
    start = 0
    while word_end := _WORD_END.search(text, start + min_chars - 1):
        yield text[start : word_end.end()]
        start = word_end.end()
    yield text[start:]


class BpeTokenizer:
    """Tokenizer built from a rank file. The ID after the last rank decodes to `END_OF_TEXT` but is never emitted."""

    def __init__(self, rank_file: bytes, part_chars: int = CHUNK_CHARS):
        lines = [line.rpartition(b" ") for line in rank_file.splitlines() if line]
        self._ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        self._part_chars = part_chars
        self._splitting = self._encoding(SPLIT_PATTERN)
        self._unsplitting = None

    def encode(self, text: str) -> bytes:
        """Encode text as packed token IDs. Special token strings are treated as ordinary text."""
        if len(text) <= self._part_chars:
            return self._packed(self._splitting, text)
        packed = []
        for index, segment in enumerate(_LONG_WHITESPACE_RUN.split(text)):
            if index % 2:
                self._unsplitting = self._unsplitting or self._encoding("(?s).+")
                packed.append(self._packed(self._unsplitting, segment))
            else:
                packed += [
                    self._packed(self._splitting, chunk)
                    for chunk in split_at_word_boundaries(segment, self._part_chars)
                ]
        return b"".join(packed)

    def decode(self, packed: bytes) -> bytes:
        """Decode packed token IDs to bytes. These may be invalid UTF-8, since a token can hold a partial character."""
        ids = np.frombuffer(packed, ID_TYPE)
        step = self._part_chars
        return b"".join(
            self._splitting.decode_bytes(ids[i : i + step].tolist())
            for i in range(0, len(ids), step)
        )

    def _encoding(self, pattern: str) -> Encoding:
        special_tokens = {END_OF_TEXT: max(self._ranks.values()) + 1}
        return Encoding(
            "local",
            pat_str=pattern,
            mergeable_ranks=self._ranks,
            special_tokens=special_tokens,
        )

    @staticmethod
    def _packed(encoding: Encoding, chunk: str) -> bytes:
        return (
            encoding.encode_to_numpy(chunk, disallowed_special=())
            .astype(ID_TYPE, copy=False)
            .tobytes()
        )


def encode_texts(
    docs: DataFrame, rank_path: str, round_trip: bool = False
) -> DataFrame:
    """Add an `ids` column of packed token IDs and, if `round_trip` is set, a `decoded` column of the decoded bytes.

    Null or empty text produces no IDs. Long texts are encoded in chunks, which does not affect the result. Invalid
    UTF-8 is replaced with U+FFFD. Duplicate rows are encoded independently. Output columns overwrite any with the
    same name, other columns are preserved, and empty input produces empty output.
    """
    rank_file = Path(rank_path).read_bytes()

    def make_kernel() -> TextKernel:
        tokenizer = BpeTokenizer(rank_file)

        def encode_batch(texts: TextBatch) -> list[list[bytes]]:
            ids = [
                tokenizer.encode(text.decode(errors="replace"))
                for text in texts.to_list()
            ]
            return (
                [ids, [tokenizer.decode(packed) for packed in ids]]
                if round_trip
                else [ids]
            )

        return encode_batch

    return map_texts(
        docs,
        text_bytes(),
        "ids binary, decoded binary" if round_trip else "ids binary",
        make_kernel,
    )


def decode_ids(df: DataFrame, rank_path: str) -> DataFrame:
    """Decode packed `ids` into a binary `decoded` column. Null yields empty bytes, and an unknown ID fails the job."""
    rank_file = Path(rank_path).read_bytes()

    def make_kernel() -> TextKernel:
        tokenizer = BpeTokenizer(rank_file)
        return lambda ids: [[tokenizer.decode(packed) for packed in ids.to_list()]]

    return map_texts(df, coalesce("ids", lit(b"")), "decoded binary", make_kernel)
