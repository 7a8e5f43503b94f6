"""Utilities for Arrow batches within a task: NumPy views of their bytes, and rebatching to a bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BATCH_BYTES = 2 << 20


class TextBatch(NamedTuple):
    """Byte strings in a contiguous buffer, where string i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> TextBatch:
        """Create a view of an Arrow array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets_buffer, data = strings.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        return cls.between(np.frombuffer(data or b"", np.uint8), offsets)

    @classmethod
    def between(cls, data: np.ndarray, offsets: np.ndarray) -> TextBatch:
        """Create a batch from the strings delimited by ascending `offsets` into `data`."""
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def rows(self) -> int:
        """The number of strings."""
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each string in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Return the strings as a zero-copy Arrow array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), self.rows, buffers)

    def to_list(self) -> list[bytes]:
        """Copy the strings into a Python list."""
        return self.to_arrow().to_pylist()

    def tally(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each string that are selected by a boolean mask over `data`."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def batches(self, max_bytes: int = BATCH_BYTES) -> Iterator[TextBatch]:
        """Yield consecutive sub-batches of at most `max_bytes`. An oversized string gets its own batch."""
        start = 0
        while start < self.rows:
            end = max(
                start + 1,
                np.searchsorted(self.offsets, self.offsets[start] + max_bytes, "right")
                - 1,
            )
            yield self.between(self.data, self.offsets[start : end + 1])
            start = end


def in_range(data: np.ndarray, low: int, high: int) -> np.ndarray:
    """Return a mask of the bytes between `low` and `high`, inclusive."""
    return data - np.uint8(low) <= high - low


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | in_range(data, 0x09, 0x0D)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and zero-based position within its group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key to `batch_size` rows, extending each batch so that no key is split."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        keys = buffer[key].to_numpy()
        while len(keys) > batch_size and (
            end := np.searchsorted(keys, keys[batch_size - 1], "right")
        ) < len(keys):
            yield buffer[:end]
            buffer, keys = buffer[end:], keys[end:]
    if buffer is not None and len(buffer):
        yield buffer
