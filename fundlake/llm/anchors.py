"""Minimizer anchors for co-locating identical text windows without shuffling each window individually.

A window's anchor is its minimizer: the minimum hash of its `span` substrings (k-mers). Identical windows have the same
anchor. About `span` / 2 consecutive windows also share an anchor, and are shuffled together as one *segment*.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from fundlake.llm.batches import TextBatch, run_start_mask, expand_counts

# Small enough for one chunk's hashes to fit in the CPU cache.
_CHUNK_WINDOWS = 1 << 15
# 2^64 divided by the golden ratio, the standard odd multiplier for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor, by text index (`owners`), start offset and window count.

    `echoes` flags segments whose anchor occurs more than once. Only these can contain duplicate windows.
    """

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    echoes: np.ndarray


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = combine(values[:-shift], values[shift:], covered)
        covered = covered + shift
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    combined = left * np.uint64(pow(_HASH_MULTIPLIER, covered, 1 << 64))
    combined += right
    return combined


def anchored_segments(
    texts: TextBatch, window_size: int, span: int
) -> Iterator[Segments]:
    """Group each text's sliding windows of `window_size` bytes into segments of at most `span` windows."""
    boundaries = np.sort(
        np.concatenate([texts.offsets, texts.offsets - window_size + 1])
    )
    for offset in range(0, len(texts.data) - window_size + 1, _CHUNK_WINDOWS):
        chunk = texts.data[offset : offset + _CHUNK_WINDOWS + window_size - 1].astype(
            np.uint64
        )
        hashes = _rolling_reduce(chunk, window_size - span + 1, _combine_hashes)
        anchors = _rolling_reduce(
            hashes, span, lambda left, right, _: np.minimum(left, right)
        )
        is_start = run_start_mask(anchors)
        is_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [offset, offset + len(anchors)]))
            ]
            - offset
        ] = True
        local_starts = np.flatnonzero(is_start)
        run_indices, part_indices = expand_counts(
            -(-np.diff(local_starts, append=len(anchors)) // span)
        )
        local_starts = local_starts[run_indices] + part_indices * span
        # If a window's first k-mer is also the next window's minimizer, that k-mer must occur again.
        has_repeat = np.logical_or.reduceat(
            np.append(hashes[: len(anchors) - 1] == anchors[1:], False), local_starts
        )
        starts = offset + local_starts
        window_counts = np.diff(local_starts, append=len(anchors))
        text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
        in_bounds = starts + window_size <= texts.offsets[text_indices + 1]
        fields = (
            text_indices,
            starts - texts.offsets[text_indices],
            window_counts,
            anchors[local_starts],
            has_repeat,
        )
        yield Segments(*[values[in_bounds] for values in fields])
