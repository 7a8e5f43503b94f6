"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), for one block of bytes inside a task.

A difference cover with period v is a set of residues such that, for any two positions, some common offset below v
moves both into the set. The suffixes at covered positions, about one in seven, are ranked up front. Any two suffixes
can then be compared by their first v bytes and at most one pair of ranks, however long their common prefix is. This
allows the suffix array to be built one bucket at a time, without ever holding all of it in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from fundlake.llm.batches import run_start_mask

BUCKET_SUFFIXES = 1 << 15


def difference_cover(order: int) -> tuple[int, np.ndarray]:
    """Return the period 24r^2 + 36r + 13 and its Colbourn-Ling cover of 6r + 4 residues, where r is `order`."""
    steps = np.repeat(
        [1, order + 1, 2 * order + 1, 4 * order + 3, 2 * order + 2, 1],
        [order, 1, order, 2 * order + 1, order + 1, order],
    )
    return 24 * order**2 + 36 * order + 13, np.append(0, np.cumsum(steps))


PERIOD, COVER = difference_cover(1)
_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))
_SHIFT_IN_COVER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
)
# For each pair of residues, the smallest offset that moves both into the cover.
_COMMON_COVER_OFFSET = (_SHIFT_IN_COVER[:, None] & _SHIFT_IN_COVER).argmax(axis=2)


def _sliding_window_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view with one `dtype` value starting at each byte offset."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def _drop_singleton_runs(
    indices: np.ndarray, run_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop runs of length one from `indices` and the `run_starts` mask."""
    is_tied = ~(run_starts & np.append(run_starts[1:], True))
    return indices[is_tied], run_starts[is_tied]


class SuffixSorter:
    """Sorts selected suffixes of a non-empty byte array."""

    def __init__(self, data: np.ndarray):
        padded = np.append(data, np.zeros(PERIOD, np.uint8))
        self._heads = _sliding_window_view(padded, f"S{PERIOD}")
        self._leads = _sliding_window_view(padded, ">u8")
        self._ranks = self._rank_sample(len(data))

    def sorted_buckets(
        self, suffixes: np.ndarray, max_bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given start positions in consecutive buckets of at most `max_bucket_size`."""
        rng = np.random.default_rng(0)
        stack = self._split_by_leads(suffixes, max_bucket_size)[::-1]
        while stack:
            bucket = stack.pop()
            if len(bucket) > max_bucket_size:
                splitter = rng.choice(bucket, 1)
                chunks = np.array_split(bucket, len(bucket) // max_bucket_size + 1)
                is_before = np.concatenate(
                    [self._precede(chunk, splitter) for chunk in chunks]
                )
                stack += [bucket[~is_before], bucket[is_before]]
            elif len(bucket):
                yield self._break_ties(*self._sort_by_heads(bucket))

    def _split_by_leads(
        self, suffixes: np.ndarray, max_bucket_size: int
    ) -> list[np.ndarray]:
        """Range-partition suffixes by 8-byte prefix into ascending buckets of roughly `max_bucket_size` / 4."""
        prefixes = self._leads[suffixes].astype(np.uint64)
        splitters = np.unique(
            np.sort(prefixes[:: max(max_bucket_size // 128, 1)])[32::32]
        )
        bucket_ids = np.searchsorted(splitters, prefixes).astype(
            np.min_scalar_type(len(splitters))
        )
        return np.split(
            suffixes[np.argsort(bucket_ids, kind="stable")],
            np.cumsum(np.bincount(bucket_ids))[:-1],
        )

    def _sort_by_heads(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes sorted by `PERIOD`-byte prefix, and a mask of where each run of equal prefixes starts."""
        # A fast integer presort leaves little work for the adaptive string sort.
        suffixes = suffixes[np.argsort(self._leads[suffixes].astype(np.uint64))]
        prefixes = self._heads[suffixes]
        order = np.argsort(prefixes, kind="stable")
        return suffixes[order], run_start_mask(prefixes[order])

    def _rank_sample(self, size: int) -> np.ndarray:
        """Rank the suffixes in the cover by prefix doubling. Positions past the end get decreasing negative ranks."""
        sample = np.add.outer(np.arange(0, size + PERIOD, PERIOD), COVER).ravel()
        ranks = size - 1 - sample
        buckets = map(
            self._sort_by_heads,
            self._split_by_leads(sample[sample < size], BUCKET_SUFFIXES),
        )
        positions, run_starts = map(np.concatenate, zip(*buckets))
        order = self._sample_index(positions)
        indices = np.arange(len(positions))
        offset = len(COVER)
        while len(indices):
            ranks[order[indices]] = indices[run_starts][np.cumsum(run_starts) - 1]
            indices, run_starts = _drop_singleton_runs(indices, run_starts)
            keys = (
                np.cumsum(run_starts) * (len(ranks) + 2 * PERIOD)
                + ranks[order[indices] + offset]
            )
            key_order = np.argsort(keys)
            order[indices], run_starts, offset = (
                order[indices][key_order],
                run_start_mask(keys[key_order]),
                2 * offset,
            )
        return ranks

    @staticmethod
    def _sample_index(positions: np.ndarray) -> np.ndarray:
        periods, residues = np.divmod(positions, PERIOD)
        return periods * len(COVER) + _COVER_INDEX[residues]

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes whose first `PERIOD` bytes are equal, returning -1, 0 or 1 for each."""
        shift = _COMMON_COVER_OFFSET[left % PERIOD, right % PERIOD]
        return np.sign(
            self._ranks[self._sample_index(left + shift)]
            - self._ranks[self._sample_index(right + shift)]
        )

    def _precede(self, suffixes: np.ndarray, splitter: np.ndarray) -> np.ndarray:
        prefixes = self._heads[suffixes]
        boundary = self._heads[splitter]
        return (prefixes < boundary) | (prefixes == boundary) & (
            self._compare_tied(suffixes, splitter) < 0
        )

    def _break_ties(self, suffixes: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
        """Quicksort all runs of equal prefixes at once, comparing by difference cover rank."""
        indices, run_starts = _drop_singleton_runs(np.arange(len(suffixes)), run_starts)
        while len(indices):
            tied = suffixes[indices]
            run_offsets = np.flatnonzero(run_starts)
            run_ids = np.cumsum(run_starts) - 1
            pivots = tied[run_offsets + np.diff(run_offsets, append=len(tied)) // 2]
            keys = 3 * run_ids + self._compare_tied(tied, pivots[run_ids])
            key_order = np.argsort(keys, kind="stable")
            suffixes[indices] = tied[key_order]
            indices, run_starts = _drop_singleton_runs(
                indices, run_start_mask(keys[key_order])
            )
        return suffixes


def find_repeated_windows(
    data: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask over `data` marking the `starts` whose next `window_size` bytes also occur at another start.

    Suffixes with a common prefix are contiguous in the suffix array, so only adjacent entries are compared.
    """
    is_repeated = np.zeros(len(data), bool)
    windows = _sliding_window_view(data, f"S{window_size}")
    previous = starts[:0]
    for bucket in SuffixSorter(data).sorted_buckets(starts):
        suffixes = np.append(previous, bucket)
        pairs = np.flatnonzero(np.diff(data[suffixes + window_size - 1]) == 0)
        pairs = pairs[windows[suffixes[pairs]] == windows[suffixes[pairs + 1]]]
        is_repeated[suffixes[pairs]] = is_repeated[suffixes[pairs + 1]] = True
        previous = bucket[-1:]
    return is_repeated
