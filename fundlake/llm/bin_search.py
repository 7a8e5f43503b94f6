"""Bin packing for a single group of lengths: best-fit decreasing, followed by a swap-based local search.

The search objective is the sum of squared bin loads. It increases whenever tokens move to a bin that ends up fuller
than the source bin was, so load concentrates in the fullest bins until the others are empty and can be dropped.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np

PieceCombination = tuple[int, ...]

# (outgoing, incoming) piece counts: a plain move, then 1-for-1, 2-for-1 and 1-for-2 swaps.
_SWAP_SIZES = ((0, 1), (1, 1), (2, 1), (1, 2))


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Assign each length, in descending order, to the bin with the least free space that still fits it."""
    bins = []
    bins_by_gap = defaultdict(list)
    gap_bitset = 0
    for length in sorted(lengths, reverse=True):
        # Bit g of `gap_bitset` is set if some bin has exactly g free capacity.
        if feasible_gaps := gap_bitset >> length:
            gap = length + (feasible_gaps & -feasible_gaps).bit_length() - 1
            pieces = bins_by_gap[gap].pop()
            if not bins_by_gap[gap]:
                gap_bitset ^= 1 << gap
        else:
            gap, pieces = capacity, []
            bins.append(pieces)
        pieces.append(length)
        bins_by_gap[gap - length].append(pieces)
        gap_bitset |= 1 << (gap - length)
    return bins


def _piece_combinations(pieces: list[int], size: int) -> list[PieceCombination]:
    """Return the distinct combinations of `size` pieces from a bin, where `size` is at most two."""
    length_counts = Counter(pieces)
    equal_pairs = (
        [(length, length) for length, count in length_counts.items() if count > 1]
        if size == 2
        else []
    )
    return [*combinations(length_counts, size), *equal_pairs]


class _SwapPass:
    """A local search pass that applies the best swaps for each underfull bin, fullest first.

    Swap candidates are indexed by piece count and total length, emptiest bin first, so finding the best partner
    requires a scan over lengths rather than over bins.
    """

    def __init__(self, bins: list[list[int]], capacity: int):
        self.bins, self.capacity = bins, capacity
        self.gaps = [capacity - sum(pieces) for pieces in bins]
        self.versions = [0] * len(bins)
        self.offers = defaultdict(list)
        self.offered_gaps = np.zeros((3, capacity + 1), np.int64)
        self.steps = np.arange(1, capacity + 1)
        for index in range(len(bins)):
            self._offer(index)

    def run(self) -> int:
        """Update the bins in place and return the number of swaps."""
        n_swaps = 0
        for target in sorted(range(len(self.bins)), key=self.gaps.__getitem__):
            # Invalidate this bin's candidates so it cannot swap with itself.
            self.versions[target] += 1
            while 0 < self.gaps[target] < self.capacity and self._improve(target):
                n_swaps += 1
            self._offer(target)
        return n_swaps

    def _offer(self, index: int) -> None:
        self.versions[index] += 1
        if gap := self.gaps[index]:
            for combination in _piece_combinations(
                self.bins[index], 1
            ) + _piece_combinations(self.bins[index], 2):
                key = len(combination), sum(combination)
                heapq.heappush(
                    self.offers[key], (-gap, index, self.versions[index], combination)
                )
                self.offered_gaps[key] = -self.offers[key][0][0]

    def _best_offer(
        self, n_pieces: int, out_length: int, gap: int
    ) -> tuple[int, int, PieceCombination] | None:
        """Return the best (gain, partner, pieces), if any, for a bin with `gap` free that swaps out `out_length`."""
        deltas = self.steps[:gap]
        while True:
            gains = deltas * (
                deltas
                - gap
                + self.offered_gaps[n_pieces, out_length + 1 : out_length + gap + 1]
            )
            best = int(gains.argmax())
            if gains[best] <= 0:
                return None
            key = n_pieces, out_length + 1 + best
            heap = self.offers[key]
            _, partner, version, combination = heap[0]
            if version == self.versions[partner]:
                return int(gains[best]), partner, combination
            while heap and heap[0][2] != self.versions[heap[0][1]]:
                heapq.heappop(heap)
            self.offered_gaps[key] = -heap[0][0] if heap else 0

    def _improve(self, target: int) -> bool:
        swaps = [
            (*candidate, outgoing)
            for n_outgoing, n_incoming in _SWAP_SIZES
            for outgoing in _piece_combinations(self.bins[target], n_outgoing)
            if (
                candidate := self._best_offer(
                    n_incoming, sum(outgoing), self.gaps[target]
                )
            )
        ]
        if not swaps:
            return False
        _, partner, incoming, outgoing = max(swaps)
        for source, destination, combination in (
            (target, partner, outgoing),
            (partner, target, incoming),
        ):
            for length in combination:
                self.bins[source].remove(length)
                self.bins[destination].append(length)
                self.gaps[source] += length
                self.gaps[destination] -= length
        self._offer(partner)
        return True


def improve_by_swaps(
    bins: list[list[int]], capacity: int, patience: int = 3
) -> list[list[int]]:
    """Swap pieces between underfull bins and return the remaining non-empty bins.

    The search stops when no swap improves the packing, when the bin count reaches the lower bound set by the total
    length, or after `patience` consecutive passes that do not empty a bin.
    """
    bins = [list(pieces) for pieces in bins]
    min_bins = -(-sum(map(sum, bins)) // capacity)
    stalled_passes = 0
    while len(bins) > min_bins and stalled_passes < patience:
        if not _SwapPass(
            [pieces for pieces in bins if sum(pieces) < capacity], capacity
        ).run():
            break
        stalled_passes = stalled_passes + 1 if all(bins) else 0
        bins = [pieces for pieces in bins if pieces]
    return bins
