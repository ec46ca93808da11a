"""Bin packing for one pool of items: best-fit decreasing, then a swap-based local search.

The search uses Falkenauer's (1996) objective: a swap is accepted if it increases the sum of squared
bin loads. This shifts load from emptier bins to fuller ones until the least-loaded bins are empty.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

Bin = list[int]
Bundle = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin it fits. Bins hold item indices."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        idx = bisect_left(open_bins, (sizes[item], 0))
        if idx == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        slack, bin_idx = open_bins.pop(idx)
        bins[bin_idx].append(item)
        if slack > sizes[item]:
            insort(open_bins, (slack - sizes[item], bin_idx))
    return bins


def improve_by_swaps(
    bins: Sequence[Bin], sizes: Sequence[int], capacity: int
) -> list[Bin]:
    """Improve a packing with moves and one-for-one or two-for-one swaps between underfull bins.

    Stops when no swap increases the sum of squared loads, or when the total free space is less
    than one bin's capacity.
    """
    search = _SwapSearch(bins, sizes, capacity)
    min_bins = -(-sum(sizes) // capacity)
    while sum(map(bool, search.bins)) > min_bins and search.sweep():
        pass
    return [items for items in search.bins if items]


class _SwapCandidates:
    """Item bundles from underfull bins, indexed by total size with the emptiest source bin last."""

    def __init__(self) -> None:
        self.by_size: dict[int, list[tuple[int, Bundle]]] = defaultdict(list)
        self.sizes: list[int] = []

    def add(self, size: int, source: int, bundle: Bundle) -> None:
        if size not in self.by_size:
            insort(self.sizes, size)
        self.by_size[size].append((source, bundle))

    def largest(
        self, lower: int, upper: int, locked: set[int]
    ) -> tuple[int, int, Bundle] | None:
        """Find the largest bundle with ``lower < size <= upper`` and no locked items.

        Returns its size, source bin and items, or None if there is no such bundle.
        """
        idx = bisect_right(self.sizes, upper) - 1
        while idx >= 0 and self.sizes[idx] > lower:
            candidates = self.by_size[self.sizes[idx]]
            while candidates and not locked.isdisjoint(candidates[-1][1]):
                candidates.pop()
            if candidates:
                return self.sizes[idx], *candidates[-1]
            del self.sizes[idx]
            idx -= 1
        return None


class _SwapSearch:
    def __init__(
        self, bins: Sequence[Bin], sizes: Sequence[int], capacity: int
    ) -> None:
        self.bins = [list(items) for items in bins]
        self.sizes, self.capacity = sizes, capacity
        self.fills = [self._size(items) for items in bins]

    def sweep(self) -> bool:
        """Fill each underfull bin, fullest first, from emptier ones. Return whether any changed."""
        underfull = [
            idx for idx, fill in enumerate(self.fills) if 0 < fill < self.capacity
        ]
        underfull.sort(key=self.fills.__getitem__)
        candidates = {1: _SwapCandidates(), 2: _SwapCandidates()}
        for source in underfull:
            for count, size_index in candidates.items():
                for size, bundle in self._bundles(source, count).items():
                    size_index.add(size, source, bundle)

        locked: set[int] = set()
        improved = False
        for target in reversed(underfull):
            locked.update(self.bins[target])
            while swap := self._best_exchange(target, candidates, locked):
                source, incoming, outgoing = swap
                self._move(incoming, source, target)
                self._move(outgoing, target, source)
                locked.update(incoming)
                improved = True
        return improved

    def _best_exchange(
        self, target: int, candidates: dict[int, _SwapCandidates], locked: set[int]
    ) -> tuple[int, Bundle, Bundle] | None:
        fill = self.fills[target]
        slack, gain, best = self.capacity - fill, 0, None
        for count_in, count_out in ((1, 0), (1, 1), (1, 2), (2, 1)):
            if gain == slack:
                break
            for size_out, outgoing in self._bundles(target, count_out).items():
                if found := candidates[count_in].largest(
                    size_out + gain, size_out + slack, locked
                ):
                    size_in, source, incoming = found
                    # The sum of squares grows iff the target ends up fuller than the source was.
                    if fill + size_in - size_out > self.fills[source]:
                        gain = size_in - size_out
                        best = (source, incoming, outgoing)
        return best

    def _bundles(self, bin_idx: int, count: int) -> dict[int, Bundle]:
        """Return one combination of ``count`` items from the bin for each possible total size."""
        items_by_size: dict[int, Bin] = defaultdict(list)
        for item in self.bins[bin_idx]:
            items_by_size[self.sizes[item]].append(item)
        items = [
            item for same_size in items_by_size.values() for item in same_size[:count]
        ]
        return {self._size(bundle): bundle for bundle in combinations(items, count)}

    def _move(self, bundle: Bundle, source: int, target: int) -> None:
        for item in bundle:
            self.bins[source].remove(item)
            self.bins[target].append(item)
        self.fills[source] -= self._size(bundle)
        self.fills[target] += self._size(bundle)

    def _size(self, items: Sequence[int]) -> int:
        return sum(map(self.sizes.__getitem__, items))
