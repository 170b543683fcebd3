"""Bin packing for one shard's lengths: best-fit decreasing, then a local search that empties underfull bins.

The search moves an item, or makes a one-for-one or two-for-one exchange, between two underfull bins whenever
that increases the sum of their squared loads. This shifts load to fuller bins and empties the least loaded
ones. The sum is a bounded integer, so the search terminates.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations
from typing import NamedTuple

import numpy as np

Bin = list[int]


class _ExchangeCandidates(NamedTuple):
    """The bin index, total size and item count of each exchangeable subset of up to two items."""

    bins: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray


def pack_best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length, in descending order, to the fullest bin that can still hold it."""
    bins: list[Bin] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    free_spaces: list[int] = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_spaces, length)
        if index == len(free_spaces):
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        else:
            free_space = free_spaces[index]
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        best_bin.append(length)
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(best_bin)
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Exchange items until the sum of squared loads stops improving or the bin count reaches its lower bound."""
    bins = [list(items) for items in bins]
    loads = np.array([sum(items) for items in bins], np.int64)
    lower_bound = bin_count_lower_bound(
        np.array([length for items in bins for length in items], np.int64), capacity
    )
    changed = np.ones(len(bins), bool)
    while changed.any() and np.count_nonzero(loads) > lower_bound:
        underfull = [
            index
            for index in np.argsort(loads, kind="stable").tolist()
            if 0 < loads[index] < capacity
        ]
        candidate_rows = [
            (index, sum(subset), len(subset))
            for index in underfull
            for subset in _enumerate_subsets(bins[index])
        ]
        candidates = _ExchangeCandidates(
            *np.array(candidate_rows, np.int64).reshape(-1, 3).T.copy()
        )
        new_candidates = _ExchangeCandidates(
            *(column[changed[candidates.bins]] for column in candidates)
        )
        was_changed, changed = changed, np.zeros(len(bins), bool)
        for source in underfull:
            # Skip pairs of unchanged bins, which have already been compared.
            active_candidates = candidates if was_changed[source] else new_candidates
            while exchange := _find_best_exchange(
                source, bins[source], active_candidates, loads, changed, capacity
            ):
                target, outgoing, incoming_size, incoming_count = exchange
                subsets = _enumerate_subsets(bins[target])
                incoming = next(
                    s
                    for s in subsets
                    if sum(s) == incoming_size and len(s) == incoming_count
                )
                for subset, from_bin, to_bin in (
                    (outgoing, source, target),
                    (incoming, target, source),
                ):
                    for length in subset:
                        bins[from_bin].remove(length)
                        bins[to_bin].append(length)
                loads[[source, target]] = sum(bins[source]), sum(bins[target])
                changed[[source, target]] = True
    return [items for items in bins if items]


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the Martello-Toth lower bound: items over half capacity need a bin each; small ones fit only some gaps."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    small_item_totals = np.where(2 * sizes <= capacity, counts * sizes, 0)
    gap_totals = np.where(2 * sizes < capacity, counts[::-1] * sizes, 0)
    overflow = np.cumsum((small_item_totals - gap_totals)[::-1]).max()
    return int(counts[2 * sizes > capacity].sum() - (-overflow // capacity))


def _enumerate_subsets(items: Bin) -> list[tuple[int, ...]]:
    """Return the distinct subsets of zero, one or two of a bin's lengths."""
    items = sorted(items)
    capped_items = [
        length
        for index, length in enumerate(items)
        if index < 2 or items[index - 2] != length
    ]
    return list(
        dict.fromkeys(
            [(), *combinations(capped_items, 1), *combinations(capped_items, 2)]
        )
    )


def _find_best_exchange(
    source: int,
    items: Bin,
    candidates: _ExchangeCandidates,
    loads: np.ndarray,
    stale: np.ndarray,
    capacity: int,
) -> tuple[int, tuple[int, ...], int, int] | None:
    """Find the exchange that most increases the sum of squared loads.

    Return the target bin, the outgoing subset, and the incoming subset's size and item count,
    or None if no exchange is an improvement.
    """
    if not 0 < loads[source] < capacity or not len(candidates.bins):
        return None
    subsets = sorted(_enumerate_subsets(items), key=sum)
    sizes = np.array([sum(subset) for subset in subsets])
    last_single = np.maximum.accumulate(
        [index if len(subset) < 2 else 0 for index, subset in enumerate(subsets)]
    )
    largest_fitting = np.searchsorted(sizes, np.arange(capacity + 1), "right") - 1
    target_loads = loads[candidates.bins]
    subset_indices = largest_fitting.take(
        candidates.sizes + capacity - target_loads, mode="clip"
    )
    subset_indices = np.where(
        candidates.counts == 1, subset_indices, last_single[subset_indices]
    )
    load_deltas = sizes[subset_indices] - candidates.sizes
    gains = np.maximum(load_deltas, 0) * (target_loads - loads[source] + load_deltas)
    gains[stale[candidates.bins] | (candidates.bins == source)] = 0
    best = gains.argmax()
    if gains[best] <= 0:
        return None
    return (
        int(candidates.bins[best]),
        subsets[subset_indices[best]],
        int(candidates.sizes[best]),
        int(candidates.counts[best]),
    )
