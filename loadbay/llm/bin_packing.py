"""Best-fit-decreasing bin packing over a histogram of item sizes.

The best-fit bin for an item size remains the best fit until no more items of that size fit. Items
of equal size can therefore be placed in bulk, with the same result as placing them one at a time.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass, field

# (size, count) pairs, sorted by size in descending order.
Histogram = Sequence[tuple[int, int]]


@dataclass(slots=True)
class _Bin:
    """A node in a treap, a binary search tree balanced by random priorities."""

    key: tuple[int, int]
    priority: float = field(default_factory=random.random)
    left: "_Bin | None" = None
    right: "_Bin | None" = None


def _split_tree(
    root: _Bin | None, key: tuple[int, int]
) -> tuple[_Bin | None, _Bin | None]:
    """Split a treap into one with keys less than ``key`` and one with the remaining keys."""
    if root is None:
        return None, None
    if root.key < key:
        root.right, right = _split_tree(root.right, key)
        return root, right
    left, root.left = _split_tree(root.left, key)
    return left, root


def _merge_trees(left: _Bin | None, right: _Bin | None) -> _Bin | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge_trees(left.right, right)
        return left
    right.left = _merge_trees(left, right.left)
    return right


class _OpenBins:
    """Bins that are not yet full, ordered by free space and then by bin ID."""

    def __init__(self):
        self._tree = None

    def add(self, free_space: int, bin_id: int) -> None:
        left, right = _split_tree(self._tree, (free_space, bin_id))
        self._tree = _merge_trees(_merge_trees(left, _Bin((free_space, bin_id))), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin and return its free space and ID, or None if no bin fits."""
        too_small, candidates = _split_tree(self._tree, (size, 0))
        best_fit = candidates
        while best_fit and best_fit.left:
            best_fit = best_fit.left
        if best_fit:
            _, candidates = _split_tree(
                candidates, (best_fit.key[0], best_fit.key[1] + 1)
            )
        self._tree = _merge_trees(too_small, candidates)
        return best_fit.key if best_fit else None


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[tuple[int, int]]:
    """Return bin assignments, largest item first, run-length encoded as ``(bin_id, count)``.

    Bins are numbered from 0 in the order they are opened. An oversized item gets its own bin.
    """
    open_bins, num_bins, runs = _OpenBins(), 0, []
    for size, count in histogram:
        while count:
            free_space, bin_id = open_bins.take_tightest(size) or (
                max(capacity, size),
                num_bins,
            )
            num_bins = max(num_bins, bin_id + 1)
            num_placed = min(count, free_space // size)
            count -= num_placed
            if free_space > num_placed * size:
                open_bins.add(free_space - num_placed * size, bin_id)
            prev_count = runs.pop()[1] if runs and runs[-1][0] == bin_id else 0
            runs.append((bin_id, prev_count + num_placed))
    return runs


def find_min_capacity(histogram: Histogram, max_bins: int) -> int:
    """Find a capacity at which the items fit in ``max_bins`` bins, but would not with one less.

    Items larger than an even share get their own bins and do not increase the capacity.
    """

    def is_feasible(capacity: int) -> bool:
        return all(
            bin_id < max_bins for bin_id, _ in best_fit_decreasing(histogram, capacity)
        )

    remaining_size = sum(size * count for size, count in histogram)
    remaining_bins = max_bins
    for size, count in histogram:
        if size * remaining_bins <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        remaining_bins = remaining_bins - count
    lower_bound = max(-(-remaining_size // remaining_bins) - 1, 0)
    step = 1
    while not is_feasible(lower_bound + step):
        lower_bound, step = lower_bound + step, step * 2
    while step > 1:
        step //= 2
        if not is_feasible(lower_bound + step):
            lower_bound += step
    return lower_bound + 1
