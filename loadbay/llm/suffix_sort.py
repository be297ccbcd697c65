"""Suffix sorting using merge sort with logarithmic-time comparisons.

Prefix sums of a polynomial hash allow substring hashes to be compared in constant time, so a binary
search finds the longest common prefix (LCP) of two suffixes, and the next byte orders them. The
final order is verified against the raw bytes. If a hash collision corrupted it, the sort is retried
with another base, so the result is always exact.
"""

from functools import lru_cache
from random import Random

import numpy as np

_PRIME = (1 << 31) - 1


def sort_suffixes(
    content: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    groups: np.ndarray,
    prime: int = _PRIME,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes ``content[start:end]`` within each group. Group ids must be sorted.

    Returns the suffix array and the LCP array: the number of leading bytes each entry shares with
    the previous one, or -1 for the first entry of a group.
    """
    non_first = np.flatnonzero(groups[1:] == groups[:-1]) + 1
    rng = Random(0)
    while True:
        suffixes = _HashedSuffixes(
            content, starts, ends - starts, rng.randrange(2, prime), prime
        )
        order = _merge_sort(suffixes, groups)
        lcp = suffixes.common_extension(order[non_first - 1], order[non_first])
        if suffixes.confirm(order[non_first - 1], order[non_first], lcp):
            lcp_array = np.full(len(order), -1)
            lcp_array[non_first] = lcp
            return order, lcp_array


class _HashedSuffixes:
    """Vectorized pairwise comparison of suffixes, identified by index."""

    def __init__(
        self,
        content: bytes,
        starts: np.ndarray,
        sizes: np.ndarray,
        base: int,
        prime: int,
    ):
        self._content = content
        self._starts = starts
        self._sizes = sizes
        self._prime = prime
        self._bytes = np.frombuffer(content + b"\0", np.uint8)
        self._powers = _powers(base, prime, len(self._bytes).bit_length())
        self._sums = np.zeros(len(self._bytes), np.uint64)
        terms = self._sums[1:]
        np.multiply(
            self._bytes[:-1], self._powers[: len(content)], out=terms, dtype=np.uint64
        )
        np.cumsum(terms, out=terms)

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair, based on hash equality."""
        high = np.minimum(self._sizes[left], self._sizes[right])
        left = self._starts[left]
        right = self._starts[right]
        low = np.zeros_like(high)
        # Try the full length first, because exact duplicates are common.
        pending, probe = np.arange(len(left)), high.copy()
        while len(pending):
            a, b = left[pending], right[pending]
            is_match = self._hash(a, probe, shift=b) == self._hash(b, probe, shift=a)
            low[pending[is_match]], high[pending[~is_match]] = (
                probe[is_match],
                probe[~is_match] - 1,
            )
            pending = pending[low[pending] < high[pending]]
            probe = (low[pending] + high[pending] + 1) // 2
        return low

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether ``left`` sorts strictly before ``right`` for each pair."""
        lcp = self.common_extension(left, right)
        return self._byte_at(left, lcp) < self._byte_at(right, lcp)

    def confirm(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that all pairs are ordered and have the given LCP lengths."""
        next_byte = self._byte_at(left, lcp)
        in_order = (next_byte < 0) | (next_byte < self._byte_at(right, lcp))
        pairs = zip(
            self._starts[left].tolist(), self._starts[right].tolist(), lcp.tolist()
        )
        content = self._content
        return in_order.all() and all(
            content[a : a + n] == content[b : b + n] for a, b, n in pairs
        )

    def _hash(
        self, starts: np.ndarray, sizes: np.ndarray, shift: np.ndarray
    ) -> np.ndarray:
        """Return position-weighted substring hashes. To compare two, shift each by the other's start."""
        unshifted = (self._sums[starts + sizes] - self._sums[starts]) % self._prime
        return unshifted * self._powers[shift] % self._prime

    def _byte_at(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        values = self._bytes[self._starts[suffixes] + offsets].astype(np.int16)
        return np.where(offsets < self._sizes[suffixes], values, -1)


@lru_cache(maxsize=2)
def _powers(base: int, prime: int, doublings: int) -> np.ndarray:
    powers = np.ones(1, np.uint32)
    for _ in range(doublings):
        next_powers = powers.astype(np.uint64) * pow(base, len(powers), prime) % prime
        powers = np.append(powers, next_powers.astype(np.uint32))
    return powers


def _merge_sort(suffixes: _HashedSuffixes, groups: np.ndarray) -> np.ndarray:
    """Run a stable bottom-up merge sort, vectorizing all merges of one width across groups."""
    order = np.arange(len(groups))
    offset_in_group = order - np.searchsorted(groups, groups)
    width = 1
    while len(right_idx := np.flatnonzero(offset_in_group & width)):
        # Binary search the left run for the insertion point of each suffix in the right run.
        offset_in_run = offset_in_group[right_idx] % width
        high = right_idx - offset_in_run
        low = high - width
        while len(pending := np.flatnonzero(low < high)):
            middle = (low[pending] + high[pending]) // 2
            is_before = suffixes.precedes(order[right_idx[pending]], order[middle])
            high[pending[is_before]] = middle[is_before]
            low[pending[~is_before]] = middle[~is_before] + 1
        merged = np.full(len(order), -1)
        # Insertion points only decrease after a hash collision; the running maximum keeps the
        # output positions unique even then.
        merged[np.maximum.accumulate(low) + offset_in_run] = order[right_idx]
        merged[merged < 0] = np.delete(order, right_idx)
        order, width = merged, width * 2
    return order
