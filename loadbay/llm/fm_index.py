"""An FM-index over an integer sequence, with vectorized multi-phrase search."""

import numpy as np

_SAMPLE_EVERY = 16


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level, where zeros are stably partitioned before ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class FmIndex:
    """A Burrows-Wheeler transform stored in a wavelet tree, with a sampled suffix array.

    Symbols must be positive. The tree is laid out level by level (a wavelet matrix), from the least
    to the most significant bit. The last level is therefore sorted by symbol, and descending with a
    symbol adds the count of all smaller symbols to its rank, which is one backward search step.
    """

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = _build_suffix_array(text)
        is_sampled = suffix_array % _SAMPLE_EVERY == 0
        self._length = len(text)
        self._sampled_rows = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._levels = []
        bwt = text[suffix_array - 1]
        for bit in range(int(text.max()).bit_length()):
            is_set = bwt & (1 << bit) != 0
            self._levels.append(_RankBitVector(is_set))
            bwt = np.concatenate([bwt.compress(~is_set), bwt.compress(is_set)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the occurrence count for each phrase.

        Phrases are the slices of ``symbols`` given by ``starts`` and ``lengths``. A value below 1
        represents a symbol that does not occur in the text.
        """
        rows = np.tile(np.array([[0], [self._length]]), len(starts))
        active = np.arange(len(starts))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[
                (lengths[active] >= step) & (rows[0, active] < rows[1, active])
            ]
            symbol = symbols[starts[active] + lengths[active] - step]
            intervals = rows[:, active]
            for bit, level in enumerate(self._levels):
                intervals = level.descend(intervals, (symbol >> bit) & 1)
            rows[:, active] = intervals * (
                (symbol > 0) & (symbol >> len(self._levels) == 0)
            )
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(_SAMPLE_EVERY):
            is_sampled = self._sampled_rows.at(rows)
            samples = self._samples[self._sampled_rows.rank(rows[is_sampled])]
            positions[pending[is_sampled]] = samples + steps
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            for level in self._levels:
                rows = level.descend(rows, level.at(rows))
        return positions


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes.

    The last symbol of ``text`` must be unique.
    """
    length = len(text)
    radix = max(length, int(text.max()) + 1)
    order = np.arange(length)
    tied = np.arange(length)
    ranks = text.astype(np.int64)
    prefix_len = 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] * radix + ranks.take(suffixes + prefix_len, mode="clip")
        sort_idx = np.argsort(keys)
        order[tied] = suffixes = suffixes[sort_idx]
        is_first = np.diff(keys[sort_idx], prepend=-1, append=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(tied * is_first[:-1])
        tied = tied.compress(~(is_first[:-1] & is_first[1:]))
        prefix_len = prefix_len * 2
    return order
