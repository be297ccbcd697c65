"""Elias-Fano encoding, which stores n sorted integers up to u in about 2 + log2(u / n) bits each.

The low bits of each value are bit-packed. The high bits are unary-coded: the value at index i sets
bit ``high + i`` of a bit vector. A lookup selects the i-th set bit using a 32-bit cumulative count
of the set bits before each 256-bit block.
"""

import struct

import numpy as np

# Value count, block count, and number of low bits per value.
_HEADER = struct.Struct("<III")
_BLOCK_BITS = 256
_COUNT_TYPE = np.dtype("<u4")


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing unsigned integers as a header, block counts, high bits and low bits."""
    values = np.asarray(values, np.uint64)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("Elias-Fano coding needs values in ascending order")
    count = len(values)
    max_value = int(values.max(initial=0))
    width = max((max_value // max(count, 1)).bit_length() - 1, 0)

    low = np.empty((count, width), np.uint8)
    for bit in range(width):
        low[:, bit] = (values >> bit) & 1
    high = np.zeros(
        (((max_value >> width) + count) // _BLOCK_BITS + 1, _BLOCK_BITS), np.uint8
    )
    high.flat[(values >> width).astype(np.int64) + np.arange(count)] = 1
    ones = high.sum(axis=1)
    parts = (
        (np.cumsum(ones) - ones).astype(_COUNT_TYPE),
        np.packbits(high),
        np.packbits(low),
    )
    return _HEADER.pack(count, len(high), width) + b"".join(
        part.tobytes() for part in parts
    )


class EliasFano:
    """Random access to an Elias-Fano sequence without decoding it in full."""

    def __init__(self, encoded: bytes):
        self._count, num_blocks, self._width = _HEADER.unpack_from(encoded)
        self._ones_before = np.frombuffer(
            encoded, _COUNT_TYPE, num_blocks, _HEADER.size
        )
        bits = np.frombuffer(
            encoded, np.uint8, offset=_HEADER.size + self._ones_before.nbytes
        )
        high, self._low = np.split(bits, [num_blocks * _BLOCK_BITS // 8])
        self._high = high.reshape(num_blocks, -1)

    def __len__(self) -> int:
        return self._count

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given zero-based indices."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self._count)):
            raise IndexError(f"there are only {self._count} values")
        block = (
            np.searchsorted(self._ones_before, indices.astype(_COUNT_TYPE), "right") - 1
        )
        local_ranks = np.unpackbits(self._high[block], axis=1).cumsum(
            axis=1, dtype=np.int16
        )
        offsets = np.argmax(
            local_ranks > (indices - self._ones_before[block])[:, None], axis=1
        )
        high = (block * _BLOCK_BITS + offsets - indices).astype(np.uint64)

        shifts = np.arange(self._width)
        bit_positions = indices[:, None] * self._width + shifts
        low = (
            ((self._low[bit_positions // 8] >> (7 - bit_positions % 8)) & 1) << shifts
        ).sum(axis=1)
        return (high << self._width) | low.astype(np.uint64)
