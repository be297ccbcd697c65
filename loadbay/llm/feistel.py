"""Keyed, format-preserving permutations of finite integer ranges and strings."""

from collections.abc import Sequence
from hashlib import sha256, shake_256
from math import isqrt, prod

_ROUNDS = 10


class Permutation:
    """A Feistel network over ``range(size)``.

    Each combination of secret and tweak gives an independent permutation. A value is split into
    two digits whose radices multiply to ``size`` or slightly more. Out-of-range results are
    re-encrypted until they fall within the range (cycle walking).
    """

    def __init__(self, secret: bytes, tweak: str, size: int):
        self._size = size
        high_radix = isqrt(size - 1) + 1
        self._radices = (high_radix, -(-size // high_radix))
        domain = f"{size}:{tweak}".encode()
        self._keyed = shake_256(sha256(secret).digest() + sha256(domain).digest())
        # Sixteen extra bytes make the modulo bias negligible.
        self._mask_bytes = high_radix.bit_length() // 8 + 16

    def encrypt(self, value: int) -> int:
        """Apply the permutation to ``value``."""
        return self._walk(value, range(_ROUNDS), 1)

    def decrypt(self, value: int) -> int:
        """Apply the inverse permutation to ``value``."""
        return self._walk(value, range(_ROUNDS)[::-1], -1)

    def successor(self, value: int) -> int:
        """Return the next value in the keyed cyclic order.

        This mapping is also a permutation, and has no fixed points when ``size > 1``.
        """
        return self.decrypt((self.encrypt(value) + 1) % self._size)

    def _walk(self, value: int, rounds: range, sign: int) -> int:
        while True:
            halves = list(divmod(value, self._radices[1]))
            for round_idx in rounds:
                side, hasher = round_idx % 2, self._keyed.copy()
                hasher.update(b"%d:%d" % (round_idx, halves[1 - side]))
                mask = int.from_bytes(hasher.digest(self._mask_bytes), "big")
                halves[side] = (halves[side] + sign * mask) % self._radices[side]
            value = halves[0] * self._radices[1] + halves[1]
            if value < self._size:
                return value


def permute(
    secret: bytes, tweak: str, symbols: Sequence, alphabets: Sequence[Sequence]
) -> list:
    """Map ``symbols`` one-to-one to another sequence, preserving each position's alphabet."""
    value = 0
    for symbol, alphabet in zip(symbols, alphabets, strict=True):
        value = value * len(alphabet) + alphabet.index(symbol)
    value = Permutation(secret, tweak, prod(map(len, alphabets))).successor(value)
    permuted = []
    for alphabet in reversed(alphabets):
        value, digit = divmod(value, len(alphabet))
        permuted.append(alphabet[digit])
    return permuted[::-1]
