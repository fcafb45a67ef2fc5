"""Keyed permutations of integer ranges of arbitrary size."""

from hashlib import shake_256
from math import isqrt

_ROUNDS = 10


class FeistelPermutation:
    """A pseudo-random permutation of ``range(size)``, computed one value at a time.

    Each value is split into two digits in base ``ceil(sqrt(size))``. Each round adds a keyed hash
    of one digit to the other. The few out-of-range results are permuted again (cycle walking).
    """

    def __init__(self, size: int, key: bytes, purpose: str = "", rounds: int = _ROUNDS):
        self._size = size
        self._base = isqrt(size - 1) + 1
        self._rounds = range(rounds)
        self._digit_bytes = (self._base.bit_length() + 7) // 8
        self._keyed = shake_256(f"{len(key)}:{size:x}:{purpose}:".encode() + key)

    def forward(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._base)
            for round_index in self._rounds:
                left, right = (
                    right,
                    (left + self._hash(round_index, right)) % self._base,
                )
            value = left * self._base + right
            if value < self._size:
                return value

    def backward(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._base)
            for round_index in reversed(self._rounds):
                left, right = (right - self._hash(round_index, left)) % self._base, left
            value = left * self._base + right
            if value < self._size:
                return value

    def successor(self, value: int) -> int:
        """Return the next value in permuted order. This mapping has no fixed points if size > 1."""
        return self.backward((self.forward(value) + 1) % self._size)

    def _hash(self, round_index: int, digit: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(bytes([round_index]) + digit.to_bytes(self._digit_bytes))
        # Eight extra bytes make the modulo bias negligible.
        return int.from_bytes(hasher.digest(self._digit_bytes + 8))
