"""Keyed permutations of integer ranges of any size, using a Feistel network with cycle walking."""

from __future__ import annotations

import hashlib
import hmac
import math

ROUNDS = 10


class KeyedCyclicPermutation:
    """A keyed cyclic permutation of ``range(size)``. Each ``purpose`` derives a separate one.

    A value's successor in the cycle is its pseudonym, so there are no collisions or fixed points.
    """

    def __init__(self, key: bytes, purpose: str, size: int):
        self._size = size
        self._side = math.isqrt(size - 1) + 1
        self._key = hmac.digest(key, f"{purpose}:{size:x}".encode(), "sha256")
        self._width = self._side.bit_length() // 8 + 1

    def _noise(self, round_no: int, half: int) -> int:
        message = self._key + bytes([round_no]) + half.to_bytes(self._width, "big")
        return int.from_bytes(
            hashlib.shake_256(message).digest(self._width + 16), "big"
        )

    def _encrypt(self, value: int) -> int:
        left, right = divmod(value, self._side)
        for round_no in range(ROUNDS):
            left, right = right, (left + self._noise(round_no, right)) % self._side
        value = left * self._side + right
        return value if value < self._size else self._encrypt(value)

    def _decrypt(self, value: int) -> int:
        left, right = divmod(value, self._side)
        for round_no in reversed(range(ROUNDS)):
            left, right = (right - self._noise(round_no, left)) % self._side, left
        value = left * self._side + right
        return value if value < self._size else self._decrypt(value)

    def step(self, value: int, steps: int) -> int:
        """Return the value ``steps`` positions ahead in the cycle, or behind if negative."""
        return self._decrypt((self._encrypt(value) + steps) % self._size)
