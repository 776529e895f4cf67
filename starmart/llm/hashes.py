"""Prefix hashes: the hash of any substring of a buffer in constant time."""

from __future__ import annotations

import numpy as np

#: Powers computed at once, at least.
TABLE = (1 << 20) + 256
#: Multipliers of the prefix hashes; the next one serves if an order fails its verification.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)


class PrefixHashes:
    """Hashes of any substring of a buffer from running sums, in arithmetic modulo 2^64.

    Byte j counts with weight base^j; multiplying by the inverse power makes sums comparable.
    """

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray, base: int = BASES[0]):
        up, down = self._powers.get(base, (np.zeros(0), np.zeros(0)))
        if len(up) <= len(data):
            size = max(len(data) + 1, TABLE)
            up, down = (np.cumprod(np.append(np.uint64(1), np.full(size - 1, b, np.uint64)), dtype=np.uint64) for b in (base, pow(base, -1, 2**64)))
            self._powers[base] = up, down
        self.data, self.down = data, down
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)])])

    def of(self, at: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        return (self.sums[at + size] - self.sums[at]) * self.down[at]

    def all(self, size: int) -> np.ndarray:
        """Hashes of all substrings of ``size``, mixed so that their order looks random."""
        h = (self.sums[size:] - self.sums[:-size]) * self.down[: len(self.sums) - size]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
        return h

    def extension(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """Length of the common beginning of the suffixes at ``a`` and ``b``, up to ``most``."""
        common = np.zeros(len(a), np.int64)
        for step in (1 << i for i in reversed(range(most.bit_length()))):
            fits = common + step <= most
            x, y = a + np.where(fits, common, 0), b + np.where(fits, common, 0)
            common += step * (fits & (self.of(x, step) == self.of(y, step)))
        return common
