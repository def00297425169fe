"""Hashed word shingles of whole texts, computed with numpy over the UTF-8 bytes."""

from __future__ import annotations

import numpy as np

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class ShingleHasher:
    """Distinct hashes of the runs of `size` consecutive words of a text.

    Words are maximal runs without ASCII white space, compared with A-Z in lower
    case. A text of fewer words counts as one shingle, one without words has none.
    A shingle's hash is a polynomial over its bytes modulo 2**64, taken for all
    shingles at once from prefix sums, then mixed so that hashes are uniform.
    """

    def __init__(self, size: int = 5):
        self.size = size
        self._up = self._down = np.empty(0, dtype=np.uint64)

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
        if not words:
            return np.empty(0, dtype=np.uint64)
        line = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
        if len(line) > len(self._up):
            n = 2 * len(line)
            self._up, self._down = _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
        sums = np.zeros(len(line) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[line] * self._up[: len(line)], out=sums[1:])
        ends = np.flatnonzero(line == 32) + 1
        starts = np.concatenate(([0], ends[:-1]))
        k = min(self.size, len(ends))
        starts, ends = starts[: len(starts) - k + 1], ends[k - 1 :]
        h = (sums[ends] - sums[starts]) * self._down[starts]
        h ^= h >> np.uint64(31)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(29)
        h *= np.uint64(0x94D049BB133111EB)
        h ^= h >> np.uint64(32)
        return np.unique(h)
