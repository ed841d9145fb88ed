"""A minimal perfect hash over 128-bit keys, based on BBHash (Limasset et al., 2017).

Each level is a bit array. A key that hashes to a position without collision sets that bit; colliding keys move to the
next, smaller level. A key's slot is the rank of its bit (the set bits before it), so n keys fill slots 0 to n - 1.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from tillbook.llm.arrays import splitmix64, lengths_to_offsets
from tillbook.llm.succinct import BitVector

NO_SLOT = -1

_BITS_PER_KEY = 2
_MAX_LEVELS = 200


class PerfectHash:
    """Maps the keys it was built from to distinct slots. Unknown keys map to an arbitrary slot or :data:`NO_SLOT`."""

    def __init__(self, arrays: Mapping[str, np.ndarray]) -> None:
        self._level_offsets = arrays["level_offsets"].tolist()
        self._taken = BitVector(arrays)

    @staticmethod
    def encode(high: np.ndarray, low: np.ndarray) -> dict[str, np.ndarray]:
        """Build the hash function for distinct keys, given as their unsigned high and low 64 bits."""
        levels = []
        while len(high):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = max(_BITS_PER_KEY * len(high), 64)
            positions = _hash_positions(high, low, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            collided = ~levels[-1][positions]
            high, low = high[collided], low[collided]
        encoded_bits = BitVector.encode(np.concatenate([np.zeros(0, bool), *levels]))
        return {
            "level_offsets": lengths_to_offsets(
                np.array([len(level) for level in levels], np.int64)
            ),
            **encoded_bits,
        }

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        slots = np.full(len(high), NO_SLOT)
        pending = np.arange(len(high))
        for level, (start, end) in enumerate(
            zip(self._level_offsets, self._level_offsets[1:])
        ):
            if not len(pending):
                break
            positions = start + _hash_positions(
                high[pending], low[pending], level, end - start
            )
            found = self._taken[positions]
            slots[pending[found]] = self._taken.rank(positions[found])
            pending = pending[~found]
        return slots


def _hash_positions(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (splitmix64(high + splitmix64(low + level)) % size).astype(np.int64)
