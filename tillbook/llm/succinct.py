"""Bit vectors and Elias-Fano sequences with vectorised queries over memory-mapped words."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets

# Row b lists the bit positions of byte b, with the set bits first.
_SET_BITS = np.argsort(
    np.unpackbits(~np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"),
    1,
    kind="stable",
)
_DENSE_QUERIES_PER_WORD = 2


class BitVector:
    """A rank/select bit vector of fewer than 2^32 bits, storing the cumulative popcount before each 64-bit word."""

    def __init__(self, arrays: Mapping[str, np.ndarray]) -> None:
        self._words = arrays["words"]
        self._ones_before = arrays["ones_before"]

    @staticmethod
    def encode(bits: np.ndarray) -> dict[str, np.ndarray]:
        words = np.packbits(np.pad(bits, (0, -len(bits) % 64)), bitorder="little").view(
            np.uint64
        )
        return {
            "words": words,
            "ones_before": lengths_to_offsets(np.bitwise_count(words), np.uint32),
        }

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        word_indices = positions >> 6
        return self._ones_before[word_indices].astype(np.int64) + np.bitwise_count(
            self._words[word_indices] & low_mask
        )

    def select(self, ranks: np.ndarray, bit: int = 1) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``.

        Dense queries unpack their whole word range at once. Otherwise each query binary-searches within its own word.
        """
        prefix_counts = self._ones_before if bit else self._zeros_before
        ranks = ranks.astype(np.uint32)
        if not len(ranks):
            return np.zeros(0, np.int64)
        first, last = (
            np.searchsorted(prefix_counts, [ranks.min(), ranks.max()], "right") - 1
        )
        if _DENSE_QUERIES_PER_WORD * (last - first + 1) <= len(ranks):
            words = (
                self._words[first : last + 1] if bit else ~self._words[first : last + 1]
            )
            bit_positions = np.flatnonzero(
                np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
            )
            return bit_positions.take(ranks - prefix_counts[first]) + (first << 6)

        word_indices = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self._words[word_indices] if bit else ~self._words[word_indices]
        local_ranks = (ranks - prefix_counts[word_indices]).astype(np.uint8)
        positions = word_indices << 6
        for width in (32, 16, 8):
            lower_popcount = np.bitwise_count(words & (2**width - 1))
            in_upper_half = (local_ranks >= lower_popcount).view(np.uint8)
            local_ranks -= lower_popcount * in_upper_half
            words >>= in_upper_half * width
            positions += in_upper_half * width
        return positions + _SET_BITS[words.astype(np.uint8), local_ranks]

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return (
            np.arange(len(self._ones_before), dtype=np.uint32) * 64 - self._ones_before
        )


class EliasFano:
    """A non-decreasing sequence of n integers up to u, encoded in about log2(u / n) + 3 bits each.

    The low bits of each value are bit-packed. The high bits are stored in unary: value i sets the bit
    ``high + i``, so the zeros separate the buckets of values with equal high bits.
    """

    def __init__(self, arrays: Mapping[str, np.ndarray]) -> None:
        self._length, self._width, self._largest = map(int, arrays["shape"])
        self._high = BitVector(arrays)
        # Use overlapping views so that one unaligned load fetches any value's low bits.
        self._low = np.ndarray(
            len(arrays["low"]) - 7, np.int64, arrays["low"], strides=(1,)
        )

    @staticmethod
    def encode(values: np.ndarray) -> dict[str, np.ndarray]:
        values = np.ascontiguousarray(values, np.int64)
        length = len(values)
        max_value = int(values.max(initial=0))
        width = min(max((max_value // max(length, 1)).bit_length() - 1, 0), 56)
        high = np.zeros((max_value >> width) + length + 1, bool)
        high[(values >> width) + np.arange(length)] = True
        low = np.unpackbits(values.view(np.uint8).reshape(-1, 8), 1, width, "little")
        packed_low = np.pad(np.packbits(low, bitorder="little"), (0, 8))
        return {
            "shape": np.array([length, width, max_value]),
            "low": packed_low,
            **BitVector.encode(high),
        }

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._high.select(indices) - indices) << self._width | self._low_bits(
            indices
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (the length if none) and whether it is an exact match."""
        clamped = np.minimum(targets, self._largest)
        high = clamped >> self._width
        low = clamped & (2**self._width - 1)
        first = np.where(
            high > 0, self._high.select(np.maximum(high - 1, 0), bit=0) - high + 1, 0
        )
        bucket_end = self._high.select(high, bit=0) - high

        active = np.flatnonzero(first < bucket_end)
        left, length, target_low = (
            first[active],
            (bucket_end - first)[active],
            low[active],
        )
        while len(active):
            half = length >> 1
            below_target = self._low_bits(left + half) < target_low
            left += below_target * (length - half)
            first[active] = left
            remaining = np.flatnonzero(half > 0)
            active, left, length, target_low = (
                x.take(remaining) for x in (active, left, half, target_low)
            )

        in_range = targets <= self._largest
        return np.where(in_range, first, self._length), in_range & (
            first < bucket_end
        ) & (self._low_bits(first) == low)

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return self._low[bit_offsets >> 3] >> (bit_offsets & 7) & (2**self._width - 1)
