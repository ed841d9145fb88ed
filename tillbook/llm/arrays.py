"""Vectorised hashing, ranking and packing for the work that happens inside a task."""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

_ARRAY_HEADER = struct.Struct("<cBI")
_HASH_BASE = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection on 64-bit words that spreads every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each byte string."""
    values = strings.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def lengths_to_offsets(lengths: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Where each of some consecutive stretches starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, dtype)
    np.cumsum(lengths, dtype=dtype, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of the ranges with these starts and lengths, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One position of each distinct key, in ascending order of the keys, and every key's place in that order."""
    order = np.argsort(keys)
    is_first = run_starts(keys[order])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_first) - 1
    return order[is_first], ranks


def rank_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """:func:`rank` for rows of non-negative integers, in lexicographic order."""
    keys = columns[0].astype(np.int64) - columns[0].min()
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = rank(keys)[1]
        keys = keys * radix + column
    return rank(keys)


def count_rows(
    columns: Sequence[np.ndarray], bits: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of integers of so many bits, in lexicographic order, and how often each occurs."""
    if bits * len(columns) > 63:
        examples, places = rank_rows(columns)
        return [column[examples] for column in columns], np.bincount(places)
    # Sorting rows that fit one word is several times faster than ranking them.
    shifts = range(bits * (len(columns) - 1), -1, -bits)
    keys = np.sort(sum(column << shift for column, shift in zip(columns, shifts)))
    firsts = np.flatnonzero(run_starts(keys))
    keys = keys.take(firsts)
    return [keys >> shift & (2**bits - 1) for shift in shifts], np.diff(
        firsts, append=len(columns[0])
    )


def sum_by(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """The sum of the integer values in each of the groups 0 to ``n_groups - 1``."""
    return np.bincount(groups, values, n_groups).astype(np.int64)


class RollingHash:
    """Karp-Rabin hashes of any stretches of a sequence, in constant time for each."""

    def __init__(self, length: int) -> None:
        self._powers = np.cumprod(np.full(length + 1, _HASH_BASE, np.uint64))

    def of(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """The hashes of ``values[start:end]``. Equal stretches hash alike, in any sequence and at any place."""
        last = len(self._powers) - 1
        sums = lengths_to_offsets(values * self._powers[: len(values)], np.uint64)
        aligned = (sums[ends] - sums[starts]) * self._powers[last - starts]
        return splitmix64(aligned * pow(_HASH_BASE, -last, 2**64))


def pack(*arrays: np.ndarray) -> bytes:
    """Integer arrays as compact bytes: each byte plane that is not all zero is compressed on its own."""
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    parts = []
    for array in map(np.ascontiguousarray, arrays):
        width = (
            int(array.view(f"u{array.itemsize}").max(initial=0)).bit_length() + 7
        ) // 8
        parts.append(
            stream.compress(
                _ARRAY_HEADER.pack(array.dtype.char.encode(), width, len(array))
            )
        )
        for plane in range(width):
            parts.append(
                stream.compress(array.view(np.uint8)[plane :: array.itemsize].copy())
            )
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """The arrays that :func:`pack` was given."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    arrays, at = [], 0
    while at < len(data):
        kind, width, length = _ARRAY_HEADER.unpack_from(data, at)
        at += _ARRAY_HEADER.size
        array = np.zeros(length, kind.decode())
        for plane in range(width):
            array.view(np.uint8)[plane :: array.itemsize] = np.frombuffer(
                data, np.uint8, length, at
            )
            at += length
        arrays.append(array)
    return arrays


def unpack_all(packed: Sequence[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Several packs of the same arrays joined end to end, and the offsets of the packs in the first array."""
    parts = list(zip(*map(unpack, packed)))
    return [np.concatenate(part) for part in parts], lengths_to_offsets(
        np.array([len(first) for first in parts[0]])
    )


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of byte strings, and their bytes end to end."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.diff(offsets), np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def strings_from_buffers(lengths: np.ndarray, data: np.ndarray) -> pa.Array:
    """The inverse of :func:`string_parts`."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Consecutive stretches of values as an Arrow list column."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
