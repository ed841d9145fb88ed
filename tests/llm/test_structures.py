"""Test the succinct data structures against plain arrays and lists."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillbook.llm import arrays
from tillbook.llm.perfect_hash import PerfectHash
from tillbook.llm.shared_files import load_arrays, write_arrays
from tillbook.llm.succinct import BitVector, EliasFano

NUMBERS = st.one_of(st.integers(0, 40), st.integers(0, 5000), st.integers(0, 2**62))
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(st.booleans(), max_size=400))
def test_bit_vector_rank_and_select(bits):
    bits = np.array(bits, bool)
    vector = BitVector(BitVector.encode(bits))
    positions = np.arange(len(bits))
    assert vector[positions].tolist() == bits.tolist()
    assert vector.rank(positions).tolist() == (np.cumsum(bits) - bits).tolist()
    assert vector.select(np.arange(bits.sum())).tolist() == positions[bits].tolist()
    assert (
        vector.select(np.arange((~bits).sum()), bit=0).tolist()
        == positions[~bits].tolist()
    )


@no_deadline
@given(st.lists(NUMBERS, max_size=200), st.lists(NUMBERS, max_size=50))
def test_elias_fano_access_and_successor(values, extra_targets):
    sequence = EliasFano(EliasFano.encode(np.array(sorted(values), np.int64)))
    assert sequence[np.arange(len(values))].tolist() == sorted(values)
    targets = np.array(values + extra_targets, np.int64)
    positions, is_exact_match = sequence.successor(targets)
    assert (
        positions.tolist()
        == np.searchsorted(np.array(sorted(values), np.int64), targets).tolist()
    )
    assert is_exact_match.tolist() == [target in values for target in targets.tolist()]


def test_elias_fano_is_compact_and_readable_from_memory_mapped_file(tmp_path):
    values = np.cumsum(np.random.default_rng(0).integers(0, 2000, 100_000))
    assert (
        8
        * write_arrays(f"file:{tmp_path}/a folder/level", EliasFano.encode(values))
        / len(values)
        < 14
    )
    mapped_arrays = load_arrays(f"file:{tmp_path}/a folder/level")
    assert not any(
        array.flags.owndata or array.flags.writeable for array in mapped_arrays.values()
    )
    assert np.array_equal(EliasFano(mapped_arrays)[np.arange(len(values))], values)


@pytest.mark.parametrize("n_keys", [0, 1, 2, 63, 50_000])
def test_perfect_hash_is_minimal(n_keys):
    high, low = np.random.default_rng(n_keys).integers(0, 2**64, (2, n_keys), np.uint64)
    high[: n_keys // 2] = 7
    encoded = PerfectHash.encode(high, low)
    assert sorted(PerfectHash(encoded).slots(high, low)) == list(range(n_keys))
    assert 8 * sum(array.nbytes for array in encoded.values()) < 5.2 * n_keys + 2000


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.encode(np.ones(2, np.uint64), np.ones(2, np.uint64))


@no_deadline
@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.lists(st.integers(0, 255)))
def test_pack_unpack_round_trip(int64_values, byte_values):
    input_arrays = [
        np.array(int64_values, np.int64),
        np.array(byte_values, np.uint8),
        np.array(byte_values, np.int32)[::2],
    ]
    for original, unpacked in zip(
        input_arrays, arrays.unpack(arrays.pack(*input_arrays)), strict=True
    ):
        assert (
            original.dtype == unpacked.dtype and original.tolist() == unpacked.tolist()
        )


@no_deadline
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 5, 2**31, 2**40])] * 4), min_size=1))
def test_rank_rows_handles_rows_wider_than_64_bits(rows):
    _, ranks = arrays.rank_rows(list(np.array(rows).T))
    assert ranks.tolist() == [sorted(set(rows)).index(row) for row in rows]


def test_rolling_hash_depends_only_on_window_content():
    def hash_window(values, start, end):
        return arrays.RollingHash(len(values)).of(
            np.array(values, np.uint64), np.array([start]), np.array([end])
        )[0]

    assert hash_window([1, 2, 3], 0, 3) == hash_window([9, 9, 1, 2, 3, 9], 2, 5)
    assert (
        len(
            {
                hash_window([1, 2, 3], 0, 3),
                hash_window([1, 3, 2], 0, 3),
                hash_window([1, 2, 3], 0, 2),
            }
        )
        == 3
    )
