"""Packed columns round-trip losslessly, and hash groupings match NumPy's."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from feedmill.llm import shards, words

HASHES_STRATEGY = st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)).map(
    lambda values: np.array(values, np.uint64)
)


@given(HASHES_STRATEGY, st.integers(0, 64))
def test_packed_columns_round_trip(hashes, bits):
    columns = [np.sort(hashes), hashes >> np.uint64(bits), hashes[:3] / 7]
    unpacked = shards.unpacked_by_key(shards.pack_with_delta_keys(*columns))
    assert [col.tobytes() for col in unpacked] == [col.tobytes() for col in columns]


@given(HASHES_STRATEGY)
def test_grouping_is_exact_when_only_low_bits_differ(hashes):
    grouping = shards.HashGrouping(hashes)
    expected = np.unique(hashes, return_inverse=True, return_counts=True)
    actual = grouping.keys, grouping.numbers(), grouping.counts()
    assert all(map(np.array_equal, actual, expected))
    assert np.array_equal(hashes[grouping.examples()], grouping.keys)
    assert np.array_equal(grouping.sums(np.ones(len(hashes))), grouping.counts())


@given(HASHES_STRATEGY)
def test_unchain_hashes_inverts_chain_hashes(hashes):
    previous = hashes[::-1]
    assert np.array_equal(
        words.unchain_hashes(words.chain_hashes(previous, hashes), previous), hashes
    )
