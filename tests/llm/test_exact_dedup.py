"""Test quotient filters against exact counts, and exact deduplication against grouping by text."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from deskclock.llm.quotient_filter import CountingQuotientFilter
from tests.llm.corpora import (
    prose,
)


@examples(deadline=None, database=None)
@given(st.data(), st.sampled_from([1, 4, 9, 50, 63]))
def test_filter_merge_is_lossless(data, bits):
    small_values = st.integers(0, min(40, 2**bits - 1))
    values = (
        st.integers(0, 2**bits - 1)
        | small_values
        | small_values.map((2**bits - 1).__sub__)
    )
    partitions = data.draw(
        st.lists(st.lists(values, min_size=1), min_size=1, max_size=4)
    )
    serialized = [
        CountingQuotientFilter.of(np.array(part, np.uint64), bits).to_bytes()
        for part in partitions
    ]
    merged = CountingQuotientFilter.merged(
        map(CountingQuotientFilter.from_bytes, serialized)
    )
    assert list(zip(*merged.entries())) == sorted(Counter(sum(partitions, [])).items())


def test_filter_is_smaller_than_distinct_fingerprints_despite_duplicates():
    fingerprints = np.random.default_rng(0).integers(0, 2**40, 7000, np.uint64)
    with_duplicates = np.r_[fingerprints, np.repeat(fingerprints[:1], 10**6)]
    assert (
        len(CountingQuotientFilter.of(with_duplicates, 40).to_bytes())
        < 0.7 * fingerprints.nbytes
    )
