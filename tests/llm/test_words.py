"""Tests for vectorised word and shingle hashing against pure Python equivalents."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from mastwatch.llm.arrays import RaggedArray, bounded_slices, binomial_lower_bound
from mastwatch.llm.words import is_alphanumeric, shingle_hashes, word_hashes

TEXTS_STRATEGY = st.lists(st.text("abAÉé中😀1. \n\u00a0", max_size=30), max_size=6)


def assert_one_to_one(hashes: RaggedArray, expected: list[list]) -> None:
    assert hashes.sizes.tolist() == list(map(len, expected))
    items = [item for row in expected for item in row]
    assert (
        len(set(zip(hashes.values.tolist(), items, strict=True)))
        == len(set(items))
        == len(set(hashes.values))
    )


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_words_and_shingles_map_one_to_one_to_hashes(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    words = [text.lower().split() for text in texts]
    assert_one_to_one(word_hashes(sliced), words)
    assert_one_to_one(
        word_hashes(sliced, is_alphanumeric),
        [re.findall(r"\w+", text.lower()) for text in texts],
    )
    shingles = [
        [tuple(row[start : start + 3]) for start in range(max(len(row) - 2, bool(row)))]
        for row in words
    ]
    assert_one_to_one(shingle_hashes(word_hashes(sliced), 3), shingles)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 4), max_size=6), max_size=5))
def test_value_counts_and_sums_are_computed_per_row(rows):
    ragged = RaggedArray.from_lists(pa.array(rows, pa.list_(pa.int64())))
    values, counts = ragged.tally()
    assert [
        dict(zip(values[row], counts[row], strict=True)) for row in range(len(rows))
    ] == list(map(Counter, rows))
    assert ragged.reduce().tolist() == list(map(sum, rows))


def test_slices_stay_within_limit_unless_single_row_exceeds_it():
    slices = bounded_slices(np.array([4, 4, 4, 30, 0, 1]), 10)
    assert list(slices) == [slice(0, 2), slice(2, 3), slice(3, 4), slice(4, 6)]


def test_binomial_lower_bound():
    assert [
        binomial_lower_bound(3, 0.5, tail_probability)
        for tail_probability in (0.1, 0.125, 0.5)
    ] == [0, 1, 2]
    assert binomial_lower_bound(7, 1.0, 1e-6) == 7
