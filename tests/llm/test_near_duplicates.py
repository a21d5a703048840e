"""Tests for ProbMinHash and near-duplicate clustering using synthetic documents."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from mastwatch.llm import frames
from mastwatch.llm.arrays import RaggedArray, sizes_to_offsets, splitmix64
from mastwatch.llm.near_duplicates import (
    NearDuplicateSearch,
    drop_near_duplicates,
    find_near_duplicates,
)
from mastwatch.llm.probminhash import probability_jaccard, compute_signatures
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    prose,
    brute_force_components,
    with_conflicting_columns,
)


def reference_probability_jaccard(left: dict, right: dict) -> float:
    x, y = np.array([(left.get(key, 0), right.get(key, 0)) for key in left | right]).T
    shared_indices = np.flatnonzero(x * y)[:, None]
    return (
        1 / np.maximum(x / x[shared_indices], y / y[shared_indices]).sum(axis=1)
    ).sum()


def weighted_shingles(text: str) -> dict:
    words = text.lower().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


@pytest.mark.parametrize("size", [2, 30, 900])
def test_signatures_approximate_exact_probability_jaccard(size):
    rng = np.random.default_rng(size)
    hashes = np.sort(splitmix64(np.arange(size + size // 2)))
    left, right = hashes[:size], hashes[-size:]
    weights = rng.exponential(size=(2, size))
    exact = probability_jaccard(left, weights[0], right, weights[1])
    assert exact == pytest.approx(
        reference_probability_jaccard(
            dict(zip(left, weights[0])), dict(zip(right, weights[1]))
        )
    )

    signatures = compute_signatures(
        RaggedArray(np.concatenate([left, right]), sizes_to_offsets([size, 0, size])),
        weights.ravel(),
        8192,
    )
    assert (signatures[0] == signatures[2]).mean() == pytest.approx(
        exact + (1 - exact) / 256, abs=0.02
    )
    # A signature is invariant to weight scaling and independent of the other sets in the batch.
    assert (
        compute_signatures(
            RaggedArray(left, sizes_to_offsets([size])), 4 * weights[0], 8192
        )
        == signatures[0]
    ).all()


@pytest.mark.parametrize(
    ("block_bytes", "broadcast_entries"), [(8 << 20, 10_000), (40_000, -1)]
)
def test_clusters_match_all_pairs_comparison(
    spark, monkeypatch, block_bytes, broadcast_entries
):
    monkeypatch.setattr(frames, "BROADCAST_ENTRIES", broadcast_entries)
    texts = [replace_random_words(prose(0, 120), seed % 5, seed) for seed in range(90)]
    texts += [
        f"{prose(1, 60)} {prose(seed, 2 + seed % 16)}" for seed in range(100, 150)
    ]
    texts += [prose(seed) for seed in range(200, 215)] + [
        f"{prose(2, 9)} " * repeats for repeats in (1, 2, 9, 10)
    ]
    for seed in range(300, 315):
        texts.append(
            replace_random_words(texts[-1] if seed > 300 else prose(3, 100), 2, seed)
        )
    shingle_sets = list(map(weighted_shingles, texts))
    pairs = (
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if not shingle_sets[a].keys().isdisjoint(shingle_sets[b])
    )
    edges = [
        (a, b)
        for a, b in pairs
        if reference_probability_jaccard(shingle_sets[a], shingle_sets[b]) > 0.8 - 1e-9
    ]
    expected = brute_force_components(range(len(texts)), edges)

    clusters_df = find_near_duplicates(
        make_documents_df(spark, enumerate(texts)),
        NearDuplicateSearch(block_bytes=block_bytes),
    )
    cluster_sizes = Counter(expected.values())
    assert sorted(
        clusters_df.select("doc_id", "class_id", "class_size", "kept").collect()
    ) == [
        (doc_id, cluster_id, cluster_sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in expected.items()
    ]


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    long_text = prose(5, 100_000)
    expected_rows = [
        (1, None),
        (3, " "),
        (4, "Two words"),
        (6, prose(1)),
        (6, prose(2)),
        (None, prose(3)),
        (8, long_text),
    ]
    expected_rows += [
        (10, f"{long_text[:300_000]} {prose(6, 50_000)}"),
        (11, "two words more"),
    ]
    duplicate_rows = [
        (2, ""),
        (5, "two\nWORDS"),
        (6, prose(1)),
        (None, prose(2)),
        (None, prose(3)),
    ]
    duplicate_rows += [(9, replace_random_words(long_text, 90, 1))]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, duplicate_rows + expected_rows)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=repr) == sorted(
        expected_rows, key=repr
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
