"""Tests for the metric range join against a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from mastwatch.llm.range_join import link_similar_vectors
from mastwatch.session import create_small_df
from tests.llm.corpus import brute_force_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(
    ("dimensions", "cell_rows", "block_values"),
    [(4, 25, 60), (6, 100, 1 << 20), (32, 4096, 3200)],
)
def test_links_and_components_match_brute_force(
    spark, dimensions, cell_rows, block_values
):
    rng = np.random.default_rng(dimensions)
    scattered = rng.normal(size=(400, dimensions))
    clustered = scattered[0] + rng.normal(size=(200, dimensions)) * rng.uniform(
        0, 0.4, (200, 1)
    )
    vectors = np.vstack([scattered, clustered, 3 * scattered[:20]])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = brute_force_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )

    vectors_df = create_small_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result_df = link_similar_vectors(
        vectors_df, cell_rows=cell_rows, block_values=block_values
    )
    assert sorted(result_df.collect()) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(unit_vectors))
    ]


def test_similarity_threshold_uses_double_precision(spark):
    rng, vectors = np.random.default_rng(0), []
    for pair_index in range(100):
        base, orthogonal = np.linalg.qr(rng.normal(size=(256, 2)))[0].T
        cosine = 0.95 + (1e-12 if pair_index % 2 else -1e-12)
        vectors += [
            base.tolist(),
            (cosine * base + math.sqrt(1 - cosine**2) * orthogonal).tolist(),
        ]
    result_df = link_similar_vectors(
        create_small_df(spark, enumerate(vectors), SCHEMA), cell_rows=20
    )
    assert [row.n_links for row in sorted(result_df.collect())] == [0, 0, 1, 1] * 50


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1.0]),
        (22, [1e-300, 0.0]),
        (23, [-1.0, 0.0]),
    ]
    valid_rows += [
        (None, [1.0, 0.0]),
        (30, [1.0, 0.0, 0.0]),
        (31, [2.0, 0.1, 0.0]),
        (32, [1.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_small_df(spark, [*enumerate(invalid_vectors), *valid_rows], SCHEMA)
    )
    actual = link_similar_vectors(vectors_df, cell_rows=2).collect()
    isolated = {
        vec_id: (0, vec_id, True)
        for vec_id in [*range(len(invalid_vectors)), 23, None, 32]
    }
    linked = {
        20: (2, 20, True),
        21: (2, 20, False),
        22: (2, 20, False),
        30: (1, 30, True),
        31: (1, 30, False),
    }
    assert (
        len(actual) == len(isolated | linked)
        and {row.vec_id: row[1:] for row in actual} == isolated | linked
    )


def test_empty_input_returns_no_rows(spark):
    assert link_similar_vectors(create_small_df(spark, [], SCHEMA)).count() == 0
