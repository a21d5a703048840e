"""Tests for feature encoding, train/test splits, sampling, nearest neighbours and class balancing."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import count, count_if

from mastwatch.ml import features
from mastwatch.plans import models
from mastwatch.plans.inputs import complete_readings
from mastwatch.session import materialize, create_small_df
from tests.builders import values


class BruteForceNeighbours:
    """Brute-force nearest-neighbour reference for labelled points, keyed by reading ID."""

    def __init__(self, rows) -> None:
        self.features = {reading_id: np.array(point) for reading_id, point, _ in rows}
        self.labels = {reading_id: label for reading_id, _, label in rows}
        self.sizes = Counter(self.labels.values())
        self.classes = {
            label: np.array(
                [point for _, point, row_label in rows if row_label == label]
            )
            for label in self.sizes
        }

    def distance(self, first_id: int, second_id: int) -> float:
        return float(np.linalg.norm(self.features[first_id] - self.features[second_id]))

    def is_among_five_nearest(self, query_id: int, neighbour_id: int) -> bool:
        distances = np.sort(
            np.linalg.norm(
                self.classes[self.labels[query_id]] - self.features[query_id], axis=1
            )
        )
        return self.distance(query_id, neighbour_id) <= distances[:6][-1] + 1e-9


def assert_neighbours_accurate(
    reference: BruteForceNeighbours, neighbours: dict[int, list]
) -> None:
    hits = []
    for query_id, label in reference.labels.items():
        neighbour_ids = [neighbour_id for _, neighbour_id in neighbours[query_id]]
        distances = [distance for distance, _ in neighbours[query_id]]
        assert (
            len(set(neighbour_ids) - {query_id})
            == len(neighbour_ids)
            == min(5, reference.sizes[label] - 1)
        )
        assert all(
            reference.labels[neighbour_id] == label for neighbour_id in neighbour_ids
        )
        assert (
            distances
            == sorted(distances)
            == pytest.approx(
                [
                    reference.distance(query_id, neighbour_id)
                    for neighbour_id in neighbour_ids
                ]
            )
        )
        if query_id % 7 == 0:
            hits += [
                reference.is_among_five_nearest(query_id, neighbour_id)
                for neighbour_id in neighbour_ids
            ]
    assert np.mean(hits) >= 0.93


def assert_classes_balanced(reference: BruteForceNeighbours, rows: list) -> None:
    majority_size = max(reference.sizes.values())
    row_numbers = defaultdict(list)
    for row in rows:
        label, base_point = (
            reference.labels[row.reading_id],
            reference.features[row.reading_id],
        )
        row_numbers[label].append(row.row_no)
        assert row.is_synthetic == (row.row_no > reference.sizes[label])
        if row.is_synthetic:
            assert (
                reference.labels[row.neighbour_id] == label and 0 <= row.step_share <= 1
            )
            assert (row.neighbour_id == row.reading_id) == (reference.sizes[label] == 1)
            assert np.allclose(
                row.features,
                base_point
                + row.step_share * (reference.features[row.neighbour_id] - base_point),
            )
        else:
            assert (row.features, row.neighbour_id, row.step_share) == (
                base_point.tolist(),
                None,
                None,
            )
    assert all(
        sorted(row_numbers[label]) == list(range(1, majority_size + 1))
        for label in reference.sizes
    )
    assert sorted(row.reading_id for row in rows if not row.is_synthetic) == sorted(
        reference.labels
    )
    synthetic = [row for row in rows if row.is_synthetic]
    pairs = {(row.reading_id, row.neighbour_id) for row in synthetic}
    assert np.mean([reference.is_among_five_nearest(*pair) for pair in pairs]) >= 0.93
    assert np.mean([row.step_share for row in synthetic]) == pytest.approx(
        0.5, abs=0.05
    )


@pytest.fixture(scope="module")
def uneven_classes(spark):
    """Build a large uniform class with many duplicates, a medium class, and classes of three, two and one points."""
    rng = np.random.default_rng(2)
    classes = [np.vstack([rng.random((4_000, 5)) * 10 - 5, np.ones((2_000, 5))])]
    classes += [rng.normal(size=(size, 5)) * 20 for size in (2_500, 3, 2, 1)]
    labelled_points = [
        (point.tolist(), label)
        for label, members in enumerate(classes)
        for point in members
    ]
    rows = [(reading_id, *row) for reading_id, row in enumerate(labelled_points)]
    return BruteForceNeighbours(rows), materialize(
        create_small_df(
            spark, rows, "reading_id long, features array<double>, label int"
        )
    )


def test_nearest_neighbours_and_smote_on_sample_data(spark, data_dir):
    reference = BruteForceNeighbours(models.feature_matrix(spark, data_dir).collect())
    neighbours = defaultdict(list)
    for query_id, rank, neighbour_id, distance in sorted(
        models.approx_class_neighbours(spark, data_dir).collect()
    ):
        neighbours[query_id].append((distance, neighbour_id))
        assert rank == len(neighbours[query_id])
    assert_neighbours_accurate(reference, neighbours)
    balanced = models.smote_balance(spark, data_dir).collect()
    assert_classes_balanced(reference, balanced)
    complaint_types = dict(
        values(complete_readings(spark, data_dir), "reading_id", "complaint_type")
    )
    assert all(
        row.complaint_type == complaint_types[row.reading_id] for row in balanced
    )


def test_split_is_proportional_per_class_and_independent_of_partitioning(
    spark, data_dir
):
    split_df = models.train_test_split(spark, data_dir)
    for _, class_size, test_count in (
        split_df.groupBy("complaint_type")
        .agg(count("*"), count_if("is_test"))
        .collect()
    ):
        assert abs(test_count - 0.2 * class_size) <= 1 + 2 * math.sqrt(class_size)
    repartitioned_df = (
        complete_readings(spark, data_dir)
        .repartition(7)
        .withColumn("is_test", features.is_held_out())
    )
    assert values(split_df, "reading_id", "is_test") == values(
        repartitioned_df, "reading_id", "is_test"
    )


def test_sample_is_deterministic_and_keeps_all_rows_of_small_input(spark, data_dir):
    readings_df = complete_readings(spark, data_dir).select(
        "reading_id", "complaint_type"
    )
    sample = values(models.training_sample(spark, data_dir), "*")
    assert [row[0] for row in sample] == list(range(1, 501))
    assert len({row[1:] for row in sample} & set(values(readings_df, "*"))) == 500
    assert values(features.sample_rows(readings_df.repartition(7)), "*") == sample
    assert features.sample_rows(readings_df.limit(3)).count() == 3


def test_sample_is_uniform_across_input(spark):
    sample_df = features.sample_rows(spark.range(100_000).toDF("reading_id"))
    quartile_counts = Counter(row.reading_id // 25_000 for row in sample_df.collect())
    assert all(90 < quartile_counts[quartile] < 160 for quartile in range(4))
