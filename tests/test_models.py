"""Test the random forest on holdout accuracy and the simpler models against NumPy."""

from __future__ import annotations

import math
import threading
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import col, lit, spark_partition_id, udf

from mastwatch.functions.health import NETWORK_MEASURES, has_scored_satisfaction
from mastwatch.ml.drift import weekly_drift
from mastwatch.ml.features import PREDICTORS, is_held_out, training_rows
from mastwatch.ml.satisfaction import satisfaction_regression
from mastwatch.ml.segments import device_segments
from mastwatch.plans import kpis, models
from mastwatch.plans.inputs import complete_readings, read_valid_readings
from mastwatch.schemas import MESSAGE_SCHEMA
from mastwatch.sources.datasets import read_dataset
from tests.builders import timestamp_at, make_reading, silver, values


@pytest.fixture(scope="module")
def complete(spark, sample_dir) -> dict:
    return {
        row.reading_id: row for row in complete_readings(spark, sample_dir).collect()
    }


@pytest.fixture(scope="module")
def least_accuracy(complete) -> float:
    """Return an accuracy threshold just below a baseline that predicts the majority class per satisfaction score."""
    type_counts_by_score = defaultdict(Counter)
    for row in complete.values():
        type_counts_by_score[math.floor(row.customer_satisfaction)][
            row.complaint_type
        ] += 1
    return (
        sum(max(counts.values()) for counts in type_counts_by_score.values())
        / len(complete)
        - 0.08
    )


def accuracy(predictions) -> float:
    return np.mean([row.predicted_type == row.complaint_type for row in predictions])


def test_random_forest_predicts_holdout_and_unlabeled_readings(
    spark, sample_dir, complete, least_accuracy
):
    rows_by_role = defaultdict(list)
    for row in models.forest_predictions(spark, sample_dir).collect():
        rows_by_role[row.row_role].append(row)
        assert 0 < row.confidence <= 1 and row.predicted_type is not None
    assert sorted(
        row.reading_id for row in rows_by_role["train"] + rows_by_role["test"]
    ) == sorted(complete)
    assert rows_by_role["untyped"] and {
        row.complaint_type for row in rows_by_role["untyped"]
    } == {None}
    assert accuracy(rows_by_role["test"]) >= least_accuracy


def test_confusion_matrix_covers_all_label_pairs(spark, data_dir, least_accuracy):
    readings_df = complete_readings(spark, data_dir)
    labels = {row.complaint_type for row in readings_df.collect()}
    cells = models.forest_confusion_matrix(spark, data_dir).collect()
    assert sorted(cell[:2] for cell in cells) == sorted(
        (actual, predicted) for actual in labels for predicted in labels
    )
    label_counts = Counter(
        cell.true_type for cell in cells for _ in range(cell.reading_count)
    )
    assert label_counts == Counter(
        row.complaint_type for row in readings_df.filter(is_held_out()).collect()
    )
    num_correct = sum(
        cell.reading_count for cell in cells if cell.true_type == cell.predicted_type
    )
    assert {cell.accuracy for cell in cells} == {num_correct / label_counts.total()}
    assert cells[0].accuracy >= least_accuracy


def test_satisfaction_is_the_most_important_feature(spark, sample_dir):
    names, importances, ranks = zip(
        *models.forest_feature_importances(spark, sample_dir).collect()
    )
    assert names[0] == "customer_satisfaction" and sorted(names) == sorted(PREDICTORS)
    assert ranks == (1, 2, 3, 4, 5) and list(importances) == sorted(
        importances, reverse=True
    )
    assert sum(importances) == pytest.approx(1)


def test_complaint_model_job_predicts_every_complete_reading(
    spark, sample_dir, complete, least_accuracy
):
    predictions = models.complaint_model_job(spark, sample_dir).collect()
    assert sorted(row.reading_id for row in predictions) == sorted(complete)
    assert accuracy([row for row in predictions if row.is_test]) >= least_accuracy


def make_training_df(spark, num_rows: int, **column_exprs: str):
    """Build synthetic training data, adding or overriding columns with SQL expressions over ``id``."""
    default_exprs = {
        "reading_id": "id",
        "signal_strength": "-60D - id % 53",
        "call_drop_rate": "id % 7 / 7",
        "data_transfer_speed": "50D",
        "region_name": "'East'",
        "customer_satisfaction": "1 + id % 40 / 5",
    }
    return spark.range(num_rows).selectExpr(
        *(f"{sql} AS {name}" for name, sql in (default_exprs | column_exprs).items())
    )


@pytest.fixture
def fit_inputs(monkeypatch) -> list:
    """Record the DataFrame passed to each ``fit`` call and whether it was cached at the time."""
    calls = []
    original_fit = RandomForestClassifier.fit

    def record_fit(classifier, df):
        calls.append((df, df.storageLevel.useDisk))
        return original_fit(classifier, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", record_fit)
    return calls


def assert_scored_in_order(spark, data_dir: str, scored_df) -> None:
    satisfaction_by_id = dict(
        read_dataset(spark, data_dir, "telemetry_readings")[
            "reading_id", "customer_satisfaction"
        ].collect()
    )
    sort_keys = [
        (partition_id, satisfaction_by_id[reading_id])
        for partition_id, reading_id in scored_df.select(
            spark_partition_id(), "reading_id"
        ).collect()
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_exported_model_predictions_are_sorted_by_satisfaction_within_partitions(
    spark, sample_dir
):
    assert_scored_in_order(
        spark, sample_dir, models.complaint_model_export(spark, sample_dir)
    )


def test_random_forest_predictions_are_sorted_by_satisfaction_within_partitions(
    spark, sample_dir
):
    assert_scored_in_order(
        spark, sample_dir, models.forest_predictions(spark, sample_dir)
    )


def test_confusion_matrix_validates_each_reading_once(spark, monkeypatch):
    validation_count = spark.sparkContext.accumulator(0)
    is_valid = udf(
        lambda reading_id: validation_count.add(1) or True, "boolean"
    ).asNondeterministic()
    training_df = make_training_df(
        spark, 300, complaint_type="string(id % 40 < 20)"
    ).filter(is_valid("reading_id"))
    monkeypatch.setattr(
        models, "complete_readings", lambda spark, data_dir: training_df
    )
    assert models.forest_confusion_matrix(spark, "unused").count() == 4
    assert validation_count.value == 300


def test_exported_model_scores_raw_readings_with_builtin_mllib_stages(
    spark, sample_dir, tmp_path, complete, least_accuracy
):
    model_path = str(tmp_path / "model")
    predictions_by_id = {
        row.reading_id: row
        for row in models.complaint_model_export(
            spark, sample_dir, model_path
        ).collect()
    }
    assert predictions_by_id.keys() > complete.keys()
    is_correct = [
        predictions_by_id[reading_id].predicted_type == row.complaint_type
        for reading_id, row in complete.items()
    ]
    assert np.mean(is_correct) >= least_accuracy
    region_counts = Counter(row.region_name for row in complete.values())
    regions = sorted(region_counts, key=lambda name: (-region_counts[name], name))
    assert all(
        predictions_by_id[reading_id].region_index == regions.index(row.region_name)
        for reading_id, row in complete.items()
    )

    pipeline = PipelineModel.load(model_path)
    assert all(
        type(stage).__module__.startswith("pyspark.ml.") for stage in pipeline.stages
    )
    unseen_region_row = pipeline.transform(
        silver(spark, [make_reading(region_name="unseen")]).select(*PREDICTORS)
    ).first()
    assert unseen_region_row.region_index == len(regions) and isinstance(
        unseen_region_row.predicted_type, str
    )


def test_drift_is_zero_for_unchanged_week_and_includes_bins_from_both_periods(spark):
    seconds_per_week = 7 * 86_400
    periods = [(0, "East"), (seconds_per_week, "East"), (2 * seconds_per_week, "West")]
    readings_df = silver(
        spark,
        [
            make_reading(start, region_name=name)
            for start, region in periods
            for name in (region, "North")
        ],
    )
    drift = values(
        weekly_drift(readings_df, timestamp_at(seconds_per_week)).filter(
            "column_name = 'region_name'"
        ),
        "week_start",
        "stability_index",
    )
    assert [week_start.isoformat() for week_start, _ in drift] == [
        "2024-02-05",
        "2024-02-12",
    ]
    assert [psi for _, psi in drift] == pytest.approx([0, 2 * 0.4999 * math.log(5000)])
    assert weekly_drift(readings_df, timestamp_at(0)).count() == 0


@pytest.fixture
def two_types(spark):
    low_satisfaction_rows = [
        make_reading(customer_satisfaction=1.0, complaint_type="Network Issue")
        for _ in range(20)
    ]
    return training_rows(
        silver(spark, low_satisfaction_rows + [make_reading() for _ in range(30)])
    )


def test_stream_scoring_covers_every_valid_message_and_meets_accuracy_threshold(
    spark, sample_dir, least_accuracy
):
    predictions = models.stream_complaint_scoring(spark, sample_dir).collect()
    valid_count = sum(
        region.reading_count
        for region in kpis.regional_signal(spark, sample_dir).collect()
    )
    assert (
        len({row.message_id for row in predictions}) == len(predictions) == valid_count
    )
    assert accuracy(predictions) >= least_accuracy


def test_regression_matches_numpy_least_squares(spark, data_dir):
    rated_df = read_valid_readings(spark, data_dir).filter(has_scored_satisfaction())
    samples = np.array(
        rated_df.select(lit(1.0), *NETWORK_MEASURES, "customer_satisfaction").collect()
    )
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        samples[:, :-1], samples[:, -1]
    )
    expected = (
        len(samples),
        *coefficients,
        1 - residual_sum_squares / (samples[:, -1].var() * len(samples)),
    )
    assert tuple(
        models.satisfaction_regression(spark, data_dir).first()
    ) == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize(
    "change",
    [
        pytest.param(lambda df: df.limit(0), id="no rows"),
        pytest.param(lambda df: df.limit(3), id="fewer rows than weights"),
        pytest.param(
            lambda df: df.withColumn("call_drop_rate", lit(0.1)), id="constant measure"
        ),
        pytest.param(
            lambda df: df.withColumn("customer_satisfaction", lit(7.1)),
            id="constant target",
        ),
        pytest.param(
            lambda df: df.withColumn("call_drop_rate", col("signal_strength") / -70),
            id="dependent",
        ),
    ],
)
def test_regression_returns_nulls_for_degenerate_input(spark, sample_dir, change):
    assert set(
        satisfaction_regression(change(read_valid_readings(spark, sample_dir))).first()[
            1:
        ]
    ) == {None}


def test_devices_are_assigned_to_nearest_segment_centroid(spark, data_dir):
    devices = models.device_health_segments(spark, data_dir).collect()
    assert (
        len(devices)
        == read_valid_readings(spark, data_dir).select("device_id").distinct().count()
    )
    points, segments = np.array([row[1:4] for row in devices]), np.array(
        [row.segment_no for row in devices]
    )
    assert set(segments) == {0, 1, 2, 3}
    points /= points.std(axis=0)
    centroids = np.array(
        [points[segments == segment_no].mean(axis=0) for segment_no in range(4)]
    )
    assert (
        np.mean(
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            == segments
        )
        >= 0.98
    )


@pytest.mark.parametrize(
    "speeds", [[], [50], [50, 50, 60], [20] * 30 + [20.001, 20.1, 100]]
)
def test_segment_count_matches_distinct_feature_vectors_up_to_k(spark, speeds):
    rows = [
        make_reading(device_id=str(i), data_transfer_speed=speed)
        for i, speed in enumerate(speeds)
    ]
    segments = {
        row.segment_no for row in device_segments(silver(spark, rows)).collect()
    }
    assert len(segments) == len(set(speeds))
