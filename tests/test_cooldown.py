"""Tests for alert cooldowns against a sequential reference implementation."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import timestamp_micros

from mastwatch.operators.cooldown import raise_alerts
from mastwatch.operators.skew import find_hot_keys
from mastwatch.session import materialize, create_small_df
from tests.builders import settings, values

COOLDOWN_SECONDS = 60
MICROS_PER_SECOND = 1_000_000


def reference_alerts(readings) -> list[tuple]:
    alerts = []
    cooldown_until = {}
    suppressed_counts = {}
    for micros, reading_id, device_id in sorted(readings):
        if micros >= cooldown_until.get(device_id, micros):
            alerts.append((reading_id, suppressed_counts.get(device_id, 0)))
            cooldown_until[device_id], suppressed_counts[device_id] = (
                micros + COOLDOWN_SECONDS * MICROS_PER_SECOND,
                0,
            )
        else:
            suppressed_counts[device_id] += 1
    return sorted(alerts)


def make_anomalies_df(spark, readings):
    df = create_small_df(
        spark, readings, "micros bigint, reading_id bigint, device_id string"
    )
    return df.withColumn("received_at", timestamp_micros("micros"))


def collect_alerts(spark, *batches) -> list[tuple]:
    schema = "device_id string, reading_id bigint, alerted_at timestamp, suppressed_since bigint"
    alerts = []
    latest_alerts_df = create_small_df(spark, [], schema)
    for batch in batches:
        alerts_df = materialize(
            raise_alerts(
                make_anomalies_df(spark, batch), latest_alerts_df, COOLDOWN_SECONDS
            )
        )
        alerts += values(alerts_df.filter("is_new"), "reading_id", "suppressed_before")
        latest_alerts_df = alerts_df.filter("is_latest")
    return sorted(alerts)


@pytest.mark.parametrize(
    "moment",
    [
        pytest.param(
            lambda rng: rng.randrange(
                -3_000 * MICROS_PER_SECOND, 3_000 * MICROS_PER_SECOND
            ),
            id="dense",
        ),
        pytest.param(lambda rng: rng.randrange(900) * 7 * MICROS_PER_SECOND, id="tied"),
        pytest.param(
            lambda rng: rng.randrange(80) * 61 * MICROS_PER_SECOND
            + rng.randrange(9 * MICROS_PER_SECOND),
            id="bursts",
        ),
    ],
)
def test_alerts_with_hot_key_match_reference(spark, moment):
    rng = random.Random(11)
    readings = sorted(
        (
            moment(rng),
            reading_id,
            "busy" if reading_id % 4 else f"calm-{rng.randrange(50)}",
        )
        for reading_id in range(30_000)
    )
    assert (
        find_hot_keys(make_anomalies_df(spark, readings[:9_000]), ["device_id"])
        is not None
    )
    # Use small Arrow batches so that many cooldown periods span batch boundaries.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        assert collect_alerts(
            spark, readings[:9_000], readings[9_000:]
        ) == reference_alerts(readings)


def test_cooldown_expires_at_boundary_and_is_not_extended(spark):
    cooldown_micros = COOLDOWN_SECONDS * MICROS_PER_SECOND
    readings = [
        (0, 2, "d"),
        (0, 1, "d"),
        (cooldown_micros - 1, 3, "d"),
        (cooldown_micros, 4, "d"),
    ]
    assert collect_alerts(spark, readings) == [(1, 0), (4, 2)]


def test_suppresses_late_reading_older_than_latest_alert(spark):
    late_batch = [(0, 2, "d"), (1_000 * MICROS_PER_SECOND, 3, "d")]
    assert collect_alerts(
        spark, [(500 * MICROS_PER_SECOND, 1, "d")], [], late_batch
    ) == [(1, 0), (3, 1)]
