"""Test stateful jobs across multiple micro-batches, replaying the last batch on every restart."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from mastwatch.functions.health import AnomalyLimits
from mastwatch.schemas import GEO_READING_SCHEMA
from mastwatch.sources.datasets import replay_by_arrival
from mastwatch.sources.tables import Table
from mastwatch.streaming import monitoring, tracking
from tests.builders import (
    LandingDirectory,
    timestamp_at,
    delete_last_commit,
    make_geo_reading,
    make_reading,
    silver,
    values,
    make_weak_signal_reading,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def arrive(spark, tmp_path, warehouse):
    """Return a helper that lands readings, then runs a job as if it had failed before committing its last batch."""
    inbox = LandingDirectory(spark, tmp_path / "bronze")

    def deliver_and_run(build_job, *rows):
        for name in warehouse.table_names():
            delete_last_commit(warehouse.table(name).progress)
        inbox.deliver(*rows)
        build_job(inbox.silver(), warehouse).drain()

    return deliver_and_run


def test_anomalies_are_flagged_once_using_custom_thresholds(arrive, warehouse):
    def build_job(stream_df, warehouse):
        return monitoring.anomaly_job(
            stream_df, warehouse, AnomalyLimits(weak_signal=-90, high_drop_rate=7)
        )

    arrive(
        build_job,
        make_reading(signal_strength=-90.0, call_drop_rate=7.0),
        make_reading(signal_strength=-91.0),
    )
    arrive(build_job, make_reading(call_drop_rate=7.5))
    flags = values(warehouse.read("anomalies"), "weak_signal", "high_drop_rate")
    assert flags == [(False, True), (True, False)]


def test_late_reading_updates_its_sliding_windows(arrive, warehouse):
    arrive(
        monitoring.region_health_job,
        make_reading(0),
        make_reading(30 * SECONDS_PER_DAY),
    )
    arrive(monitoring.region_health_job, make_weak_signal_reading(900))
    windows = values(
        warehouse.read("region_health"),
        "window_start",
        "reading_count",
        "anomaly_count",
    )
    assert windows[:5] == [
        (timestamp_at(-2700), 1, 0),
        (timestamp_at(-1800), 2, 1),
        (timestamp_at(-900), 2, 1),
        (timestamp_at(0), 2, 1),
        (timestamp_at(900), 1, 1),
    ]
    assert len(windows) == 9


def test_late_readings_extend_and_merge_incidents(arrive, warehouse):
    def read_incidents():
        return values(
            warehouse.read("incidents"),
            "device_id",
            "started_at",
            "ended_at",
            "reading_count",
        )

    other_incident = ("other", timestamp_at(0), timestamp_at(0), 1)
    arrive(
        monitoring.incident_job,
        make_weak_signal_reading(0),
        make_weak_signal_reading(3600),
        make_weak_signal_reading(5401),
        make_weak_signal_reading(0, device_id="other"),
    )
    assert read_incidents() == [
        *(
            ("Device_A", timestamp_at(start), timestamp_at(start), 1)
            for start in (0, 3600, 5401)
        ),
        other_incident,
    ]
    arrive(
        monitoring.incident_job,
        make_weak_signal_reading(1800),
        make_weak_signal_reading(-1800),
        make_reading(4500),
    )
    assert read_incidents() == [
        ("Device_A", timestamp_at(-1800), timestamp_at(3600), 4),
        ("Device_A", timestamp_at(5401), timestamp_at(5401), 1),
        other_incident,
    ]
    arrive(
        monitoring.incident_job,
        make_weak_signal_reading(-1700),
        make_weak_signal_reading(5400),
    )
    assert read_incidents() == [
        ("Device_A", timestamp_at(-1800), timestamp_at(5401), 7),
        other_incident,
    ]


def test_alert_cooldowns_and_suppressed_counts_survive_restarts(arrive, warehouse):
    arrive(
        monitoring.alert_job, make_weak_signal_reading(10), make_weak_signal_reading(0)
    )
    arrive(
        monitoring.alert_job,
        make_weak_signal_reading(3599),
        make_weak_signal_reading(3599, device_id="other"),
    )
    arrive(
        monitoring.alert_job,
        make_weak_signal_reading(3600),
        make_weak_signal_reading(3601),
    )
    alerts = values(
        warehouse.read("alerts"), "device_id", "alerted_at", "suppressed_before"
    )
    assert alerts == [
        ("Device_A", timestamp_at(60), 0),
        ("Device_A", timestamp_at(3660), 2),
        ("other", timestamp_at(3659), 0),
    ]


def test_failed_state_upsert_does_not_duplicate_alerts(arrive, warehouse, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(Table, "upsert", Mock(side_effect=OSError("disk full")))
        arrive(
            monitoring.alert_job,
            make_weak_signal_reading(0),
            make_weak_signal_reading(10),
        )
    arrive(
        monitoring.alert_job,
        make_weak_signal_reading(20),
        make_weak_signal_reading(3600),
    )
    assert values(warehouse.read("alerts"), "alerted_at", "suppressed_before") == [
        (timestamp_at(60), 0),
        (timestamp_at(3660), 2),
    ]


def test_unordered_readings_are_replayed_in_bounded_batches_by_arrival_time(
    spark, warehouse
):
    cumulative_alert_counts = []
    for stream_df in replay_by_arrival(
        silver(spark, [make_weak_signal_reading(i * 5 % 12 * 1800) for i in range(12)]),
        slices=3,
    ):
        monitoring.alert_job(stream_df, warehouse).drain()
        cumulative_alert_counts.append(warehouse.read("alerts").count())
    assert cumulative_alert_counts == [2, 4, 6]
    alerts = values(warehouse.read("alerts"), "alerted_at", "suppressed_before")
    assert alerts == [
        (timestamp_at(hour * 3600 + 60), min(hour, 1)) for hour in range(6)
    ]


def test_closed_daily_window_is_emitted_once_and_evicted_from_state(
    spark, arrive, warehouse
):
    close_offset = SECONDS_PER_DAY + tracking.MAX_DELAY_SECONDS
    future_reading = make_reading(30 * SECONDS_PER_DAY, delay=-30 * SECONDS_PER_DAY)
    arrive(
        tracking.closed_days_job,
        make_reading(0),
        future_reading,
        make_reading(close_offset - 1, delay=0),
    )
    assert warehouse.read("closed_daily_signal").collect() == []

    max_delay_reading = make_reading(
        SECONDS_PER_DAY - 1, delay=tracking.MAX_DELAY_SECONDS, signal_strength=-100.0
    )
    arrive(
        tracking.closed_days_job, max_delay_reading, make_reading(close_offset, delay=0)
    )
    late_reading = make_reading(5, delay=3 * SECONDS_PER_DAY)
    arrive(tracking.closed_days_job, late_reading)
    assert values(warehouse.read("closed_daily_signal"), "*") == [
        (timestamp_at(0), "Customer_A", 2, -90.0)
    ]
    excluded_ids = values(warehouse.read("off_time_readings"), "reading_id")
    assert excluded_ids == [
        (future_reading["reading_id"],),
        (late_reading["reading_id"],),
    ]
    state_df = spark.read.format("statestore").load(
        f"{warehouse.table('closed_daily_signal').progress}/stream"
    )
    assert values(state_df, "key.window.start") == [
        (timestamp_at(2 * SECONDS_PER_DAY),)
    ]


def test_crosscheck_waits_for_both_streams_and_deduplicates_geo_readings(
    spark, tmp_path, arrive, warehouse
):
    geo_inbox = LandingDirectory(spark, tmp_path / "geo", GEO_READING_SCHEMA)
    duplicate_reading = make_geo_reading(10, signal_strength=-70.0)

    def build_job(stream_df, warehouse):
        return monitoring.signal_crosscheck_job(
            stream_df, geo_inbox.stream(), warehouse
        )

    geo_inbox.deliver(duplicate_reading, duplicate_reading)
    arrive(build_job, make_reading(30 * SECONDS_PER_DAY))
    assert warehouse.read("signal_crosscheck").collect() == []
    geo_inbox.deliver(duplicate_reading, make_geo_reading(20, signal_strength=-90.0))
    arrive(build_job, make_reading(3599), make_weak_signal_reading(0))
    assert values(warehouse.read("signal_crosscheck"), "*") == [
        ("Device_A", timestamp_at(0), 2, -95.0, 2, -80.0)
    ]


def test_resent_readings_are_deduplicated_across_restarts(arrive, warehouse):
    arrive(
        tracking.resend_filter_job,
        make_reading(),
        make_reading(),
        make_reading(complaint_id=None),
    )
    arrive(
        tracking.resend_filter_job,
        make_reading(delay=90 * SECONDS_PER_DAY),
        make_reading(complaint_id=None),
        make_reading(1),
    )
    distinct_rows = values(
        warehouse.read("distinct_readings"), "event_time", "complaint_id"
    )
    assert distinct_rows == [
        (timestamp_at(0), None),
        (timestamp_at(0), 42.0),
        (timestamp_at(1), 42.0),
    ]


def test_older_reading_is_counted_but_does_not_overwrite_device_state(
    arrive, warehouse
):
    arrive(
        tracking.device_state_job,
        make_reading(100, region_name="North"),
        make_reading(100, region_name="West"),
    )
    arrive(
        tracking.device_state_job,
        make_reading(0, region_name="South"),
        make_reading(0, device_id="new"),
    )
    states = values(
        warehouse.read("device_state"),
        "device_id",
        "region_name",
        "first_seen",
        "reading_count",
    )
    assert states == [
        ("Device_A", "West", timestamp_at(0), 3),
        ("new", "East", timestamp_at(0), 1),
    ]


def test_frequent_customers_job_counts_each_reading_once(arrive, warehouse):
    arrive(tracking.frequent_customers_job, make_reading(), make_reading())
    arrive(
        tracking.frequent_customers_job, make_reading(), make_reading(customer_id="")
    )
    assert values(tracking.read_heavy_customers(warehouse), "*") == [
        ("", 1, 4),
        ("Customer_A", 3, 4),
    ]
