"""Streaming medallion jobs match the batch result across micro-batches, restarts, failures and refreshes."""

from __future__ import annotations

import os
import time
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mastwatch import catalog
from mastwatch.operators import kpis, star
from mastwatch.operators.codec import decode_messages
from mastwatch.operators.quality import to_silver
from mastwatch.schemas import LEGACY_TELEMETRY, MESSAGE_SCHEMA, TELEMETRY
from mastwatch.sources.topics import FolderTopic
from mastwatch.streaming import ingest, medallion
from mastwatch.streaming.runtime import StreamingJob
from tests.builders import (
    LandingDirectory,
    timestamp_at,
    delete_last_commit,
    message,
    make_payload,
    make_reading,
    collect_dicts,
    values,
)
from tests.compare import assert_same_rows


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingDirectory(spark, tmp_path / "topic", MESSAGE_SCHEMA)


@pytest.fixture
def topic(inbox):
    return FolderTopic(str(inbox.folder))


def test_all_tables_match_batch_build_after_failure_and_late_duplicates(
    inbox, topic, warehouse
):
    initial_payloads = [
        make_payload(),
        make_payload(ComplaintID=None),
        make_payload(Region=""),
        b"heartbeat",
    ]
    inbox.deliver(*map(message, initial_payloads))
    medallion.star_and_gold_job(topic, warehouse).drain()
    for name in warehouse.table_names():
        delete_last_commit(warehouse.table(name).progress)
    inbox.deliver(
        *map(
            message,
            [
                *initial_payloads,
                make_payload(-100_000, SignalStrength=-100),
                make_payload(86_400, Region="West"),
            ],
        )
    )
    medallion.star_and_gold_job(topic, warehouse).drain()

    bronze_df = decode_messages(inbox.read(), TELEMETRY)
    silver_df = to_silver(bronze_df)
    expected_tables = {
        "bronze": bronze_df,
        "silver": catalog.with_region_partition(silver_df),
        **star.build_star(silver_df),
        "dbm_signal_trend": kpis.signal_trend(silver_df),
        "dbm_call_drop": kpis.call_drop_rates(silver_df),
        "dbm_monthly_speed": kpis.monthly_speed(silver_df),
        "dbm_regional_signal": kpis.regional_signal(silver_df),
        "dbm_complaints": kpis.complaint_counts(silver_df),
    }
    assert warehouse.table_names() == sorted(expected_tables)
    for name, expected_df in expected_tables.items():
        assert_same_rows(warehouse.read(name), expected_df)
    days = [
        row["window_start"]
        for row in collect_dicts(
            medallion.read_signal_trend(warehouse, catalog.DBM_PREFIX)
        )
    ]
    assert days == [timestamp_at(-2 * 86_400), timestamp_at(0), timestamp_at(86_400)]
    tiers = dict(values(warehouse.describe(), "name", "tier"))
    assert [tiers[name] for name in ("bronze", "silver", "dbm_complaints")] == [
        "bronze",
        "silver",
        "gold",
    ]
    assert Path(warehouse.table("silver").path, "region=West").is_dir()


@pytest.mark.parametrize("order", [1, -1])
def test_dbm_and_percent_pipelines_are_isolated_in_shared_warehouse(
    spark, tmp_path, inbox, topic, warehouse, order
):
    legacy_inbox = LandingDirectory(spark, tmp_path / "legacy", MESSAGE_SCHEMA)
    inbox.deliver(message(make_payload(SignalStrength=-70)))
    legacy_inbox.deliver(
        message(make_payload(SignalStrength=40)),
        message(make_payload(SignalStrength=-90)),
    )
    runs = [
        (medallion.star_and_gold_job, topic),
        (medallion.gold_kpi_job, FolderTopic(str(legacy_inbox.folder))),
    ]
    for build_job, source in runs[::order]:
        build_job(source, warehouse).drain()
    avg_signal_by_table = {
        name: values(warehouse.read(name), "avg_signal_strength")
        for name in ("fact", "dbm_regional_signal")
    }
    assert avg_signal_by_table == {"fact": [(-70,)], "dbm_regional_signal": [(-70,)]}
    assert values(warehouse.read("regional_signal"), "*") == [("East", 1, 40)]


def test_catalog_tables_reflect_each_run_even_after_database_is_dropped(
    spark, inbox, topic, warehouse
):
    for count in (1, 2, 3):
        if count == 3:
            spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
        inbox.deliver(message(make_payload()))
        medallion.medallion_job(
            topic, replace(warehouse, table_format="orc"), ["fact", "dim_devices"]
        ).drain()
        assert spark.table(f"{warehouse.database}.silver").count() == count
        assert spark.table(f"{warehouse.database}.dim_devices").count() == 1
        assert values(
            spark.table(f"{warehouse.database}.fact"), "total_complaints"
        ) == [(count,)]


def test_file_with_old_modification_time_is_ingested(spark, tmp_path, warehouse):
    inbox = LandingDirectory(spark, tmp_path / "bronze")
    old_mtime = time.time() - 30 * 86_400
    inbox.deliver(make_reading(device_id="new"))
    medallion.refine_readings_job(inbox.stream(), warehouse).drain()
    os.utime(inbox.deliver(make_reading(device_id="restored")), (old_mtime, old_mtime))
    medallion.refine_readings_job(inbox.stream(), warehouse).drain()
    assert values(warehouse.read("silver"), "device_id") == [("new",), ("restored",)]


def test_stop_uses_two_minute_timeout(spark):
    job, timeouts = StreamingJob(spark), []
    job.queries = [
        Mock(
            stop=lambda: timeouts.append(
                spark.conf.get("spark.sql.streaming.stopTimeout")
            )
        )
    ]
    job.stop()
    assert timeouts == ["120s"]


def test_full_refresh_rebuilds_only_named_tables_and_incremental_runs_resume(
    spark, tmp_path, warehouse
):
    inbox = LandingDirectory(spark, tmp_path / "bronze")
    tables = ["fact", "dim_devices"]
    inbox.deliver(make_reading(), make_reading())
    medallion.refine_readings_job(inbox.stream(), warehouse, tables).drain()
    orphan_df = warehouse.read("fact").replace("Device_A", "stray")
    warehouse.table("fact").upsert(orphan_df)
    files_before = {
        name: sorted(warehouse.read(name).inputFiles())
        for name in ("silver", "dim_devices")
    }

    medallion.full_refresh(warehouse, ["fact"])
    assert values(warehouse.read("fact"), "device_id", "total_complaints") == [
        ("Device_A", 2)
    ]
    assert files_before == {
        name: sorted(warehouse.read(name).inputFiles()) for name in files_before
    }

    inbox.deliver(make_reading())
    medallion.refine_readings_job(inbox.stream(), warehouse, tables).drain()
    assert values(warehouse.read("fact"), "device_id", "total_complaints") == [
        ("Device_A", 3)
    ]
    with pytest.raises(ValueError, match="silver"):
        medallion.full_refresh(warehouse, ["silver"])


def test_running_job_processes_new_messages_and_stops_cleanly(
    spark, inbox, topic, warehouse
):
    conf_before = spark.conf.getAll
    job = medallion.medallion_job(topic, warehouse, ["dbm_regional_signal"]).start(
        "100 milliseconds"
    )
    try:
        for count in (1, 2):
            inbox.deliver(message(make_payload()))
            for query in job.queries:
                query.processAllAvailable()
            assert values(
                warehouse.read("dbm_regional_signal"), "region_name", "reading_count"
            ) == [("East", count)]
    finally:
        job.stop()
    assert spark.streams.active == [] and spark.conf.getAll == conf_before


def test_one_failing_query_stops_the_whole_job(spark, inbox, topic, warehouse):
    inbox.deliver(message(make_payload()))
    layers = medallion.MedallionLayers(rules={"fails": "int(region_name) > 0"})
    job = medallion.medallion_job(topic, warehouse, [], layers).start(
        "100 milliseconds"
    )
    with pytest.raises(StreamingQueryException, match="CAST_INVALID_INPUT"):
        job.wait()
    assert spark.streams.active == []


def test_restart_with_evolved_schema_adds_column_to_bronze_and_silver(
    inbox, topic, warehouse
):
    for payload_schema in (LEGACY_TELEMETRY, TELEMETRY):
        inbox.deliver(message(make_payload()))
        medallion.medallion_job(
            topic, warehouse, [], medallion.MedallionLayers(payload_schema)
        ).drain()
    for table in ("bronze", "silver"):
        assert values(warehouse.read(table), "complaint_id") == [(None,), (42.0,)]


def test_second_source_evolves_shared_table_schema_without_rewriting_files(
    inbox, topic, warehouse
):
    inbox.deliver(message(make_payload()))
    ingest.shared_ingest_job("old", topic, LEGACY_TELEMETRY, warehouse).drain()
    (old_file,) = warehouse.read("bronze").inputFiles()
    ingest.shared_ingest_job("new", topic, TELEMETRY, warehouse).drain()
    assert values(warehouse.read("bronze"), "source_name", "complaint_id") == [
        ("new", 42.0),
        ("old", None),
    ]
    assert old_file in warehouse.read("bronze").inputFiles()
    assert "complaint_id" not in pq.read_schema(old_file).names


def test_each_message_is_routed_to_bronze_or_dead_letter_table(inbox, topic, warehouse):
    valid_msg = message(make_payload())
    wrong_type_msg = message(make_payload(CallDropRate="high"))
    binary_msg = message(b"\xff")
    inbox.deliver(valid_msg, wrong_type_msg)
    ingest.strict_ingest_job(topic, warehouse).drain()
    delete_last_commit(warehouse.table("bronze").progress)
    inbox.deliver(binary_msg)
    ingest.strict_ingest_job(topic, warehouse).drain()
    assert values(warehouse.read("bronze"), "message_id") == [
        (valid_msg["message_id"],)
    ]
    dead_letters = values(warehouse.read("dead_letters"), "*")
    assert dead_letters == [
        (*wrong_type_msg.values(), "wrong_type"),
        (*binary_msg.values(), "not_object"),
    ]
