"""Batch loads are incremental and idempotent."""

from __future__ import annotations

import pytest

from mastwatch import loads
from mastwatch.sources.tables import Table
from mastwatch.streaming.medallion import refine_readings_job
from tests.builders import (
    LandingDirectory,
    make_df,
    make_reading,
    collect_dicts,
    silver,
    values,
)

SECONDS_PER_DAY = 86_400


def test_each_reading_is_either_accepted_or_quarantined_unchanged(spark, warehouse):
    valid_reading = make_reading()
    invalid_reading = make_reading(
        device_id=None, event_time="soon", signal_strength=0.0
    )
    for _ in range(2):
        loads.validate_load(
            make_df(spark, [valid_reading, invalid_reading]), warehouse, "monday"
        )
    assert values(warehouse.read("silver"), "reading_id", "region") == [
        (valid_reading["reading_id"], "East")
    ]
    failed_rules = "has_keys,valid_event_time,valid_signal_strength"
    assert collect_dicts(warehouse.read("quarantine")) == [
        {**invalid_reading, "failed_rules": failed_rules, "load": "monday"}
    ]


def test_fact_merge_weights_readings_equally_across_loads(spark, warehouse):
    january = [make_reading(complaint_id=None, signal_strength=-60.0)] * 3 + [
        make_reading(complaint_id=1.0)
    ]
    february = [
        make_reading(complaint_id=None, signal_strength=-100.0),
        make_reading(complaint_id=2.0),
    ]
    for load_name, rows in [
        ("january", january),
        ("february", february),
        ("january", january),
    ]:
        loads.merge_fact_load(silver(spark, rows), warehouse, load_name)
    facts = values(
        warehouse.read("fact"),
        "complaint_id",
        "avg_signal_strength",
        "total_complaints",
    )
    assert facts == [(None, -70.0, 4), (1.0, -80.0, 1), (2.0, -80.0, 1)]


def test_rerun_completes_partially_written_merge(spark, warehouse, monkeypatch):
    load_df = silver(spark, [make_reading(complaint_id=float(i)) for i in range(8)])
    original_upsert = Table.upsert
    loads.merge_fact_load(load_df, warehouse, "january")
    with monkeypatch.context() as patch:
        patch.setattr(
            Table,
            "upsert",
            lambda table, df: original_upsert(table, df.filter("complaint_id < 3")),
        )
        loads.merge_fact_load(load_df, warehouse, "february")
    for load_name in ("march", "february"):
        loads.merge_fact_load(load_df, warehouse, load_name)
    assert values(warehouse.read("fact"), "total_complaints") == [(3,)] * 8


def test_backfill_overwrites_only_affected_date_partitions(spark, warehouse):
    initial_rows = [
        make_reading(0),
        make_reading(SECONDS_PER_DAY),
        make_reading(SECONDS_PER_DAY, region_name=""),
    ]
    backfill_rows = [
        make_reading(
            SECONDS_PER_DAY, delay=4 * SECONDS_PER_DAY, signal_strength=-100.0
        ),
        make_reading(6 * SECONDS_PER_DAY),
    ]
    loads.merge_daily_load(
        silver(spark, initial_rows), warehouse, "initial", is_backfill=False
    )
    files_before = set(warehouse.read("daily_summary").inputFiles())
    for _ in range(2):
        loads.merge_daily_load(silver(spark, backfill_rows), warehouse, "backfill")
        on_disk_df = spark.read.parquet(warehouse.table("daily_summary").path)
        assert [
            row[1:5]
            for row in values(on_disk_df, "event_date", *on_disk_df.columns[:4])
        ] == [
            ("East", 1, 0, -80.0),
            ("", 1, 0, -80.0),
            ("East", 2, 1, -90.0),
            ("East", 1, 1, -80.0),
        ]
    new_files = set(warehouse.read("daily_summary").inputFiles()) - files_before
    assert sorted(file.split("/")[-2] for file in new_files) == [
        "event_date=2024-02-01",
        "event_date=2024-02-06",
    ]


def test_mixing_batch_and_file_sink_writes_is_rejected(spark, tmp_path, warehouse):
    inbox = LandingDirectory(spark, tmp_path / "bronze")
    inbox.deliver(make_reading())
    loads.validate_load(inbox.read(), warehouse, "monday")
    with pytest.raises(ValueError, match="other partitions"):
        refine_readings_job(inbox.stream(), warehouse)
    warehouse.reset("silver")
    refine_readings_job(inbox.stream(), warehouse).drain()
    with pytest.raises(ValueError, match="other partitions"):
        loads.validate_load(inbox.read(), warehouse, "tuesday")
    with pytest.raises(ValueError, match="file sink"):
        warehouse.table("silver").append(warehouse.read("silver"))
    loads.overwrite_table(
        warehouse.read("silver"), warehouse, warehouse.table("silver").spec
    )
    with pytest.raises(ValueError, match="file sink"):
        refine_readings_job(inbox.stream(), warehouse)
