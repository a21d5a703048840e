"""Tests for the CLI, from ingesting a directory of messages to a dry-run push."""

from __future__ import annotations

import json

import pytest

from mastwatch.cli import main
from mastwatch.plans.registry import PLANS
from mastwatch.schemas import MESSAGE_SCHEMA
from tests.builders import LandingDirectory, message, make_payload, values


def test_plans_command_lists_all_plans(capsys):
    main(["plans"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(PLANS)


def test_plan_command_writes_to_output_directory(spark, sample_dir, tmp_path):
    main(
        [
            "plan",
            "regional_signal",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert ("East",) in values(
        spark.read.parquet(str(tmp_path / "result")), "region_name"
    )


def test_ingest_watch_refresh_and_push(spark, tmp_path, warehouse, capsys):
    landing_dir = LandingDirectory(spark, tmp_path / "topic", MESSAGE_SCHEMA)
    topic_config_path = tmp_path / "topic.json"
    landing_dir.deliver(
        message(make_payload()),
        message(make_payload(Region="West", SignalStrength=-110)),
    )
    topic_config_path.write_text(
        json.dumps(
            {"kind": "folder", "path": str(landing_dir.folder), "start": "earliest"}
        )
    )
    storage_args = [
        "--tables",
        warehouse.tables_root,
        "--progress",
        warehouse.progress_root,
    ]
    main(["ingest", "star", "--topic", str(topic_config_path), *storage_args])
    main(["watch", "alerts", *storage_args])
    main(["refresh", "dim_devices", *storage_args])
    main(["push", "dim_devices", "--rehearse", *storage_args])
    main(["tables", *storage_args])
    stdout = capsys.readouterr().out
    assert "2 of 2 requests delivered" in stdout and "silver [silver]" in stdout
    assert warehouse.read("alerts").count() == 1


def test_push_command_requires_destination():
    with pytest.raises(SystemExit):
        main(["push", "fact", "--tables", "tables", "--progress", "progress"])
