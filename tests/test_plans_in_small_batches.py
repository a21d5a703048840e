"""Streaming plans match their reference SQL when the input is split across multiple micro-batches."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamReader

from mastwatch.plans.registry import get_reference_sql
from mastwatch.sources.datasets import DATASET_SCHEMAS
from tests.compare import assert_same_rows, run_selected_plans, run_sql

NUM_FILES = 3
STATEFUL_PLANS = [
    "gold_kpi_job",
    "star_schema_job",
    "stream_signal_crosscheck",
    "stream_alert_cooldown",
    "stream_anomaly_sessions",
    "stream_closed_daily_signal",
    "stream_dashboard_push",
    "stream_resend_dedup",
    "stream_sliding_region_health",
    "device_state_upsert",
]


@pytest.fixture(scope="module")
def sliced_dir(data_dir, tmp_path_factory) -> str:
    """Split each dataset into Parquet files in arrival order and return the root directory."""
    root_dir = tmp_path_factory.mktemp("sliced")
    now = time.time()
    for name in DATASET_SCHEMAS:
        table = pq.read_table(Path(data_dir, f"{name}.parquet"))
        table = (
            table.sort_by("received_at")
            if "received_at" in table.column_names
            else table
        )
        rows_per_file = table.num_rows // NUM_FILES + 1
        (dataset_dir := root_dir / f"{name}.parquet").mkdir()
        for file_index in range(NUM_FILES):
            pq.write_table(
                table.slice(file_index * rows_per_file, rows_per_file),
                file_path := dataset_dir / f"{file_index}.parquet",
            )
            os.utime(file_path, (now, now - NUM_FILES + file_index))
    return str(root_dir)


@pytest.fixture(scope="module")
def outcomes(request, spark, sliced_dir):
    original_parquet = DataStreamReader.parquet

    def read_one_file_per_trigger(reader, path):
        return original_parquet(
            (
                reader.option("maxBytesPerTrigger", 1)
                if path.startswith(sliced_dir)
                else reader
            ),
            path,
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamReader, "parquet", read_one_file_per_trigger)
        yield from run_selected_plans(request, spark, sliced_dir)


@pytest.mark.parametrize("name", STATEFUL_PLANS)
def test_plan_matches_reference_sql_across_micro_batches(outcomes, sliced_dir, name):
    _, actual = outcomes[name].result()
    assert_same_rows(actual, run_sql(get_reference_sql(name), sliced_dir))


@pytest.mark.parametrize("name", ["stream_dashboard_push"])
def test_each_file_is_processed_in_its_own_micro_batch(outcomes, name):
    result_df, _ = outcomes[name].result()
    receipts_df = result_df.sparkSession.read.parquet(*result_df.inputFiles())
    assert receipts_df.select("push_id").distinct().count() == NUM_FILES
