"""Builders for small test inputs. Each record builder starts from a valid record and accepts field overrides."""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mastwatch.operators.quality import to_silver
from mastwatch.schemas import TELEMETRY, TELEMETRY_READING_SCHEMA
from mastwatch.sources.datasets import stream_parquet

START_TIME = datetime(2024, 1, 31, tzinfo=UTC)

_id_counter = itertools.count(1)


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_reading(seconds: int = 0, delay: float = 60, **fields) -> dict:
    """Build a valid bronze reading taken ``seconds`` after ``START_TIME`` and received ``delay`` seconds later."""
    return {
        "reading_id": next(_id_counter),
        "received_at": timestamp_at(seconds + delay),
        "device_id": "Device_A",
        "customer_id": "Customer_A",
        "event_time": f"{timestamp_at(seconds):%Y-%m-%d %H:%M:%S}",
        "region_name": "East",
        "signal_strength": -80.0,
        "call_drop_rate": 0.25,
        "data_transfer_speed": 50.0,
        "complaint_type": "Other",
        "customer_satisfaction": 8.0,
        "complaint_id": 42.0,
        **fields,
    }


def make_weak_signal_reading(seconds: int = 0, **fields) -> dict:
    return make_reading(seconds, **{"signal_strength": -110.0, **fields})


def make_geo_reading(seconds: float = 0, **fields) -> dict:
    return {
        "reading_id": next(_id_counter),
        "received_at": timestamp_at(seconds),
        "device_id": "Device_A",
        "latitude": 40.005,
        "longitude": 50.005,
        "signal_strength": -80.0,
        "region_name": "East",
        "city": "Northport",
        **fields,
    }


def make_payload(seconds: int = 0, **overrides) -> bytes:
    """Serialize a valid reading as JSON, applying ``overrides`` keyed by JSON field name."""
    fields = make_reading(seconds)
    record = {
        key: fields[column]
        for column, key in zip(TELEMETRY.columns, TELEMETRY.json_keys)
    }
    return json.dumps({**record, **overrides}).encode()


def message(body: bytes | None, **fields) -> dict:
    message_id = next(_id_counter)
    metadata = {"message_id": message_id, "partition_no": 9, "offset_no": message_id}
    return {**metadata, "received_at": timestamp_at(60), "payload": body, **fields}


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(
    spark: SparkSession, rows: list[dict], schema: str = TELEMETRY_READING_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def silver(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return to_silver(make_df(spark, rows))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class LandingDirectory:
    """A source directory that receives test rows one Parquet file at a time."""

    def __init__(
        self, spark: SparkSession, folder: Path, schema: str = TELEMETRY_READING_SCHEMA
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        folder.mkdir()

    def deliver(self, *rows: dict) -> Path:
        path = self.folder / f"{next(_id_counter):09d}.parquet"
        temp_path = path.with_name(f"_{path.name}")
        pq.write_table(make_arrow_table(list(rows), self.schema), temp_path)
        return temp_path.rename(path)

    def stream(self) -> DataFrame:
        return stream_parquet(self.spark, str(self.folder), self.schema)

    def silver(self) -> DataFrame:
        return to_silver(self.stream())

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(str(self.folder))


def delete_last_commit(checkpoint_root: str) -> None:
    """Delete each stream's latest commit to simulate a failure between writing a micro-batch and committing it."""
    for commits_dir in Path(checkpoint_root).glob("*/commits"):
        batch_ids = sorted(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for batch_id in batch_ids[-1:]:
            for file in [
                commits_dir / str(batch_id),
                *commits_dir.glob(f"{batch_id}.*"),
                *commits_dir.glob(f".{batch_id}.*"),
            ]:
                file.unlink()
