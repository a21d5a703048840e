"""Input helpers shared across plans."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from mastwatch.ml.features import training_rows
from mastwatch.operators.quality import to_silver, clean_geo_readings
from mastwatch.sources.datasets import (
    MAX_BATCH_BYTES,
    dataset_path,
    read_dataset,
    replay_by_arrival,
    stream_dataset,
)
from mastwatch.sources.filesystem import FileSystem
from mastwatch.sources.topics import FolderTopic


def read_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the telemetry readings that pass the standard validation rules."""
    return to_silver(read_dataset(spark, data_dir, "telemetry_readings"))


def stream_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the telemetry readings that pass the standard validation rules."""
    return to_silver(stream_dataset(spark, data_dir, "telemetry_readings"))


def get_dataset_size_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of a dataset's files in bytes."""
    return FileSystem(spark, str(data_dir)).size(dataset_path(data_dir, name))


def replay_valid_readings(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Replay valid readings in bounded batches, for jobs whose micro-batches must follow arrival order.

    Dataset files are not ordered by arrival time. Drain the job on every iteration.
    """
    num_batches = math.ceil(
        get_dataset_size_bytes(spark, data_dir, "telemetry_readings") / MAX_BATCH_BYTES
    )
    return replay_by_arrival(read_valid_readings(spark, data_dir), num_batches)


def complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's columns for valid readings with no missing values."""
    return training_rows(read_valid_readings(spark, data_dir))


def read_valid_geo_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated geo readings that are valid for mapping."""
    return clean_geo_readings(read_dataset(spark, data_dir, "geo_readings"))


def get_archived_topic(data_dir: str, name: str) -> FolderTopic:
    """Return a message dataset as a topic that is consumed from the beginning."""
    return FolderTopic(dataset_path(data_dir, name))
