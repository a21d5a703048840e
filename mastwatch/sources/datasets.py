"""Readers for landed Parquet datasets. Each ``<data_dir>/<name>.parquet`` is a single file or a directory."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    lit,
    percentile_approx,
    size,
    unix_micros,
)
from pyspark.sql.types import StructType

from mastwatch import schemas
from mastwatch.session import new_scratch_dir
from mastwatch.sources.filesystem import FileSystem

# Cap the micro-batch size so that progress is checkpointed while reading a large backlog.
MAX_BATCH_BYTES = 2**40
# By default Spark ignores files over a week older than the newest it has seen, such as those in a restored archive.
_UNLIMITED_FILE_AGE = "365000d"

DATASET_SCHEMAS = {
    "telemetry_readings": schemas.TELEMETRY_READING_SCHEMA,
    "geo_readings": schemas.GEO_READING_SCHEMA,
    "telemetry_messages": schemas.MESSAGE_SCHEMA,
    "legacy_messages": schemas.MESSAGE_SCHEMA,
    "geo_messages": schemas.MESSAGE_SCHEMA,
    "endpoint_replies": schemas.ENDPOINT_REPLY_SCHEMA,
    "ingest_sessions": schemas.INGEST_SESSION_SCHEMA,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the dataset ``name``."""
    return posixpath.join(str(data_dir), f"{name}.parquet")


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a batch DataFrame. The explicit schema avoids opening files for schema inference."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        dataset_path(data_dir, name)
    )


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a stream: existing files first, then new files as they arrive."""
    return stream_parquet(spark, dataset_path(data_dir, name), DATASET_SCHEMAS[name])


def file_stream_options(max_batch_bytes: int | None) -> dict[str, str | int]:
    """Return options to stream files of any age. Without a size limit, all pending files form one micro-batch."""
    return {"maxFileAge": _UNLIMITED_FILE_AGE} | (
        {} if max_batch_bytes is None else {"maxBytesPerTrigger": max_batch_bytes}
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
    **options,
) -> DataFrame:
    """Read a Parquet file or directory as a stream. ``options`` are passed to Spark's file source."""
    if FileSystem(spark, path).is_file(path):
        # The file source only accepts directories and globs, so use a glob that matches the single file.
        parent_dir, filename = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{filename}}}")
    return (
        spark.readStream.schema(schema)
        .options(**file_stream_options(max_batch_bytes), **options)
        .parquet(path)
    )


def replay_by_arrival(df: DataFrame, slices: int) -> Iterator[DataFrame]:
    """Replay unordered rows as a stream, in roughly equal-sized slices ordered by ``received_at``.

    Each iteration publishes the next slice and yields the stream, so a job that processes all available data on
    every iteration gets bounded micro-batches in arrival order. The rows are copied once.
    """
    spark = df.sparkSession
    arrival_micros = unix_micros("received_at")
    slice_no = lit(0)
    if slices > 1:
        boundaries = df.agg(
            percentile_approx(arrival_micros, [i / slices for i in range(1, slices)])
        ).first()[0]
        slice_no = size(
            F.filter(lit(boundaries or [0]), lambda boundary: boundary < arrival_micros)
        )
    replay_dir = new_scratch_dir(spark, "replay")
    df.withColumn("slice", format_string("%09d", slice_no)).write.partitionBy(
        "slice"
    ).parquet(f"{replay_dir}/waiting")

    fs = FileSystem(spark, replay_dir)
    fs.make_folder(f"{replay_dir}/arrived")
    stream_df = stream_parquet(
        spark, f"{replay_dir}/arrived", df.schema, None, recursiveFileLookup=True
    )
    pending_slices = fs.names(f"{replay_dir}/waiting")
    for name in pending_slices:
        fs.publish(f"{replay_dir}/waiting/{name}", f"{replay_dir}/arrived/{name}")
        yield stream_df
    if not pending_slices:
        yield stream_df
