"""Message topic sources. All produce the same envelope, ``schemas.MESSAGE_SCHEMA``, so they are interchangeable.

The starting position only applies to a job's first run; later runs resume from the checkpoint.
Addresses and credentials are always supplied by the caller.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    lit,
    shiftleft,
    timestamp_micros,
    unix_micros,
)

from mastwatch.schemas import MESSAGE_SCHEMA
from mastwatch.sources.datasets import MAX_BATCH_BYTES, stream_parquet
from mastwatch.sources.filesystem import FileSystem

# A message ID stores the offset in this many low bits, below the partition number.
_OFFSET_BITS = 48
MAX_SESSIONS = 10_000


class StartingPosition(StrEnum):
    """The position from which a job starts reading when it has no checkpoint."""

    EARLIEST = "earliest"
    LATEST = "latest"


class Topic(Protocol):
    """Interface for streaming message sources."""

    def stream(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        """Read the topic's messages as a stream. ``checkpoint_dir`` is the consuming job's checkpoint location."""


def _to_message_envelope(
    df: DataFrame,
    partition_col: str,
    offset_col: str,
    arrival_col: str,
    payload_col: str,
) -> DataFrame:
    partition_no = col(partition_col).cast("int")
    offset_no = col(offset_col).cast("bigint")
    return df.select(
        (shiftleft(partition_no.cast("bigint"), _OFFSET_BITS) + offset_no).alias(
            "message_id"
        ),
        partition_no.alias("partition_no"),
        offset_no.alias("offset_no"),
        col(arrival_col).alias("received_at"),
        col(payload_col).alias("payload"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    By default, records that expire before being read are skipped; ``operators.messages.lost_offset_ranges`` reports
    them. ``options`` are passed through to the connector, e.g. credentials, ``maxOffsetsPerTrigger``, or
    ``minPartitions`` to split a hot partition across multiple tasks.
    """

    servers: str
    name: str
    start: StartingPosition = StartingPosition.LATEST
    fail_on_data_loss: bool = False
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": StartingPosition(self.start).value,
            "failOnDataLoss": self.fail_on_data_loss,
            **self.options,
        }
        raw_df = spark.readStream.format("kafka").options(**options).load()
        return _to_message_envelope(raw_df, "partition", "offset", "timestamp", "value")

    def publish(self, messages_df: DataFrame) -> None:
        """Publish each row's ``payload`` as a message without a key."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        values_df = messages_df.select(col("payload").alias("value"))
        values_df.write.format("kafka").options(**options).mode("append").save()


@dataclass(frozen=True)
class EventHub:
    """An Azure Event Hubs source. Requires the ``eventhubs`` connector and a connection string in ``options``."""

    options: Mapping[str, str] = field(repr=False)
    start: StartingPosition = StartingPosition.LATEST

    def stream(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        offset = {StartingPosition.EARLIEST: "-1", StartingPosition.LATEST: "@latest"}[
            StartingPosition(self.start)
        ]
        position = {
            "offset": offset,
            "seqNo": -1,
            "enqueuedTime": None,
            "isInclusive": True,
        }
        options = {"eventhubs.startingPosition": json.dumps(position), **self.options}
        raw_df = spark.readStream.format("eventhubs").options(**options).load()
        return _to_message_envelope(
            raw_df, "partition", "sequenceNumber", "enqueuedTime", "body"
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet message files, to which new files can be added.

    Starting at the latest position skips the files present on the first run, and any older ones. A file deleted
    before its micro-batch starts is skipped; one that expires during the batch fails the batch unless
    ``skip_expiring`` is set.
    """

    path: str
    start: StartingPosition = StartingPosition.EARLIEST
    skip_expiring: bool = False
    max_batch_bytes: int | None = MAX_BATCH_BYTES

    def stream(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        messages_df = stream_parquet(
            spark,
            self.path,
            MESSAGE_SCHEMA,
            self.max_batch_bytes,
            ignoreMissingFiles=self.skip_expiring,
        )
        if StartingPosition(self.start) is StartingPosition.EARLIEST:
            return messages_df
        # Spark pushes file metadata filters down to the file listing, so backlog files are never opened.
        backlog_cutoff = timestamp_micros(lit(self._attach(spark, checkpoint_dir)))
        return messages_df.filter(
            col("_metadata.file_modification_time") > backlog_cutoff
        )

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages to the directory. Missing envelope columns are read back as null."""
        messages_df.write.mode("append").parquet(self.path)

    def _attach(self, spark: SparkSession, checkpoint_dir: str) -> int:
        """Return the latest file modification time (epoch microseconds), as bookmarked on the job's first run."""
        fs = FileSystem(spark, checkpoint_dir)
        bookmark_path = f"{checkpoint_dir}/attached-at.json"
        if not fs.exists(bookmark_path):
            files_df = spark.read.format("binaryFile").load(self.path)
            fs.write_json(
                bookmark_path,
                files_df.agg(unix_micros(F.max("modificationTime"))).first()[0] or 0,
            )
        return fs.read_json(bookmark_path)


@dataclass(frozen=True)
class SessionReplayTopic:
    """A topic that replays the messages a live consumer received, given an ``archive`` and its connection log.

    The consumer's first session started at the latest position. Each later session caught up on the messages the
    broker still retained, i.e. those no older than its ``retention_seconds``. Ingesting this topic therefore
    rebuilds the live table, excluding the initial backlog and any messages that expired before being read.
    """

    archive: Topic
    sessions: DataFrame

    def stream(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        return self.archive.stream(spark, checkpoint_dir).filter(self._was_received())

    def _was_received(self) -> Column:
        session_cols = (
            unix_micros("connected_at"),
            unix_micros("disconnected_at"),
            "retention_seconds",
        )
        sessions = self.sessions.select(*session_cols).take(MAX_SESSIONS + 1)
        if len(sessions) > MAX_SESSIONS:
            raise ValueError(
                f"a topic may have at most {MAX_SESSIONS} recorded sessions"
            )
        if not sessions:
            return lit(False)
        first_start = min(start for start, _, _ in sessions)
        arrival = unix_micros("received_at")
        intervals = [
            [
                first_start if retention is None else start - retention * 1_000_000,
                2**63 - 1 if end is None else end,
            ]
            for start, end, retention in sessions
        ]
        # This predicate is pushed down to the scan, which then skips the backlog's row groups.
        is_live = col("received_at") >= timestamp_micros(lit(first_start))
        return is_live & exists(
            lit(intervals),
            lambda interval: (interval[0] <= arrival) & (arrival < interval[1]),
        )
