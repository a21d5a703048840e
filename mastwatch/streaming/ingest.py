"""Jobs that ingest topic messages into tables and publish readings back to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from mastwatch import catalog
from mastwatch.operators.codec import decode_messages, encode_readings, inspect_messages
from mastwatch.schemas import GEO, TELEMETRY, RecordSchema
from mastwatch.session import cached
from mastwatch.sources.tables import TableSpec
from mastwatch.sources.topics import FolderTopic, KafkaTopic, Topic
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming.runtime import Flow, StreamingJob
from mastwatch.streaming.sinks import (
    DEFAULT_WRITER,
    MicroBatch,
    append_rows,
    foreach_batch,
)

DEAD_LETTERS = TableSpec(
    "dead_letters",
    "bronze",
    "Messages that did not decode cleanly, as they came.",
    upstream=("bronze",),
)


def _subscribe(
    topic: Topic, warehouse: Warehouse, spec: TableSpec, writer: str = DEFAULT_WRITER
) -> DataFrame:
    """Read the topic as a stream, saving any starting position alongside the target table's checkpoints."""
    return topic.stream(
        warehouse.spark, f"{warehouse.progress(spec.name)}/{writer}-source"
    )


def bronze_flow(
    topic: Topic,
    warehouse: Warehouse,
    layout: RecordSchema = TELEMETRY,
    spec: TableSpec = catalog.BRONZE,
) -> Flow:
    """Append one row per message. A message that cannot be decoded becomes a row of nulls."""
    return append_rows(
        decode_messages(_subscribe(topic, warehouse, spec), layout), warehouse, spec
    )


def telemetry_ingest_job(
    topic: Topic, warehouse: Warehouse, layout: RecordSchema = TELEMETRY
) -> StreamingJob:
    """Ingest telemetry into ``bronze``. New columns in ``layout`` are added to the table on restart."""
    return StreamingJob(warehouse.spark, [bronze_flow(topic, warehouse, layout)])


def geo_ingest_job(
    topic: Topic, warehouse: Warehouse, layout: RecordSchema = GEO
) -> StreamingJob:
    """Ingest geo messages into ``geo``. New columns in ``layout`` are added to the table on restart."""
    return StreamingJob(
        warehouse.spark, [bronze_flow(topic, warehouse, layout, catalog.GEO)]
    )


def shared_ingest_job(
    source_name: str, topic: Topic, layout: RecordSchema, warehouse: Warehouse
) -> StreamingJob:
    """Ingest one of several sources into a shared ``bronze`` table, tagging rows with ``source_name``.

    The table schema evolves to include each source's columns. Run only one source's job at a time.
    """
    messages_df = _subscribe(topic, warehouse, catalog.BRONZE, source_name)
    decoded_df = decode_messages(messages_df, layout).select(
        lit(source_name).alias("source_name"), "*"
    )
    bronze_table = warehouse.define(catalog.BRONZE, decoded_df.schema)
    flow = foreach_batch(
        decoded_df,
        bronze_table,
        lambda df, batch: batch.append(df, bronze_table),
        writer=source_name,
    )
    return StreamingJob(warehouse.spark, [flow])


def strict_ingest_job(
    topic: Topic, warehouse: Warehouse, layout: RecordSchema = TELEMETRY
) -> StreamingJob:
    """Ingest valid messages into ``bronze`` and route the rest to ``dead_letters`` with the failure reason."""
    messages_df = _subscribe(topic, warehouse, catalog.BRONZE)
    # Retain the payload only for malformed messages to keep the cached batch small.
    inspected_df = inspect_messages(messages_df, layout).withColumn(
        "payload", when(col("fault").isNotNull(), col("payload"))
    )

    def select_malformed(df: DataFrame) -> DataFrame:
        return df.filter("fault IS NOT NULL").select(
            *messages_df.columns, col("fault").alias("reason")
        )

    def select_valid(df: DataFrame) -> DataFrame:
        return df.filter("fault IS NULL").select(
            "message_id", "received_at", *layout.columns
        )

    dead_letter_table = warehouse.define(
        DEAD_LETTERS, select_malformed(inspected_df).schema
    )
    bronze_table = warehouse.define(catalog.BRONZE, select_valid(inspected_df).schema)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            batch.append(select_malformed(batch_df), dead_letter_table)
            batch.append(select_valid(batch_df), bronze_table)

    return StreamingJob(
        warehouse.spark, [foreach_batch(inspected_df, bronze_table, write_batch)]
    )


def consumer_job(topic: Topic, warehouse: Warehouse, consumer: str) -> StreamingJob:
    """Copy a topic's raw messages to the table named by ``consumer``. Each consumer has its own checkpoint."""
    spec = TableSpec(
        consumer, None, "The messages that this consumer has received, unchanged."
    )
    return StreamingJob(
        warehouse.spark,
        [append_rows(_subscribe(topic, warehouse, spec), warehouse, spec)],
    )


def publish_readings(readings_df: DataFrame, topic: KafkaTopic | FolderTopic) -> None:
    """Publish every stored reading, valid or not, as one JSON message with its measures rounded."""
    messages_df = encode_readings(readings_df)
    topic.publish(
        messages_df.select(
            col("reading_id").alias("message_id"), "received_at", "payload"
        )
    )
