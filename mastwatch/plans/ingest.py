"""Plans for ingesting and publishing messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mastwatch import catalog
from mastwatch.functions.health import NETWORK_MEASURES
from mastwatch.operators import messages
from mastwatch.operators.codec import inspect_messages, payload_text
from mastwatch.plans.inputs import get_archived_topic, get_dataset_size_bytes
from mastwatch.plans.sql_parts import (
    RECEIVED_AT,
    build_decoded_sql,
    build_json_objects_sql,
)
from mastwatch.schemas import GEO, LEGACY_TELEMETRY, MESSAGE_SCHEMA, TELEMETRY
from mastwatch.session import new_scratch_dir
from mastwatch.sources.datasets import MAX_BATCH_BYTES, dataset_path, read_dataset
from mastwatch.sources.topics import FolderTopic, SessionReplayTopic
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming import ingest
from mastwatch.streaming.runtime import StreamingJob

_MESSAGE_LAYOUTS = {
    "telemetry_messages": TELEMETRY,
    "legacy_messages": LEGACY_TELEMETRY,
    "geo_messages": GEO,
}


def telemetry_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest telemetry messages into the bronze table, keeping undecodable ones as rows of nulls."""
    warehouse = Warehouse.scratch(spark)
    ingest.telemetry_ingest_job(
        get_archived_topic(data_dir, "telemetry_messages"), warehouse
    ).drain()
    return warehouse.read(catalog.BRONZE.name).select("message_id", *TELEMETRY.columns)


TELEMETRY_BRONZE_INGEST_SQL = (
    f"SELECT * FROM {build_decoded_sql('telemetry_messages', TELEMETRY)}"
)


def geo_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest geo messages, including redeliveries, into the heatmap's source table."""
    warehouse = Warehouse.scratch(spark)
    ingest.geo_ingest_job(
        get_archived_topic(data_dir, "geo_messages"), warehouse
    ).drain()
    return warehouse.read(catalog.GEO.name).select("message_id", *GEO.columns)


GEO_TABLE_INGEST_SQL = f"SELECT * FROM {build_decoded_sql('geo_messages', GEO)}"


def live_source_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded live ingest sessions, skipping the initial backlog and messages that expired unread."""
    warehouse = Warehouse.scratch(spark)
    sessions_df = read_dataset(spark, data_dir, "ingest_sessions")
    tables = {"telemetry_messages": catalog.BRONZE, "geo_messages": catalog.GEO}
    flows = []
    for name, table in tables.items():
        topic = SessionReplayTopic(
            get_archived_topic(data_dir, name),
            sessions_df.filter(col("source_name") == name),
        )
        flows.append(
            ingest.bronze_flow(topic, warehouse, _MESSAGE_LAYOUTS[name], table)
        )
    StreamingJob(spark, flows).drain()
    ingested_df = messages.union_with_source_label(
        {name: warehouse.read(table.name) for name, table in tables.items()}
    )
    return ingested_df.select(
        "source_name", "message_id", "device_id", "region_name", "signal_strength"
    )


LIVE_SOURCE_TAIL_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS source_name, message_id, device_id, region_name, signal_strength FROM "
    + build_decoded_sql(
        f"""(SELECT * FROM {name}
        WHERE received_at >= (SELECT min(connected_at) FROM ingest_sessions WHERE source_name = '{name}')
          AND EXISTS (FROM ingest_sessions WHERE source_name = '{name}'
            AND (epoch_us(connected_at) - epoch_us(received_at) > retention_seconds * 1e6) IS NOT TRUE
            AND (received_at >= disconnected_at) IS NOT TRUE))""",
        _MESSAGE_LAYOUTS[name],
    )
    for name in ("telemetry_messages", "geo_messages")
)


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest nine-field then ten-field messages into one table, evolving its schema to add the complaint ID."""
    warehouse = Warehouse.scratch(spark)
    for name in ("legacy_messages", "telemetry_messages"):
        ingest.shared_ingest_job(
            name, get_archived_topic(data_dir, name), _MESSAGE_LAYOUTS[name], warehouse
        ).drain()
    return warehouse.read(catalog.BRONZE.name).select(
        "source_name", "message_id", *TELEMETRY.columns
    )


BRONZE_SCHEMA_EVOLUTION_SQL = f"""
SELECT 'legacy_messages' AS source_name, * FROM {build_decoded_sql("legacy_messages", LEGACY_TELEMETRY)}
UNION ALL BY NAME
SELECT 'telemetry_messages' AS source_name, * FROM {build_decoded_sql("telemetry_messages", TELEMETRY)}"""


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route malformed telemetry messages to the dead-letter table with a failure reason."""
    warehouse = Warehouse.scratch(spark)
    ingest.strict_ingest_job(
        get_archived_topic(data_dir, "telemetry_messages"), warehouse
    ).drain()
    payload_size = messages.payload_bytes().alias("payload_bytes")
    return warehouse.read(ingest.DEAD_LETTERS.name).select(
        "message_id", "reason", payload_size
    )


MESSAGE_DEAD_LETTERS_SQL = f"""
SELECT message_id,
    CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
         WHEN object IS NULL THEN 'not_object'
         WHEN list_has_any(
             json_type(object, ['SignalStrength', 'CallDropRate', 'DataTransferSpeed',
                                'CustomerSatisfaction', 'ComplaintID']),
             ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT']) THEN 'wrong_type' END AS reason,
    coalesce(octet_length(payload), 0) AS payload_bytes
FROM {build_json_objects_sql("telemetry_messages")} WHERE reason IS NOT NULL"""


def topic_replay_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume a topic from the beginning, stop after a micro-batch of at most half of its files, and resume."""
    batch_bytes = min(
        get_dataset_size_bytes(spark, data_dir, "telemetry_messages") // 2 + 1,
        MAX_BATCH_BYTES,
    )
    topic = FolderTopic(
        dataset_path(data_dir, "telemetry_messages"), max_batch_bytes=batch_bytes
    )
    warehouse = Warehouse.scratch(spark)
    ingest.consumer_job(topic, warehouse, consumer="replay").step()
    ingest.consumer_job(topic, warehouse, consumer="replay").drain()
    return messages.partition_positions(warehouse.read("replay"))


TOPIC_REPLAY_RESUME_SQL = """
SELECT partition_no, min(offset_no) AS first_offset, max(offset_no) + 1 AS next_offset,
    count(*) AS message_count, CAST(sum(coalesce(octet_length(payload), 0)) AS BIGINT) AS payload_bytes
FROM telemetry_messages GROUP BY ALL"""


def telemetry_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stored reading as JSON and return each message with its decoded measures."""
    topic = FolderTopic(new_scratch_dir(spark, "topic"))
    ingest.publish_readings(read_dataset(spark, data_dir, "telemetry_readings"), topic)
    return inspect_messages(
        spark.read.schema(MESSAGE_SCHEMA).parquet(topic.path), TELEMETRY
    ).select(
        col("message_id").alias("reading_id"),
        payload_text().alias("message"),
        *NETWORK_MEASURES,
        "customer_satisfaction",
    )


def message_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift by listing each topic's observed JSON keys and whether the schema declares them."""
    key_usage_by_topic = {
        name: messages.key_usage(
            read_dataset(spark, data_dir, name), layout, redelivers=layout is GEO
        )
        for name, layout in _MESSAGE_LAYOUTS.items()
    }
    return messages.union_with_source_label(key_usage_by_topic)


MESSAGE_KEY_DRIFT_SQL = "\nUNION ALL".join(f"""
SELECT '{name}' AS source_name, json_key, count(DISTINCT message_id) AS message_count,
    min({RECEIVED_AT}) AS first_seen, max({RECEIVED_AT}) AS last_seen,
    list_contains({layout.json_keys}, json_key) AS is_declared
FROM (SELECT message_id, received_at, unnest(json_keys(object)) AS json_key FROM {build_json_objects_sql(name)})
GROUP BY json_key""" for name, layout in _MESSAGE_LAYOUTS.items())


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges per topic and partition."""
    messages_by_topic = {
        name: read_dataset(spark, data_dir, name) for name in _MESSAGE_LAYOUTS
    }
    return messages.lost_offset_ranges(
        messages.union_with_source_label(messages_by_topic)
    )


LOST_OFFSET_RANGES_SQL = "\nUNION ALL".join(f"""
SELECT '{name}' AS source_name, partition_no,
    lag(offset_no) OVER (PARTITION BY partition_no ORDER BY offset_no) + 1 AS first_lost,
    offset_no - 1 AS last_lost, last_lost - first_lost + 1 AS lost_count
FROM {name} QUALIFY lost_count > 0""" for name in _MESSAGE_LAYOUTS)
