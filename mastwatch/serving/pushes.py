"""Dashboard push jobs. Each reads catalog tables by name, or a stream, and sends any undelivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by
from pyspark.sql.types import StructType

from mastwatch.catalog import SILVER_UPSTREAM
from mastwatch.functions.health import means, reading_count
from mastwatch.operators import star
from mastwatch.schemas import RecordSchema
from mastwatch.serving import feeds, payloads
from mastwatch.serving.delivery import (
    NO_RETRY,
    RETRY_ON_RATE_LIMIT,
    DEFAULT_SENDERS,
    DashboardSink,
    RetryPolicy,
    get_receipts_table_name,
)
from mastwatch.serving.endpoints import Endpoint
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming.runtime import StreamingJob
from mastwatch.streaming.sinks import MicroBatch, foreach_batch

_LIVE_CUSTOMERS = "live_customer"
# When present in a table, these columns link each receipt to its source row.
_ROW_ID_COLUMNS = ("reading_id", "message_id", "received_at")


def push_table(
    warehouse: Warehouse,
    table_name: str,
    endpoint: Endpoint,
    retry: RetryPolicy = NO_RETRY,
    senders: int = DEFAULT_SENDERS,
    feed: RecordSchema | None = None,
) -> DataFrame:
    """Send one request per table row and return the delivery receipts.

    The geo, dimension and fact tables have default feeds. Any other catalog table, such as
    ``sales.devices``, requires a ``feed`` that specifies which columns to send.
    """
    df = warehouse.read(table_name)
    id_cols = [column for column in _ROW_ID_COLUMNS if column in df.columns]
    requests_df = payloads.build_single_row_requests(
        df, feed or feeds.TABLE_FEEDS[table_name], id_cols
    )
    return DashboardSink(table_name, endpoint, warehouse, retry, senders).send(
        requests_df
    )


def push_composite(
    warehouse: Warehouse,
    endpoint: Endpoint,
    batch_size: int = payloads.BATCH_ROWS,
    retry: RetryPolicy = RETRY_ON_RATE_LIMIT,
    senders: int = DEFAULT_SENDERS,
) -> DataFrame:
    """Join the four star schema tables and send the result in batches."""
    tables = {name: warehouse.read(name) for name in star.STAR_TABLES}
    # Serialize to JSON before the join, which fans out each row many times.
    serialized_tables = {
        name: tables[name].withColumn(
            f"{name}_json", feeds.to_json_fragment(tables[name], part)
        )
        for name, part in feeds.COMPOSITE_PARTS.items()
    }
    json_cols = [f"{name}_json" for name in serialized_tables]
    records_df = star.composite(serialized_tables, json_cols).select(
        feeds.concat_json_fragments(json_cols).alias("record")
    )
    return DashboardSink("composite", endpoint, warehouse, retry, senders).send_records(
        records_df, batch_size
    )


def push_heatmap_batches(
    geo_df: DataFrame,
    warehouse: Warehouse,
    endpoint: Endpoint,
    retry: RetryPolicy = RETRY_ON_RATE_LIMIT,
    senders: int = DEFAULT_SENDERS,
) -> DataFrame:
    """Send the geo readings in numbered batches. A batch whose rows have changed is treated as new."""
    sink = DashboardSink("heatmap_batch", endpoint, warehouse, retry, senders)
    return sink.send(payloads.build_ordered_requests(geo_df, feeds.HEATMAP_FEED))


def live_customer_job(
    silver_df: DataFrame,
    warehouse: Warehouse,
    endpoint: Endpoint,
    retry: RetryPolicy = RETRY_ON_RATE_LIMIT,
    senders: int = DEFAULT_SENDERS,
) -> StreamingJob:
    """Build a streaming job that sends all-time metrics for the customers with readings in each micro-batch."""
    sink = DashboardSink(
        _LIVE_CUSTOMERS, endpoint, warehouse, retry, senders, upstream=SILVER_UPSTREAM
    )
    metrics_df = silver_df.groupBy("customer_id").agg(
        reading_count(), *means("signal_strength", "call_drop_rate")
    )

    def send_batch(updates_df: DataFrame, batch: MicroBatch) -> None:
        sink.send_rows(
            updates_df,
            feeds.LIVE_CUSTOMER_FEED,
            payloads.BATCH_ROWS,
            all_new=not batch.is_replay,
        )

    receipts_table = sink.receipt_table(StructType.fromDDL(payloads.PACKED_SCHEMA))
    return StreamingJob(
        warehouse.spark,
        [foreach_batch(metrics_df, receipts_table, send_batch, "update")],
    )


def read_live_customers(warehouse: Warehouse) -> DataFrame:
    """Return the latest delivered metrics for each customer, as currently shown on the live dashboard."""
    delivered_df = warehouse.read(get_receipts_table_name(_LIVE_CUSTOMERS)).filter(
        "delivered"
    )
    customer_col, *metric_cols = feeds.LIVE_CUSTOMER_FEED.columns
    return (
        feeds.unpack_requests(delivered_df, feeds.LIVE_CUSTOMER_FEED, keep=["sent_at"])
        .groupBy(customer_col)
        .agg(*(max_by(metric, "sent_at").alias(metric) for metric in metric_cols))
    )
