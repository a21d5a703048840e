"""Dashboard push plans, run against a stub endpoint. Results are read back from the delivery receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch import catalog, loads
from mastwatch.plans.inputs import read_valid_readings, stream_valid_readings
from mastwatch.plans.sql_parts import (
    COMPLAINT_ID_TEXT,
    RECEIVED_AT,
    STAR_CTES,
    VALID_CTE,
)
from mastwatch.plans.star import COMPOSITE_STAR_JOIN_SQL
from mastwatch.serving import feeds, payloads, pushes
from mastwatch.serving.delivery import RetryPolicy
from mastwatch.serving.endpoints import FakeEndpoint
from mastwatch.sources.datasets import read_dataset
from mastwatch.sources.warehouse import Warehouse


def _build_stub_endpoint(spark: SparkSession, data_dir: str) -> FakeEndpoint:
    return FakeEndpoint.from_schedule(read_dataset(spark, data_dir, "endpoint_replies"))


def _push_star_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    loads.create_star(read_valid_readings(spark, data_dir), warehouse, (table,))
    receipts = pushes.push_table(warehouse, table, FakeEndpoint())
    return feeds.unpack_requests(receipts.filter("delivered"), feeds.TABLE_FEEDS[table])


def _finite_or_null_sql(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END AS {column}"


def heatmap_dashboard_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push every geo reading to the heatmap, one per request, and return each with its delivery status."""
    warehouse = Warehouse.scratch(spark)
    loads.overwrite_table(
        read_dataset(spark, data_dir, "geo_readings"), warehouse, catalog.GEO
    )
    receipts = pushes.push_table(
        warehouse, catalog.GEO.name, _build_stub_endpoint(spark, data_dir)
    )
    sent_df = feeds.unpack_requests(
        receipts, feeds.HEATMAP_FEED, ["reading_id", "http_status", "delivered"]
    )
    return sent_df.select(
        "reading_id", *feeds.HEATMAP_FEED.columns, "http_status", "delivered"
    )


HEATMAP_DASHBOARD_PUSH_SQL = f"""
SELECT reading_id, device_id, {_finite_or_null_sql("latitude")}, {_finite_or_null_sql("longitude")}, {_finite_or_null_sql("signal_strength")},
    region_name, city, if(minute_of_day IS NULL, 200, first_status) AS http_status,
    http_status IS NOT DISTINCT FROM 200 AS delivered
FROM geo_readings
    LEFT JOIN endpoint_replies ON minute_of_day = hour({RECEIVED_AT}) * 60 + minute({RECEIVED_AT})"""


def complaint_dashboard_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push the complaint dimension, with the complaint id and event time as strings."""
    return _push_star_table(spark, data_dir, "dim_complaints")


COMPLAINT_DASHBOARD_PUSH_SQL = f"""
WITH {VALID_CTE}, {STAR_CTES}
SELECT {COMPLAINT_ID_TEXT} AS complaint_id, complaint_type, CAST(event_time AS VARCHAR) AS event_time
FROM dim_complaints"""


def customer_dashboard_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push the customer dimension, with one row per customer and satisfaction score."""
    return _push_star_table(spark, data_dir, "dim_customers")


CUSTOMER_DASHBOARD_PUSH_SQL = f"""
WITH {VALID_CTE}, {STAR_CTES} SELECT customer_id, {_finite_or_null_sql("customer_satisfaction")} FROM dim_customers"""


def device_dashboard_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push the device dimension, with one row per device and region."""
    return _push_star_table(spark, data_dir, "dim_devices")


DEVICE_DASHBOARD_PUSH_SQL = f"WITH {VALID_CTE}, {STAR_CTES} SELECT * FROM dim_devices"


def fact_dashboard_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push the fact table without its complaint id. The resulting rows are not deduplicated."""
    return _push_star_table(spark, data_dir, "fact")


FACT_DASHBOARD_PUSH_SQL = (
    f"WITH {VALID_CTE}, {STAR_CTES} SELECT * EXCLUDE (complaint_id) FROM fact"
)


def composite_dashboard_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored star tables and push the result in batches of ten."""
    warehouse = Warehouse.scratch(spark)
    loads.create_star(read_valid_readings(spark, data_dir), warehouse)
    receipts = pushes.push_composite(warehouse, FakeEndpoint())
    return feeds.unpack_requests(
        receipts.filter("delivered"), feeds.COMPOSITE_FEED, ["sender_no", "payload_no"]
    )


# Expected rows of the composite push. The assignment of rows to requests is nondeterministic.
COMPOSITE_FEED_ROWS_SQL = f"""
SELECT * REPLACE ({_finite_or_null_sql("customer_satisfaction")}, CAST(event_time AS VARCHAR) AS event_time)
FROM ({COMPOSITE_STAR_JOIN_SQL})"""


def payload_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the heatmap feed into JSON payloads of ten rows, in arrival order."""
    geo = read_dataset(spark, data_dir, "geo_readings")
    return payloads.build_ordered_requests(geo, feeds.HEATMAP_FEED).drop("received_at")


def push_retry_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push heatmap batches with retries to a rate-limited, flaky endpoint, and return one receipt per batch."""
    geo = read_dataset(spark, data_dir, "geo_readings")
    endpoint = _build_stub_endpoint(spark, data_dir)
    receipts = pushes.push_heatmap_batches(
        geo, Warehouse.scratch(spark), endpoint, RetryPolicy(wait_seconds=0)
    )
    return receipts.select(
        "batch_no", "row_count", "attempts", "http_status", "delivered"
    )


PUSH_RETRY_RECEIPTS_SQL = f"""
WITH numbered AS (
    SELECT (row_number() OVER (ORDER BY arrival, reading_id) + 9) // 10 AS batch_no, arrival
    FROM (SELECT DISTINCT reading_id, {RECEIVED_AT} AS arrival FROM geo_readings)),
batches AS (SELECT batch_no, CAST(count(*) AS INT) AS row_count, max(arrival) AS sent FROM numbered GROUP BY ALL)
SELECT batch_no, row_count,
    CASE WHEN first_status = 429 AND second_status = 429 THEN 3 WHEN first_status = 429 THEN 2 ELSE 1 END
        AS attempts,
    if(minute_of_day IS NULL, 200, [first_status, second_status, third_status][attempts]) AS http_status,
    http_status IS NOT DISTINCT FROM 200 AS delivered
FROM batches LEFT JOIN endpoint_replies ON minute_of_day = hour(sent) * 60 + minute(sent)"""


def stream_dashboard_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push customer metrics as readings arrive, and return the latest row sent for each customer."""
    warehouse = Warehouse.scratch(spark)
    pushes.live_customer_job(
        stream_valid_readings(spark, data_dir), warehouse, FakeEndpoint()
    ).drain()
    return pushes.read_live_customers(warehouse)


STREAM_DASHBOARD_PUSH_SQL = f"""
WITH {VALID_CTE}
SELECT customer_id, count(*) AS reading_count, avg(signal_strength) AS avg_signal_strength,
    avg(call_drop_rate) AS avg_call_drop_rate
FROM valid GROUP BY ALL"""
