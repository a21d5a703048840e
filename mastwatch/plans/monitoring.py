"""Plans for monitoring the readings stream for anomalies, incidents and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch.operators.anomalies import triage_complaints
from mastwatch.plans.inputs import (
    replay_valid_readings,
    read_valid_readings,
    stream_valid_readings,
)
from mastwatch.plans.sql_parts import (
    IS_ANOMALOUS,
    LIKELY_COMPLAINT,
    VALID_GEO_CTE,
    VALID_CTE,
)
from mastwatch.sources.datasets import stream_dataset
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming import monitoring, tracking


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the readings with weak signal or a high call drop rate as they arrive."""
    warehouse = Warehouse.scratch(spark)
    monitoring.anomaly_job(stream_valid_readings(spark, data_dir), warehouse).drain()
    return warehouse.read(monitoring.ANOMALIES.name)


ANOMALY_FLAGS_SQL = f"""
WITH {VALID_CTE}
SELECT reading_id, device_id, region_name, event_time, signal_strength < -100 AS weak_signal,
    call_drop_rate > 0.7 AS high_drop_rate
FROM valid WHERE weak_signal OR high_drop_rate"""


def complaint_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each reading's likely complaint type from its measures and compare it with the reported type."""
    triaged_df = triage_complaints(read_valid_readings(spark, data_dir))
    return triaged_df.select(
        "reading_id", "complaint_type", "likely_complaint", "agrees"
    )


COMPLAINT_TRIAGE_SQL = f"""
WITH {VALID_CTE}
SELECT reading_id, complaint_type, {LIKELY_COMPLAINT} AS likely_complaint,
    likely_complaint = complaint_type AS agrees
FROM valid"""


def stream_sliding_region_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate signal, call drops and anomalies per region over one-hour windows sliding every 15 minutes."""
    warehouse = Warehouse.scratch(spark)
    monitoring.region_health_job(
        stream_valid_readings(spark, data_dir), warehouse
    ).drain()
    return warehouse.read(monitoring.REGION_HEALTH.name)


STREAM_SLIDING_REGION_HEALTH_SQL = f"""
WITH {VALID_CTE},
windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM valid)
SELECT window_start, region_name, count(*) AS reading_count, avg(signal_strength) AS avg_signal_strength,
    avg(call_drop_rate) AS avg_call_drop_rate, count(*) FILTER {IS_ANOMALOUS} AS anomaly_count
FROM windowed GROUP BY ALL"""


def stream_anomaly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's anomalous readings into incidents as they arrive."""
    warehouse = Warehouse.scratch(spark)
    monitoring.incident_job(stream_valid_readings(spark, data_dir), warehouse).drain()
    return warehouse.read(monitoring.INCIDENTS.name)


STREAM_ANOMALY_SESSIONS_SQL = f"""
WITH {VALID_CTE},
gaps AS (
    SELECT *, date_diff('second', lag(event_time) OVER timeline, event_time) > 1800 AS after_gap
    FROM valid WHERE {IS_ANOMALOUS} WINDOW timeline AS (PARTITION BY device_id ORDER BY event_time)),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY device_id ORDER BY event_time) AS incident
    FROM gaps)
SELECT device_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS reading_count,
    min(signal_strength) AS min_signal_strength, max(call_drop_rate) AS max_call_drop_rate
FROM numbered GROUP BY device_id, incident"""


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit anomaly alerts, throttled to at most one per device per hour."""
    warehouse = Warehouse.scratch(spark)
    for silver_df in replay_valid_readings(spark, data_dir):
        monitoring.alert_job(silver_df, warehouse).drain()
    return warehouse.read(monitoring.ALERTS.name)


STREAM_ALERT_COOLDOWN_SQL = f"""
WITH RECURSIVE {VALID_CTE},
anomalous AS (
    SELECT reading_id, device_id, received_at,
        row_number() OVER (PARTITION BY device_id ORDER BY received_at, reading_id) AS place,
        1 + count(*) OVER (PARTITION BY device_id ORDER BY epoch_us(received_at)
                           RANGE BETWEEN UNBOUNDED PRECEDING AND 3599999999 FOLLOWING) AS after_quiet
    FROM valid WHERE {IS_ANOMALOUS}),
alerts AS (
    SELECT *, CAST(0 AS BIGINT) AS suppressed_before FROM anomalous WHERE place = 1
    UNION ALL
    SELECT later.*, later.place - alerts.place - 1
    FROM alerts JOIN anomalous later
        ON later.device_id = alerts.device_id AND later.place = alerts.after_quiet)
SELECT reading_id, device_id, received_at AS alerted_at, suppressed_before FROM alerts"""


def stream_closed_daily_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each customer's daily mean signal strength once the watermark passes the end of the day."""
    warehouse = Warehouse.scratch(spark)
    for silver_df in replay_valid_readings(spark, data_dir):
        tracking.closed_days_job(silver_df, warehouse).drain()
    return warehouse.read(tracking.CLOSED_DAILY_SIGNAL.name)


STREAM_CLOSED_DAILY_SIGNAL_SQL = f"""
WITH {VALID_CTE},
on_time AS (SELECT * FROM valid WHERE received_at BETWEEN event_time AND event_time + INTERVAL 100000 SECOND)
SELECT CAST(CAST(event_time AS DATE) AS TIMESTAMP) AS window_start, customer_id, count(*) AS reading_count,
    avg(signal_strength) AS avg_signal_strength
FROM on_time
WHERE window_start + INTERVAL 1 DAY + INTERVAL 100000 SECOND <= (SELECT max(event_time) FROM on_time)
GROUP BY ALL"""


def stream_signal_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean signal strength between the telemetry and geo streams by device and hour."""
    warehouse = Warehouse.scratch(spark)
    geo_df = stream_dataset(spark, data_dir, "geo_readings")
    monitoring.signal_crosscheck_job(
        stream_valid_readings(spark, data_dir), geo_df, warehouse
    ).drain()
    return warehouse.read(monitoring.SIGNAL_CROSSCHECK.name)


STREAM_SIGNAL_CROSSCHECK_SQL = f"""
WITH {VALID_CTE}, {VALID_GEO_CTE},
telemetry_hours AS (
    SELECT device_id, date_trunc('hour', event_time) AS hour_start, count(*) AS telemetry_count,
        avg(signal_strength) AS telemetry_avg_signal
    FROM valid GROUP BY ALL),
geo_hours AS (
    SELECT device_id, date_trunc('hour', received_at) AS hour_start, count(*) AS geo_count,
        avg(signal_strength) AS geo_avg_signal
    FROM mapped GROUP BY ALL)
SELECT * FROM telemetry_hours JOIN geo_hours USING (device_id, hour_start)"""


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customers (about 1% of the stream or more) using fixed-size state."""
    warehouse = Warehouse.scratch(spark)
    tracking.frequent_customers_job(
        stream_valid_readings(spark, data_dir), warehouse
    ).drain()
    return tracking.read_heavy_customers(warehouse)
