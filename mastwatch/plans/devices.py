"""Plans for per-device history and current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch.operators import devices
from mastwatch.plans.inputs import read_valid_readings, stream_valid_readings
from mastwatch.plans.sql_parts import RECEIVED_AT, VALID_CTE
from mastwatch.sources.datasets import read_dataset
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming import tracking

_TIMELINE = (
    "WINDOW timeline AS (PARTITION BY device_id ORDER BY event_time, reading_id)"
)


def device_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each device's latest state from the readings stream into the device state table."""
    warehouse = Warehouse.scratch(spark)
    tracking.device_state_job(stream_valid_readings(spark, data_dir), warehouse).drain()
    return warehouse.read(tracking.DEVICE_STATE.name)


DEVICE_STATE_UPSERT_SQL = f"""
WITH {VALID_CTE}
SELECT device_id, reading_id, event_time, customer_id, region_name, signal_strength,
    min(event_time) OVER timeline AS first_seen, count(*) OVER timeline AS reading_count
FROM valid {_TIMELINE} QUALIFY lead(reading_id) OVER timeline IS NULL"""


def device_region_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each device's region."""
    return devices.region_history(read_valid_readings(spark, data_dir))


DEVICE_REGION_HISTORY_SQL = f"""
WITH {VALID_CTE},
moves AS (
    SELECT *, region_name IS DISTINCT FROM lag(region_name) OVER timeline AS moved FROM valid {_TIMELINE}),
numbered AS (SELECT *, count(*) FILTER (moved) OVER timeline AS version_no FROM moves {_TIMELINE})
SELECT device_id, version_no, region_name, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY device_id ORDER BY version_no) AS valid_to,
    count(*) AS reading_count
FROM numbered GROUP BY device_id, version_no, region_name"""


def device_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's episodes of sustained signal loss and their recovery times."""
    return devices.outage_episodes(read_valid_readings(spark, data_dir))


DEVICE_OUTAGE_EPISODES_SQL = f"""
WITH {VALID_CTE},
numbered AS (
    SELECT *, count(*) FILTER (signal_strength >= -100) OVER timeline AS healthy_so_far,
        lead(event_time) OVER timeline AS next_time
    FROM valid {_TIMELINE})
SELECT first(reading_id ORDER BY event_time, reading_id) AS first_reading_id, device_id,
    min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS reading_count,
    min(signal_strength) AS min_signal_strength,
    last(next_time ORDER BY event_time, reading_id) AS recovered_at
FROM numbered WHERE signal_strength < -100 GROUP BY device_id, healthy_so_far HAVING reading_count >= 3"""


def sudden_signal_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sharp signal drops between a device's consecutive readings."""
    return devices.sudden_signal_drops(read_valid_readings(spark, data_dir))


SUDDEN_SIGNAL_DROPS_SQL = f"""
WITH {VALID_CTE}
SELECT reading_id, device_id, event_time, lag(reading_id) OVER timeline AS previous_reading_id,
    lag(signal_strength) OVER timeline - signal_strength AS fall_db,
    date_diff('second', lag(event_time) OVER timeline, event_time) AS gap_seconds
FROM valid {_TIMELINE} QUALIFY fall_db >= 20 AND gap_seconds <= 3600"""


def device_drop_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high call drop rate outliers using each device's own IQR, regardless of its reporting scale."""
    return devices.drop_rate_outliers(read_valid_readings(spark, data_dir))


DEVICE_DROP_RATE_OUTLIERS_SQL = f"""
WITH {VALID_CTE},
quartiles AS (
    SELECT device_id, rates[(len(rates) + 3) // 4] AS q1, rates[(3 * len(rates) + 3) // 4] AS q3
    FROM (SELECT device_id, list_sort(list(call_drop_rate)) AS rates FROM valid GROUP BY ALL))
SELECT reading_id, device_id, call_drop_rate, q1, q3
FROM valid JOIN quartiles USING (device_id) WHERE call_drop_rate > q3 + 1.5 * (q3 - q1)"""


def silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that have stopped reporting on both the telemetry and geo feeds."""
    telemetry_df = read_dataset(spark, data_dir, "telemetry_readings")
    return devices.silent_devices(
        telemetry_df, read_dataset(spark, data_dir, "geo_readings")
    )


SILENT_DEVICES_SQL = f"""
WITH arrivals AS (
    SELECT 'telemetry' AS feed, device_id, {RECEIVED_AT} AS heard FROM telemetry_readings
    UNION ALL SELECT 'geo', device_id, {RECEIVED_AT} FROM geo_readings),
aged AS (SELECT *, epoch_us(max(heard) OVER ()) - epoch_us(heard) AS silence FROM arrivals)
SELECT device_id, max(heard) FILTER (feed = 'telemetry') AS last_telemetry_at,
    max(heard) FILTER (feed = 'geo') AS last_geo_at, CAST(min(silence) // 86400000000 AS INT) AS silent_days
FROM aged WHERE device_id IS NOT NULL GROUP BY ALL HAVING min(silence) > 30 * 86400000000"""


def shared_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customers linked by shared devices, so their faults can be grouped."""
    return devices.shared_device_groups(read_valid_readings(spark, data_dir))


SHARED_DEVICE_GROUPS_SQL = f"""
WITH RECURSIVE {VALID_CTE},
uses AS (SELECT DISTINCT customer_id, device_id FROM valid),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM uses
    UNION
    SELECT other.customer_id, origin
    FROM reached JOIN uses own USING (customer_id) JOIN uses other USING (device_id)
    WHERE other.customer_id > origin),
members AS (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT customer_id) AS group_customers,
        count(DISTINCT device_id) AS group_devices
    FROM members JOIN uses USING (customer_id) GROUP BY ALL)
SELECT * FROM members JOIN sizes USING (group_id)"""
