"""Exact and approximate network health metrics by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch.operators import network, sketches
from mastwatch.plans.inputs import read_valid_readings
from mastwatch.plans.sql_parts import IS_ANOMALOUS, AVG_METRICS, VALID_CTE


def network_health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate health metrics by region and day, with subtotals and a grand total for drill-down."""
    return network.health_rollup(read_valid_readings(spark, data_dir))


NETWORK_HEALTH_ROLLUP_SQL = f"""
WITH {VALID_CTE}
SELECT ['region_day', 'region', 'day', 'network'][grouping(region_name, event_date) + 1] AS level_name,
    region_name, event_date, count(*) AS reading_count, count(DISTINCT device_id) AS device_count, {AVG_METRICS},
    avg(CAST({IS_ANOMALOUS} AS INT)) AS anomaly_share
FROM (SELECT *, CAST(event_time AS DATE) AS event_date FROM valid)
GROUP BY CUBE (region_name, event_date) HAVING reading_count > 0"""


def worst_devices_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten devices with the most anomalies in each region and month."""
    return network.worst_devices(read_valid_readings(spark, data_dir))


WORST_DEVICES_PER_REGION_SQL = f"""
WITH {VALID_CTE},
devices AS (
    SELECT strftime(event_time, '%Y-%m') AS month_key, region_name, device_id,
        count(*) FILTER {IS_ANOMALOUS} AS anomaly_count, count(*) AS reading_count
    FROM valid GROUP BY ALL HAVING anomaly_count > 0)
SELECT month_key, region_name, CAST(row_number() OVER worst_first AS INT) AS device_rank,
    device_id, anomaly_count, reading_count
FROM devices
WINDOW worst_first AS (
    PARTITION BY month_key, region_name ORDER BY anomaly_count DESC, reading_count, device_id)
QUALIFY device_rank <= 10"""


def regional_outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely regional outages and count the devices and customers affected by each."""
    return network.outage_periods(read_valid_readings(spark, data_dir))


REGIONAL_OUTAGE_PERIODS_SQL = f"""
WITH {VALID_CTE},
hourly AS (SELECT *, date_trunc('hour', event_time) AS hour_start, signal_strength < -100 AS weak FROM valid),
bad AS (
    SELECT region_name, hour_start FROM hourly GROUP BY ALL
    HAVING count(DISTINCT device_id) FILTER (weak) > greatest(1, count(DISTINCT device_id) / 2)),
periods AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY region_name ORDER BY hour_start)) AS run
    FROM bad)
SELECT region_name, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
    count(*) AS weak_readings, count(DISTINCT device_id) AS affected_devices,
    count(DISTINCT customer_id) AS affected_customers
FROM hourly JOIN periods USING (region_name, hour_start) WHERE weak GROUP BY region_name, run"""


def signal_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call drops, speed, satisfaction and network complaints by region and signal strength band."""
    return network.signal_band_profile(read_valid_readings(spark, data_dir))


SIGNAL_BAND_PROFILE_SQL = f"""
WITH {VALID_CTE}
SELECT region_name, CAST(floor(signal_strength / 5) * 5 AS INT) AS band_start, count(*) AS reading_count,
    avg(call_drop_rate) AS avg_call_drop_rate, avg(data_transfer_speed) AS avg_data_transfer_speed,
    avg(customer_satisfaction) AS avg_customer_satisfaction,
    avg(CAST(complaint_type = 'Network Issue' AS INT)) AS network_issue_share
FROM valid GROUP BY ALL"""


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of satisfaction, call drops, signal strength and speed per region."""
    return network.measure_correlations(read_valid_readings(spark, data_dir))


METRIC_CORRELATIONS_SQL = f"""
WITH {VALID_CTE},
measured AS (
    SELECT reading_id, region_name,
        unnest(['call_drop_rate', 'customer_satisfaction', 'data_transfer_speed', 'signal_strength']) AS metric,
        unnest([call_drop_rate, customer_satisfaction, data_transfer_speed, signal_strength]) AS amount
    FROM valid WHERE customer_satisfaction BETWEEN 1 AND 10)
SELECT a.region_name, a.metric AS metric_a, b.metric AS metric_b, count(*) AS reading_count,
    CASE WHEN count(DISTINCT a.amount) > 1 AND count(DISTINCT b.amount) > 1
         THEN round(corr(a.amount, b.amount), 6) END AS correlation
FROM measured a JOIN measured b ON a.reading_id = b.reading_id AND a.metric < b.metric GROUP BY ALL"""


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and all-time counts of active devices, customers and complaints per region."""
    return sketches.active_counts(read_valid_readings(spark, data_dir))


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the low, median and high percentiles of each metric per region and month."""
    return sketches.measure_percentiles(read_valid_readings(spark, data_dir))
