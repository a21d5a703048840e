"""Plans for data validation and data quality reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch import catalog, loads
from mastwatch.ml.features import PREDICTORS, TARGET
from mastwatch.operators import quality
from mastwatch.operators.codec import decode_messages
from mastwatch.operators.messages import union_with_source_label
from mastwatch.operators.star import star_shapes
from mastwatch.plans.inputs import read_valid_readings, stream_valid_readings
from mastwatch.plans.sql_parts import (
    COMPLETE_CTES,
    EVENT_TIME,
    RECEIVED_AT,
    STAR_CTES,
    VALID_CTE,
    build_decoded_sql,
)
from mastwatch.schemas import LEGACY_TELEMETRY, TELEMETRY
from mastwatch.sources.datasets import read_dataset, stream_dataset
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming import medallion, tracking

_RULE_OUTCOMES = f"""outcomes AS (
    SELECT reading_id, device_id, CAST({RECEIVED_AT} AS DATE) AS arrival_date, unnest(range(6)) AS rule_no,
        unnest(['has_keys', 'has_attributes', 'valid_event_time', 'valid_signal_strength',
                'valid_call_drop_rate', 'valid_data_transfer_speed']) AS rule_name,
        unnest([customer_id IS NOT NULL AND device_id IS NOT NULL,
                region_name IS NOT NULL AND complaint_type IS NOT NULL AND NOT isnan(customer_satisfaction),
                {EVENT_TIME} IS NOT NULL,
                signal_strength BETWEEN -120 AND -60,
                call_drop_rate BETWEEN 0 AND 10,
                data_transfer_speed BETWEEN 20 AND 100]) IS TRUE AS passed
    FROM telemetry_readings)"""


def silver_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze readings and append the valid ones to the silver table."""
    warehouse = Warehouse.scratch(spark)
    medallion.refine_readings_job(
        stream_dataset(spark, data_dir, "telemetry_readings"), warehouse
    ).drain()
    return warehouse.read(catalog.SILVER.name).select("reading_id", *TELEMETRY.columns)


SILVER_TABLE_STREAM_SQL = f"WITH {VALID_CTE} SELECT * EXCLUDE (received_at) FROM valid"


def percent_scale_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy messages that pass the three percent-scale rules, allowing nulls in other columns."""
    bronze_df = decode_messages(
        read_dataset(spark, data_dir, "legacy_messages"),
        LEGACY_TELEMETRY,
        ["message_id"],
    )
    return quality.to_silver(bronze_df, quality.PERCENT_SCALE_RULES)


PERCENT_SCALE_SILVER_SQL = f"""
SELECT * REPLACE ({EVENT_TIME} AS event_time) FROM {build_decoded_sql("legacy_messages", LEGACY_TELEMETRY)}
WHERE signal_strength BETWEEN 0 AND 100 AND call_drop_rate BETWEEN 0 AND 10
  AND data_transfer_speed BETWEEN 5 AND 100"""


def stream_resend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of valid readings, regardless of how late a duplicate arrives."""
    warehouse = Warehouse.scratch(spark)
    tracking.resend_filter_job(
        stream_valid_readings(spark, data_dir), warehouse
    ).drain()
    return warehouse.read(tracking.DISTINCT_READINGS.name)


STREAM_RESEND_DEDUP_SQL = (
    f"WITH {VALID_CTE} SELECT DISTINCT * EXCLUDE (reading_id, received_at) FROM valid"
)


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that pass and fail each validation rule per arrival date."""
    return quality.rule_outcomes_per_day(
        read_dataset(spark, data_dir, "telemetry_readings")
    )


EXPECTATION_METRICS_SQL = f"""
WITH {_RULE_OUTCOMES}
SELECT arrival_date, rule_name, count(*) FILTER (passed) AS passed_count,
    count(*) FILTER (NOT passed) AS failed_count
FROM outcomes GROUP BY ALL"""


def rejected_readings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the readings into silver and quarantine, and list the failed rules for each rejected reading."""
    warehouse = Warehouse.scratch(spark)
    loads.validate_load(
        read_dataset(spark, data_dir, "telemetry_readings"), warehouse, load="initial"
    )
    return warehouse.read(loads.QUARANTINE.name).select(
        "reading_id", "device_id", "failed_rules"
    )


REJECTED_READINGS_QUARANTINE_SQL = f"""
WITH {_RULE_OUTCOMES}
SELECT reading_id, device_id, string_agg(rule_name, ',' ORDER BY rule_no) AS failed_rules
FROM outcomes WHERE NOT passed GROUP BY ALL"""


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of arrival delays in hours, to help choose a watermark delay."""
    return quality.lateness_profile(read_valid_readings(spark, data_dir))


ARRIVAL_LATENESS_PROFILE_SQL = f"""
WITH {VALID_CTE},
hours AS (
    SELECT CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 3600e6) AS BIGINT) AS delay_hours,
        count(*) AS reading_count
    FROM valid GROUP BY ALL)
SELECT *, sum(reading_count) OVER (ORDER BY delay_hours) / sum(reading_count) OVER () AS cumulative_share
FROM hours"""


def layer_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for bronze, silver, the training set and the star tables."""
    bronze_df = read_dataset(spark, data_dir, "telemetry_readings").select(
        *TELEMETRY.columns
    )
    silver_df = quality.to_silver(bronze_df)
    training_df = quality.complete_cases(silver_df).select(*PREDICTORS, TARGET)
    layers = {"bronze": bronze_df, "silver": silver_df, "training": training_df}
    shapes_df = union_with_source_label(
        {name: quality.shape(df) for name, df in layers.items()}, "layer_name"
    )
    return shapes_df.union(star_shapes(silver_df))


LAYER_SHAPES_SQL = f"""
WITH {COMPLETE_CTES}, {STAR_CTES}
SELECT 'bronze' AS layer_name, count(*) AS row_count, 10 AS column_count FROM telemetry_readings
UNION ALL SELECT 'silver', count(*), 10 FROM valid
UNION ALL SELECT 'training', count(*), 6 FROM complete
UNION ALL SELECT 'dim_customers', count(*), 2 FROM dim_customers
UNION ALL SELECT 'dim_devices', count(*), 2 FROM dim_devices
UNION ALL SELECT 'dim_complaints', count(*), 3 FROM dim_complaints
UNION ALL SELECT 'fact', count(*), 7 FROM fact"""
