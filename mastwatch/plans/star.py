"""Plans for building, maintaining, joining and auditing the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, sort_array

from mastwatch import loads
from mastwatch.functions.health import NETWORK_MEASURES
from mastwatch.functions.numbers import decimal_text
from mastwatch.functions.times import utc_month
from mastwatch.operators import star
from mastwatch.operators.messages import union_with_source_label
from mastwatch.plans.inputs import get_archived_topic, read_valid_readings
from mastwatch.plans.sql_parts import (
    COMPLAINT_ID_TEXT,
    AVG_METRICS,
    STAR_CTES,
    VALID_CTE,
    build_decoded_sql,
    build_valid_cte,
)
from mastwatch.schemas import TELEMETRY
from mastwatch.session import materialize
from mastwatch.sources.datasets import stream_dataset
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming import medallion


def star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw messages through bronze and silver into the four star tables, and return the fact table."""
    warehouse = Warehouse.scratch(spark)
    medallion.star_schema_job(
        get_archived_topic(data_dir, "telemetry_messages"), warehouse
    ).drain()
    return warehouse.read(star.FACT)


STAR_SCHEMA_JOB_SQL = f"""
WITH {build_valid_cte(build_decoded_sql("telemetry_messages", TELEMETRY))}, {STAR_CTES} SELECT * FROM fact"""


def star_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star tables, fully refresh them from silver, and return all rows labeled with ``table_name``."""
    warehouse = Warehouse.scratch(spark)
    bronze_df = stream_dataset(spark, data_dir, "telemetry_readings")
    medallion.refine_readings_job(bronze_df, warehouse, star.STAR_TABLES).drain()
    medallion.full_refresh(warehouse, star.STAR_TABLES)
    return union_with_source_label(
        {name: warehouse.read(name) for name in star.STAR_TABLES}, "table_name"
    )


STAR_FULL_REFRESH_SQL = (
    f"WITH {VALID_CTE}, {STAR_CTES}\n"
    + "\nUNION ALL BY NAME ".join(
        f"SELECT '{name}' AS table_name, * FROM {name}" for name in star.STAR_TABLES
    )
)


def fact_batch_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table in a single batch. Streaming and incremental builds must match this result."""
    return star.fact_metrics(read_valid_readings(spark, data_dir))


FACT_BATCH_BUILD_SQL = f"WITH {VALID_CTE}, {STAR_CTES} SELECT * FROM fact"


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge readings into the fact table by arrival month, then replay the last month to exercise idempotency."""
    warehouse = Warehouse.scratch(spark)
    silver_df = read_valid_readings(spark, data_dir)
    arrival_month = utc_month("received_at").alias("month")
    projected_df = silver_df.select(
        *star.FACT_KEYS, *NETWORK_MEASURES, "complaint_type", arrival_month
    )
    staged_df = materialize(projected_df, partition_by=["month"])
    months = staged_df.agg(sort_array(collect_set("month"))).first()[0]
    for month in [*months, *months[-1:]]:
        loads.merge_fact_load(
            staged_df.filter(col("month") == month), warehouse, load=f"{month:%Y-%m}"
        )
    return warehouse.read(star.FACT) if months else star.fact_metrics(silver_df)


FACT_INCREMENTAL_MERGE_SQL = FACT_BATCH_BUILD_SQL


def composite_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table and all three dimensions into one wide table, with the complaint ID as a string."""
    joined_df = star.composite(
        star.materialise_star(read_valid_readings(spark, data_dir))
    )
    return joined_df.withColumn("complaint_id", decimal_text(col("complaint_id")))


COMPOSITE_STAR_JOIN_SQL = f"""
WITH {VALID_CTE}, {STAR_CTES}
SELECT customer_id, device_id, avg_signal_strength, avg_call_drop_rate, avg_data_transfer_speed,
    total_complaints, customer_satisfaction, region_name, complaint_type,
    {COMPLAINT_ID_TEXT} AS complaint_id, event_time
FROM fact JOIN dim_customers USING (customer_id) JOIN dim_devices USING (device_id)
    JOIN dim_complaints USING (complaint_id)"""


def current_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fact with the latest dimension attributes, so dashboards do not double count."""
    return star.current_view(read_valid_readings(spark, data_dir))


CURRENT_STAR_VIEW_SQL = f"""
WITH {VALID_CTE},
customers AS (
    SELECT customer_id, last(customer_satisfaction ORDER BY event_time, reading_id) AS customer_satisfaction
    FROM valid GROUP BY ALL),
devices AS (
    SELECT device_id, last(region_name ORDER BY event_time, reading_id) AS region_name
    FROM valid GROUP BY ALL),
facts AS (
    SELECT customer_id, device_id, complaint_id, {AVG_METRICS}, count(*) AS total_complaints,
        last(complaint_type ORDER BY event_time, reading_id) AS complaint_type
    FROM valid GROUP BY ALL)
SELECT * EXCLUDE (complaint_type), complaint_type
FROM facts JOIN customers USING (customer_id) JOIN devices USING (device_id)"""


def composite_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how fan-out and dropped facts in the star join distort each customer's totals."""
    return star.fanout_audit(
        star.materialise_star(read_valid_readings(spark, data_dir))
    )


COMPOSITE_FANOUT_AUDIT_SQL = f"""
WITH {VALID_CTE}, {STAR_CTES},
fanouts AS (
    SELECT customer_id, total_complaints,
        (SELECT count(*) FROM dim_customers d WHERE d.customer_id = fact.customer_id)
        * (SELECT count(*) FROM dim_devices d WHERE d.device_id = fact.device_id)
        * (SELECT count(*) FROM dim_complaints d WHERE d.complaint_id = fact.complaint_id) AS fanout
    FROM fact)
SELECT customer_id, count(*) AS fact_rows, count(*) FILTER (fanout = 0) AS dropped_facts,
    CAST(sum(fanout) AS BIGINT) AS joined_rows, CAST(sum(total_complaints) AS BIGINT) AS true_complaints,
    CAST(sum(total_complaints * fanout) AS BIGINT) AS joined_complaints
FROM fanouts GROUP BY ALL"""


def complaint_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complaint IDs shared by multiple customers, which cause incorrect matches in the star join."""
    return star.shared_complaint_ids(read_valid_readings(spark, data_dir))


COMPLAINT_ID_COLLISIONS_SQL = f"""
WITH {VALID_CTE}
SELECT complaint_id, count(DISTINCT customer_id) AS customer_count, count(DISTINCT device_id) AS device_count,
    count(DISTINCT complaint_type) AS type_count, count(*) AS reading_count,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM valid WHERE NOT isnan(complaint_id) GROUP BY ALL HAVING customer_count > 1"""
