"""Plans for service KPIs per customer and region, as streaming gold tables and batch reports."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from mastwatch import catalog, loads
from mastwatch.operators import kpis
from mastwatch.operators.codec import decode_messages
from mastwatch.operators.messages import union_with_source_label
from mastwatch.operators.quality import to_silver
from mastwatch.plans.inputs import get_archived_topic, read_valid_readings
from mastwatch.plans.quality import PERCENT_SCALE_SILVER_SQL
from mastwatch.plans.sql_parts import (
    AVG_METRICS,
    STAR_CTES,
    VALID_CTE,
    build_decoded_sql,
    build_valid_cte,
)
from mastwatch.schemas import TELEMETRY
from mastwatch.sources.datasets import read_dataset
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming import medallion

BACKFILL_CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)

_VALID_MESSAGES = build_valid_cte(build_decoded_sql("telemetry_messages", TELEMETRY))
_GOLD_ROWS = """
SELECT 'signal_trend' AS kpi, strftime(event_time, '%Y-%m-%d') AS period_key, customer_id AS group_key,
    avg(signal_strength) AS metric
FROM valid WHERE event_time IS NOT NULL GROUP BY 2, 3
UNION ALL SELECT 'call_drop', NULL, customer_id, avg(call_drop_rate) FROM valid GROUP BY 3
UNION ALL SELECT 'monthly_speed', strftime(event_time, '%Y-%m'), customer_id, avg(data_transfer_speed)
    FROM valid GROUP BY 2, 3
UNION ALL SELECT 'regional_signal', NULL, region_name, avg(signal_strength) FROM valid GROUP BY 3
UNION ALL SELECT 'complaints', NULL, complaint_type, count(*) FROM valid GROUP BY 3"""


def gold_kpi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream percent-scale messages from legacy producers into the five gold tables."""
    warehouse = Warehouse.scratch(spark)
    medallion.gold_kpi_job(
        get_archived_topic(data_dir, "legacy_messages"), warehouse
    ).drain()
    return medallion.read_gold(warehouse)


GOLD_KPI_JOB_SQL = f"WITH valid AS ({PERCENT_SCALE_SILVER_SQL}) {_GOLD_ROWS}"


def star_and_gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the star schema and the five gold tables from one telemetry stream, and return the gold rows."""
    warehouse = Warehouse.scratch(spark)
    medallion.star_and_gold_job(
        get_archived_topic(data_dir, "telemetry_messages"), warehouse
    ).drain()
    return medallion.read_gold(warehouse, catalog.DBM_PREFIX)


STAR_AND_GOLD_JOB_SQL = f"WITH {_VALID_MESSAGES} {_GOLD_ROWS}"


def shared_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the star, gold and geo flows in one catalog database, and return each table's metadata and statistics."""
    warehouse = Warehouse.scratch(spark)
    topics = (
        get_archived_topic(data_dir, f"{name}_messages")
        for name in ("telemetry", "legacy", "geo")
    )
    medallion.all_flows_job(*topics, warehouse, gold_format="orc").drain()

    def get_table_stats(name: str) -> DataFrame:
        df = spark.table(warehouse.full_name(name))
        signal_col = (
            "signal_strength" if name.endswith("silver") else "avg_signal_strength"
        )
        avg_signal = (
            avg(signal_col) if signal_col in df.columns else lit(None).cast("double")
        )
        return df.agg(count("*").alias("row_count"), avg_signal.alias("avg_signal"))

    metadata_df = warehouse.describe().selectExpr(
        "name AS table_name", "table_format", "tier"
    )
    stats_df = union_with_source_label(
        {name: get_table_stats(name) for name in warehouse.table_names()}, "table_name"
    )
    return metadata_df.join(stats_df, "table_name")


SHARED_CATALOG_JOB_SQL = f"""
WITH {_VALID_MESSAGES}, {STAR_CTES},
percent AS ({PERCENT_SCALE_SILVER_SQL}),
gold AS ({_GOLD_ROWS.replace("FROM valid", "FROM percent")})
SELECT 'silver' AS table_name, 'parquet' AS table_format, 'silver' AS tier, count(*) AS row_count,
    avg(signal_strength) AS avg_signal FROM valid
UNION ALL SELECT 'bronze', 'parquet', 'bronze', count(*), NULL FROM telemetry_messages
UNION ALL SELECT 'dim_customers', 'parquet', NULL, count(*), NULL FROM dim_customers
UNION ALL SELECT 'dim_devices', 'parquet', NULL, count(*), NULL FROM dim_devices
UNION ALL SELECT 'dim_complaints', 'parquet', NULL, count(*), NULL FROM dim_complaints
UNION ALL SELECT 'fact', 'parquet', NULL, count(*), avg(avg_signal_strength) FROM fact
UNION ALL SELECT 'geo', 'parquet', NULL, count(*), NULL FROM geo_messages
UNION ALL SELECT 'legacy_bronze', 'orc', 'bronze', count(*), NULL FROM legacy_messages
UNION ALL SELECT 'legacy_silver', 'orc', 'silver', count(*), avg(signal_strength) FROM percent
UNION ALL SELECT kpi, 'orc', 'gold', count(gold.kpi), avg(metric) FILTER (kpi LIKE '%signal%')
    FROM (SELECT unnest({list(catalog.GOLD)}) AS kpi) LEFT JOIN gold USING (kpi) GROUP BY 1"""


def regional_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean signal strength per region directly from archived raw messages."""
    bronze_df = decode_messages(
        read_dataset(spark, data_dir, "telemetry_messages"), TELEMETRY
    )
    return kpis.regional_signal(to_silver(bronze_df))


REGIONAL_SIGNAL_SQL = f"""
WITH {_VALID_MESSAGES}
SELECT region_name, count(*) AS reading_count, avg(signal_strength) AS avg_signal_strength
FROM valid GROUP BY ALL"""


def signal_strength_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's daily mean signal strength, ordered by day."""
    trend_df = kpis.signal_trend(read_valid_readings(spark, data_dir)).drop(
        "reading_count"
    )
    return trend_df.orderBy("window_start", "customer_id")


SIGNAL_STRENGTH_TREND_SQL = f"""
WITH {VALID_CTE}
SELECT CAST(CAST(event_time AS DATE) AS TIMESTAMP) AS window_start,
    CAST(event_time AS DATE) + INTERVAL 1 DAY AS window_end,
    customer_id, avg(signal_strength) AS avg_signal_strength
FROM valid GROUP BY ALL ORDER BY window_start, customer_id"""


def customer_call_drop_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's mean call drop rate in batch, for reconciliation with the streaming gold table."""
    return kpis.call_drop_rates(read_valid_readings(spark, data_dir))


CUSTOMER_CALL_DROP_RATES_SQL = f"""
WITH {VALID_CTE} SELECT customer_id, avg(call_drop_rate) AS avg_call_drop_rate FROM valid GROUP BY ALL"""


def satisfaction_vs_call_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's mean call drop rate and mean satisfaction."""
    return kpis.satisfaction_vs_call_drop(read_valid_readings(spark, data_dir))


SATISFACTION_VS_CALL_DROP_SQL = f"""
WITH {VALID_CTE}
SELECT customer_id, avg(call_drop_rate) AS avg_call_drop_rate,
    avg(customer_satisfaction) AS avg_customer_satisfaction
FROM valid GROUP BY ALL"""


def monthly_speed_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's mean transfer speed month over month."""
    return kpis.month_over_month_speed(read_valid_readings(spark, data_dir))


MONTHLY_SPEED_COMPARISON_SQL = f"""
WITH {VALID_CTE},
months AS (
    SELECT date_trunc('month', event_time) AS first_day, customer_id, avg(data_transfer_speed) AS speed
    FROM valid GROUP BY ALL)
SELECT strftime(this.first_day, '%Y-%m') AS month_key, this.customer_id, this.speed AS avg_data_transfer_speed,
    earlier.speed AS previous_avg_speed, this.speed / earlier.speed AS speed_ratio
FROM months this LEFT JOIN months earlier
    ON earlier.customer_id = this.customer_id AND earlier.first_day + INTERVAL 1 MONTH = this.first_day"""


def customer_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means of each customer's measures over the trailing seven days."""
    return kpis.rolling_customer_means(read_valid_readings(spark, data_dir))


CUSTOMER_ROLLING_WEEK_SQL = f"""
WITH {VALID_CTE},
days AS (SELECT DISTINCT customer_id, CAST(event_time AS DATE) AS event_date FROM valid)
SELECT customer_id, event_date, count(*) AS reading_count, {AVG_METRICS}
FROM days JOIN valid USING (customer_id)
WHERE CAST(event_time AS DATE) BETWEEN event_date - 6 AND event_date GROUP BY ALL"""


def complaint_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's complaint type distribution with the network-wide distribution."""
    return kpis.complaint_shares(read_valid_readings(spark, data_dir))


COMPLAINT_DISTRIBUTION_SQL = f"""
WITH {VALID_CTE}
SELECT region_name, complaint_type, count(*) AS complaint_count,
    count(*) / sum(count(*)) OVER (PARTITION BY region_name) AS region_share,
    sum(count(*)) OVER (PARTITION BY complaint_type) / sum(count(*)) OVER () AS network_share
FROM valid GROUP BY region_name, complaint_type"""


def late_day_backfill(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKFILL_CUTOFF
) -> DataFrame:
    """Load a daily summary of readings received before ``cutoff``, then backfill days with late-arriving data."""
    silver_df = read_valid_readings(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    loads.merge_daily_load(
        silver_df.filter(col("received_at") < cutoff),
        warehouse,
        "initial",
        is_backfill=False,
    )
    loads.merge_daily_load(
        silver_df.filter(col("received_at") >= cutoff), warehouse, "backfill"
    )
    summary_df = warehouse.read(loads.DAILY_SUMMARY.name)
    return summary_df.select("event_date", *summary_df.drop("event_date").columns)


LATE_DAY_BACKFILL_SQL = f"""
WITH {VALID_CTE}
SELECT CAST(event_time AS DATE) AS event_date, region_name, count(*) AS reading_count,
    count(*) FILTER (received_at >= TIMESTAMP '2024-03-01') AS added_count, {AVG_METRICS}
FROM valid GROUP BY ALL"""
