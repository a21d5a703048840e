"""Medallion jobs: messages to bronze, bronze to silver, and silver to the star schema and gold KPIs.

Each table has its own query and checkpoint, so it can be added or rebuilt independently.
No watermarks are used: a reading updates its aggregates no matter how late it arrives.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from mastwatch import catalog
from mastwatch.functions.times import month_key, utc_date
from mastwatch.operators import kpis, star
from mastwatch.operators.messages import union_with_source_label
from mastwatch.operators.quality import (
    PERCENT_SCALE_RULES,
    TELEMETRY_RULES,
    Rules,
    to_silver,
)
from mastwatch.schemas import LEGACY_TELEMETRY, TELEMETRY, RecordSchema
from mastwatch.sources.tables import TableSpec
from mastwatch.sources.topics import Topic
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming.ingest import bronze_flow, geo_ingest_job
from mastwatch.streaming.runtime import Flow, StreamingJob
from mastwatch.streaming.sinks import (
    append_distinct_rows,
    append_rows,
    replace_groups,
    upsert_groups,
)

# Maps each aggregate table to its aggregation over silver and its sink.
_AGGREGATES = {
    star.FACT: (star.fact_metrics, upsert_groups),
    "signal_trend": (kpis.signal_trend, upsert_groups),
    "call_drop": (kpis.call_drop_rates, upsert_groups),
    "monthly_speed": (kpis.monthly_speed, upsert_groups),
    "regional_signal": (kpis.regional_signal, replace_groups),
    "complaints": (kpis.complaint_counts, upsert_groups),
}


@dataclass(frozen=True)
class MedallionLayers:
    """The schema, data quality rules, and bronze and silver tables for one message type."""

    layout: RecordSchema = TELEMETRY
    rules: Rules = field(default_factory=lambda: TELEMETRY_RULES)
    bronze: TableSpec = catalog.BRONZE
    silver: TableSpec = catalog.SILVER


DBM_LAYERS = MedallionLayers()
PERCENT_LAYERS = MedallionLayers(
    LEGACY_TELEMETRY, PERCENT_SCALE_RULES, catalog.LEGACY_BRONZE, catalog.LEGACY_SILVER
)


def silver_flow(
    bronze_df: DataFrame, warehouse: Warehouse, layers: MedallionLayers = DBM_LAYERS
) -> Flow:
    """Append the bronze rows that pass the data quality rules to the silver table."""
    return append_rows(
        catalog.with_region_partition(to_silver(bronze_df, layers.rules)),
        warehouse,
        layers.silver,
    )


def derived_flow(warehouse: Warehouse, table_name: str) -> Flow:
    """Incrementally update a star or gold table from its upstream silver table."""
    spec = catalog.DERIVED[table_name]
    silver_df = warehouse.stream(*spec.upstream)
    if table_name in star.DIMENSIONS:
        return append_distinct_rows(
            silver_df.select(*star.DIMENSIONS[table_name]), warehouse, spec
        )
    aggregate_fn, sink_fn = _AGGREGATES[table_name.removeprefix(catalog.DBM_PREFIX)]
    return sink_fn(aggregate_fn(silver_df), warehouse, spec)


def refine_readings_job(
    bronze_df: DataFrame,
    warehouse: Warehouse,
    table_names: Iterable[str] = (),
    layers: MedallionLayers = DBM_LAYERS,
) -> StreamingJob:
    """Stream already decoded readings through silver into the given star or gold tables."""
    validation_stage = [silver_flow(bronze_df, warehouse, layers)]
    return StreamingJob(
        warehouse.spark,
        validation_stage,
        [derived_flow(warehouse, name) for name in table_names],
    )


def medallion_job(
    topic: Topic,
    warehouse: Warehouse,
    table_names: Iterable[str],
    layers: MedallionLayers = DBM_LAYERS,
) -> StreamingJob:
    """Stream a topic through bronze and silver into the given star or gold tables."""
    return StreamingJob(
        warehouse.spark,
        [bronze_flow(topic, warehouse, layers.layout, layers.bronze)],
        [silver_flow(warehouse.stream(layers.bronze.name), warehouse, layers)],
        [derived_flow(warehouse, name) for name in table_names],
    )


def star_schema_job(topic: Topic, warehouse: Warehouse) -> StreamingJob:
    """Stream telemetry messages into the three dimension tables and the fact table."""
    return medallion_job(topic, warehouse, catalog.STAR)


def gold_kpi_job(topic: Topic, warehouse: Warehouse) -> StreamingJob:
    """Stream legacy nine-field, percent-scale messages into the five gold tables."""
    return medallion_job(topic, warehouse, catalog.GOLD, PERCENT_LAYERS)


def star_and_gold_job(topic: Topic, warehouse: Warehouse) -> StreamingJob:
    """Validate telemetry once and stream it into both the star schema and the five ``dbm_...`` gold tables."""
    return medallion_job(topic, warehouse, catalog.STAR | catalog.DBM_GOLD)


def all_flows_job(
    telemetry_topic: Topic,
    legacy_topic: Topic,
    geo_topic: Topic,
    warehouse: Warehouse,
    star_format: str | None = None,
    gold_format: str | None = None,
    geo_format: str | None = None,
) -> StreamingJob:
    """Run the star, gold and geo flows concurrently in one database. Each format defaults to the warehouse's."""
    star_warehouse, gold_warehouse, geo_warehouse = (
        warehouse.with_format(fmt or warehouse.table_format)
        for fmt in (star_format, gold_format, geo_format)
    )
    return StreamingJob.side_by_side(
        star_schema_job(telemetry_topic, star_warehouse),
        gold_kpi_job(legacy_topic, gold_warehouse),
        geo_ingest_job(geo_topic, geo_warehouse),
    )


def full_refresh(warehouse: Warehouse, table_names: Iterable[str]) -> None:
    """Rebuild star or gold tables from the full silver history, leaving silver unchanged.

    Stop the job that writes them first. On restart, it resumes from the new checkpoints.
    """
    unique_names = sorted(set(table_names))
    if unknown := set(unique_names) - set(catalog.DERIVED):
        raise ValueError(
            f"only star and gold tables can be rebuilt from silver, not {sorted(unknown)}"
        )
    for name in filter(warehouse.has_table, unique_names):
        warehouse.reset(name)
    StreamingJob(
        warehouse.spark, [derived_flow(warehouse, name) for name in unique_names]
    ).drain()


def read_signal_trend(warehouse: Warehouse, prefix: str = "") -> DataFrame:
    """Read the signal trend ordered by day and customer. Tables are unordered, so sorting happens on read."""
    return warehouse.read(f"{prefix}signal_trend").orderBy(
        "window_start", "customer_id"
    )


def read_gold(warehouse: Warehouse, prefix: str = "") -> DataFrame:
    """Union the five gold tables in long format: ``kpi``, ``period_key``, ``group_key`` and ``metric``."""
    null_period = lit(None)
    kpi_columns = {
        "signal_trend": (
            utc_date("window_start"),
            "customer_id",
            "avg_signal_strength",
        ),
        "call_drop": (null_period, "customer_id", "avg_call_drop_rate"),
        "monthly_speed": (month_key("month"), "customer_id", "avg_data_transfer_speed"),
        "regional_signal": (null_period, "region_name", "avg_signal_strength"),
        "complaints": (null_period, "complaint_type", "complaint_count"),
    }
    kpi_dfs = {
        name: warehouse.read(prefix + name).select(
            period_expr.cast("string").alias("period_key"),
            col(group_col).alias("group_key"),
            col(metric_col).cast("double").alias("metric"),
        )
        for name, (period_expr, group_col, metric_col) in kpi_columns.items()
    }
    return union_with_source_label(kpi_dfs, "kpi")
