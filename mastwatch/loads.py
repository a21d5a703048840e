"""Idempotent batch jobs that load readings into catalog tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count_if,
    flatten,
    lit,
    sort_array,
)

from mastwatch import catalog
from mastwatch.functions.health import NETWORK_MEASURES, means, reading_count
from mastwatch.functions.times import utc_date
from mastwatch.operators import star
from mastwatch.operators.quality import (
    TELEMETRY_RULES,
    Rules,
    get_rejected_rows,
    to_silver,
)
from mastwatch.session import cached, run_in_parallel
from mastwatch.sources.tables import MERGED_LOADS, TableSpec
from mastwatch.sources.warehouse import Warehouse

SILVER_BY_LOAD = replace(
    catalog.SILVER, partition_by=("load", *catalog.SILVER.partition_by)
)
QUARANTINE = TableSpec(
    "quarantine",
    "bronze",
    "Readings that fail a quality rule, with the rules they fail.",
    partition_by=("load",),
)
DAILY_SUMMARY = TableSpec(
    "daily_summary",
    "gold",
    "Readings and mean measures per day and region, and how many of them backfills added.",
    keys=("event_date", "region_name"),
    partition_by=("event_date",),
)


def overwrite_table(df: DataFrame, warehouse: Warehouse, spec: TableSpec) -> None:
    """Overwrite an entire table with ``df``, creating the table if needed."""
    if warehouse.has_table(spec.name):
        warehouse.reset(spec.name)
    warehouse.define(spec, df.schema).append(df)


def validate_load(
    bronze: DataFrame, warehouse: Warehouse, load: str, rules: Rules = TELEMETRY_RULES
) -> None:
    """Write valid readings to ``silver`` and rejected ones, unchanged, to ``quarantine``, partitioned by ``load``."""
    valid_df = catalog.with_region_partition(to_silver(bronze, rules))
    for spec, readings in (
        (SILVER_BY_LOAD, valid_df),
        (QUARANTINE, get_rejected_rows(bronze, rules)),
    ):
        load_df = readings.withColumn("load", lit(load))
        warehouse.define(spec, load_df.schema).overwrite(load_df)


def create_star(
    silver: DataFrame, warehouse: Warehouse, tables: tuple[str, ...] = star.STAR_TABLES
) -> None:
    """Fully rebuild the star schema tables from ``silver``. The warehouse must have no streaming writers."""
    star_dfs = star.build_star(silver)
    for name in filter(warehouse.has_table, tables):
        warehouse.reset(name)
    target_tables = {
        name: warehouse.define(catalog.STAR[name], star_dfs[name].schema)
        for name in tables
    }
    run_in_parallel(
        warehouse.spark, lambda name: target_tables[name].append(star_dfs[name]), tables
    )


def merge_fact_load(silver_load: DataFrame, warehouse: Warehouse, load: str) -> None:
    """Incrementally merge one load of readings into the fact table, without rereading earlier loads."""
    _merge_load(
        star.fact_metrics(silver_load),
        warehouse,
        catalog.STAR[star.FACT],
        load,
        ["total_complaints"],
    )


def merge_daily_load(
    silver_load: DataFrame, warehouse: Warehouse, load: str, is_backfill: bool = True
) -> None:
    """Merge one load of readings into ``daily_summary``, reading and overwriting only the affected date partitions."""
    daily_df = silver_load.groupBy(
        utc_date("event_time").alias("event_date"), "region_name"
    ).agg(
        reading_count(),
        count_if(lit(is_backfill)).alias("added_count"),
        *means(*NETWORK_MEASURES),
    )
    _merge_load(
        daily_df, warehouse, DAILY_SUMMARY, load, ["reading_count", "added_count"]
    )


def _merge_load(
    aggregates: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    load: str,
    count_columns: Sequence[str],
) -> None:
    """Upsert a load's aggregates by key, summing ``count_columns`` and weighting the means by the first of them.

    Each row tracks its merged loads and skips any that were already applied. The merge is therefore idempotent,
    and a run that was interrupted between partitions can be completed by rerunning it.
    """
    incoming_df = aggregates.withColumn(MERGED_LOADS, lit([load]))
    table = warehouse.define(spec, incoming_df.schema)
    weight = col(count_columns[0])
    agg_exprs = [
        *(F.sum(column).alias(column) for column in count_columns),
        *(
            (F.sum(col(column) * weight) / F.sum(weight)).alias(column)
            for column in star.FACT_MEANS
        ),
        sort_array(flatten(collect_list(MERGED_LOADS))).alias(MERGED_LOADS),
    ]
    with cached(incoming_df):
        merged_df = (
            table.read_matching(incoming_df)
            .unionByName(incoming_df)
            .groupBy(*spec.keys)
            .agg(*agg_exprs)
        )
        table.upsert(
            merged_df.filter(array_distinct(MERGED_LOADS) == col(MERGED_LOADS))
        )
