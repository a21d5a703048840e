"""Specs for the warehouse tables shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when, xxhash64

from mastwatch.operators.star import FACT, FACT_KEYS
from mastwatch.sources.tables import TableSpec

BRONZE = TableSpec(
    "bronze", "bronze", "Every telemetry message, decoded but not validated."
)
GEO = TableSpec(
    "geo", None, "Every geo message, decoded but not validated; feeds the heatmap."
)
SILVER = TableSpec(
    "silver",
    "silver",
    "The readings that pass the quality rules, one folder per region.",
    partition_by=("region",),
    upstream=(BRONZE.name,),
)
SILVER_UPSTREAM = (SILVER.name,)

# Legacy producers report signal strength in percent rather than dBm, so their readings go to separate tables.
LEGACY_BRONZE = replace(BRONZE, name="legacy_bronze")
LEGACY_SILVER = replace(SILVER, name="legacy_silver", upstream=(LEGACY_BRONZE.name,))
DBM_PREFIX = "dbm_"


def _with_upstream(
    upstream: TableSpec, specs: Iterable[TableSpec], prefix: str = ""
) -> dict[str, TableSpec]:
    return {
        prefix
        + spec.name: replace(spec, name=prefix + spec.name, upstream=(upstream.name,))
        for spec in specs
    }


def _build_period_table_spec(name: str, comment: str, period_col: str) -> TableSpec:
    """Build a gold table spec bucketed by period. New readings span few periods, so few buckets are rewritten."""
    return TableSpec(
        name, "gold", comment, keys=(period_col, "customer_id"), bucket_by=(period_col,)
    )


_STAR_SPECS = (
    TableSpec(
        "dim_customers", None, "Each satisfaction score that a customer has given."
    ),
    TableSpec("dim_devices", None, "Each region from which a device has reported."),
    TableSpec(
        "dim_complaints",
        None,
        "Each type and time under which a complaint id was seen.",
    ),
    TableSpec(
        FACT,
        None,
        "Mean measures per customer, device and complaint id.",
        keys=FACT_KEYS,
    ),
)
_GOLD_SPECS = (
    _build_period_table_spec(
        "signal_trend", "Mean signal per day and customer.", "window_start"
    ),
    TableSpec(
        "call_drop", "gold", "Mean call drop rate per customer.", keys=("customer_id",)
    ),
    _build_period_table_spec(
        "monthly_speed", "Mean speed per month and customer.", "month"
    ),
    TableSpec("regional_signal", "gold", "Mean signal per region."),
    TableSpec(
        "complaints", "gold", "Readings per complaint type.", keys=("complaint_type",)
    ),
)
STAR = _with_upstream(SILVER, _STAR_SPECS)
GOLD = _with_upstream(LEGACY_SILVER, _GOLD_SPECS)
DBM_GOLD = _with_upstream(SILVER, _GOLD_SPECS, DBM_PREFIX)
DERIVED = STAR | GOLD | DBM_GOLD


def region_partition_value(region_name: Column) -> Column:
    """Return a region's silver partition value: its name if path-safe, otherwise a hash of the name.

    ``region_name`` cannot be used directly as the partition column: an empty name would be read back as null,
    and a long one would exceed the directory name limit.
    """
    is_path_safe = region_name.rlike(r"\A[A-Za-z][A-Za-z0-9]{0,63}\z")
    return when(is_path_safe, region_name).otherwise(
        concat(lit("other-"), F.hex(xxhash64(region_name)))
    )


def with_region_partition(silver_df: DataFrame) -> DataFrame:
    """Add the silver table's ``region`` partition column."""
    return silver_df.withColumn("region", region_partition_value(col("region_name")))


def as_readings(df: DataFrame) -> DataFrame:
    """Rename ``message_id`` (the broker position) to ``reading_id`` for analyses and drop the partition column."""
    return df.withColumnRenamed("message_id", "reading_id").drop(*SILVER.partition_by)
