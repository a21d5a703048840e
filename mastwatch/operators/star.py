"""Build, join and audit the star schema: three dimension tables and one fact table.

Dimensions hold distinct tuples and are not unique by id: a customer has one row per satisfaction score, and a
device one row per region. Joining them fans out fact rows, so do not sum over :func:`composite`.
:func:`fanout_audit` measures the fan-out and :func:`current_view` avoids it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from mastwatch.functions.health import NETWORK_MEASURES, means, reading_count
from mastwatch.operators.skew import salted_join
from mastwatch.session import materialize

FACT = "fact"
FACT_KEYS = ("customer_id", "device_id", "complaint_id")
FACT_MEANS = tuple(f"avg_{measure}" for measure in NETWORK_MEASURES)

# Columns of each dimension. The first is the join key to the fact table.
DIMENSIONS = {
    "dim_customers": ("customer_id", "customer_satisfaction"),
    "dim_devices": ("device_id", "region_name"),
    "dim_complaints": ("complaint_id", "complaint_type", "event_time"),
}
STAR_TABLES = (*DIMENSIONS, FACT)

Star = Mapping[str, DataFrame]


def fact_metrics(silver: DataFrame, *extra: Column) -> DataFrame:
    """Compute mean measures and complaint counts per customer, device and complaint id (batch or streaming).

    Readings are partially aggregated before the shuffle, so high-volume customers need no repartitioning.
    """
    complaint_count = count("complaint_type").alias("total_complaints")
    return silver.groupBy(*FACT_KEYS).agg(
        *means(*NETWORK_MEASURES), complaint_count, *extra
    )


def build_star(silver: DataFrame) -> dict[str, DataFrame]:
    """Build the four star schema tables, keyed by name."""
    dimensions = {
        name: silver.select(*columns).distinct() for name, columns in DIMENSIONS.items()
    }
    return {**dimensions, FACT: fact_metrics(silver)}


def materialise_star(silver: DataFrame) -> dict[str, DataFrame]:
    """Build the star schema for joining, computing ``silver`` only once and materializing the fact table."""
    required_cols = sorted({*NETWORK_MEASURES}.union(*DIMENSIONS.values()))
    tables = build_star(materialize(silver.select(*required_cols)))
    return {**tables, FACT: materialize(tables[FACT])}


def star_shapes(silver: DataFrame) -> DataFrame:
    """Compute the ``row_count`` and ``column_count`` each star table would have, in a single scan."""
    table_keys = {**DIMENSIONS, FACT: FACT_KEYS}
    columns = sorted(set().union(*table_keys.values()))
    grouped = silver.groupingSets(
        [list(key_cols) for key_cols in table_keys.values()], *columns
    )
    distinct_rows = grouped.agg(F.grouping_id().alias("unused_columns"))

    def build_shape_struct(name: str, table: DataFrame) -> Column:
        grouping_id = int(
            "".join("0" if column in table_keys[name] else "1" for column in columns), 2
        )
        return struct(
            lit(name).alias("table_name"),
            count_if(col("unused_columns") == grouping_id).alias("row_count"),
            lit(len(table.columns)).alias("column_count"),
        )

    shapes = array(
        *(build_shape_struct(name, table) for name, table in build_star(silver).items())
    )
    return distinct_rows.agg(shapes.alias("shapes")).select(inline("shapes"))


def join_dimensions(star: Star, *dimension_names: str) -> DataFrame:
    """Join the fact table to the named dimensions, producing one row per combination of matching rows.

    Every dimension grows with the data, so no broadcast hints are used. Hot keys in the fact table are salted,
    which takes one scan per join key, so pass a materialized fact table. Adaptive query execution handles
    skew on the dimension side.
    """
    joined_df = star[FACT]
    for name in dimension_names:
        joined_df = salted_join(
            joined_df,
            star[name],
            DIMENSIONS[name][:1],
            spread_by=FACT_KEYS,
            count_in=star[FACT],
        )
    return joined_df


def composite(star: Star, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Join the fact table to all three dimensions. Fact rows with a null complaint id are dropped.

    ``extra_cols`` lists additional columns from these tables to include in the output.
    """
    # The customer dimension has the largest fan-out. Join it last so that its output is never shuffled.
    return join_dimensions(
        star, "dim_devices", "dim_complaints", "dim_customers"
    ).select(
        "customer_id",
        "device_id",
        *FACT_MEANS,
        "total_complaints",
        "customer_satisfaction",
        "region_name",
        "complaint_type",
        "complaint_id",
        "event_time",
        *extra_cols,
    )


def fanout_audit(star: Star) -> DataFrame:
    """Measure, per customer, how :func:`composite` duplicates or drops fact rows, without building it.

    A fact row's fan-out is the product of one factor per join key. Each key is aggregated out once its factor is
    applied, so only the first join runs at fact grain. It scans the fact table twice, so pass a materialized one.
    """
    metrics = {
        "fact_rows": lit(1),
        "dropped_facts": col("complaint_id").isNull().cast("int"),
        "joined_rows": lit(1),
        "true_complaints": col("total_complaints"),
        "joined_complaints": col("total_complaints"),
    }

    def apply_fanout(
        totals: DataFrame, dimension: str, remaining_keys: list[str]
    ) -> DataFrame:
        join_key = DIMENSIONS[dimension][0]
        factors = star[dimension].groupBy(join_key).agg(count("*").alias("factor"))
        scaled_metrics = {
            name: col(name) * coalesce("factor", lit(0))
            for name in metrics
            if "joined" in name
        }
        return (
            salted_join(
                totals, factors, [join_key], spread_by=remaining_keys, how="left"
            )
            .withColumns(scaled_metrics)
            .groupBy(*remaining_keys)
            .agg(*(F.sum(name).alias(name) for name in metrics))
        )

    per_device = apply_fanout(
        star[FACT].withColumns(metrics), "dim_complaints", ["customer_id", "device_id"]
    )
    per_customer = apply_fanout(materialize(per_device), "dim_devices", ["customer_id"])
    return apply_fanout(materialize(per_customer), "dim_customers", ["customer_id"])


def latest_reading(*columns: str) -> Column:
    """Return an aggregate selecting a group's latest reading (by event time, then reading id) with ``columns``."""
    return F.max(struct("event_time", "reading_id", *columns))


def current_view(silver: DataFrame) -> DataFrame:
    """Return one row per fact with the latest customer satisfaction, device region and its own complaint type.

    A customer's or device's latest reading is also the latest for one of its facts, so readings are scanned once.
    """
    attributes = ("customer_satisfaction", "region_name", "complaint_type")
    fact_df = materialize(
        fact_metrics(silver, latest_reading(*attributes).alias("latest"))
    )
    view_df = fact_df.withColumn("complaint_type", col("latest.complaint_type")).drop(
        "latest"
    )
    for join_key, attribute in (DIMENSIONS["dim_customers"], DIMENSIONS["dim_devices"]):
        latest_df = fact_df.groupBy(join_key).agg(
            F.max("latest")[attribute].alias(attribute)
        )
        view_df = salted_join(
            view_df, latest_df, [join_key], spread_by=FACT_KEYS, count_in=fact_df
        )
    return view_df.select(*FACT_KEYS, *FACT_MEANS, "total_complaints", *attributes)


def device_states(silver: DataFrame) -> DataFrame:
    """Return each device's latest reading, first event time and reading count (batch or streaming)."""
    return (
        silver.groupBy("device_id")
        .agg(
            latest_reading("customer_id", "region_name", "signal_strength").alias(
                "latest"
            ),
            F.min("event_time").alias("first_seen"),
            reading_count(),
        )
        .select(
            "device_id",
            "latest.reading_id",
            "latest.event_time",
            "latest.customer_id",
            "latest.region_name",
            "latest.signal_strength",
            "first_seen",
            "reading_count",
        )
    )


def shared_complaint_ids(silver: DataFrame) -> DataFrame:
    """Find complaint ids used by multiple customers, which cause incorrect matches in :func:`composite`."""
    return (
        silver.dropna(subset=["complaint_id"])
        .groupBy("complaint_id")
        .agg(
            count_distinct("customer_id").alias("customer_count"),
            count_distinct("device_id").alias("device_count"),
            count_distinct("complaint_type").alias("type_count"),
            reading_count(),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .filter("customer_count > 1")
    )
