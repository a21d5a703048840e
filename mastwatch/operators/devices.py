"""Per-device history and time series analysis.

The data is skewed (one device may send a third of all readings), so plain ordered windows per device are avoided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    unix_micros,
    unix_seconds,
)

from mastwatch.functions.health import ANOMALY_LIMITS, AnomalyLimits
from mastwatch.functions.times import DAY, HOUR
from mastwatch.operators.components import BLOCK_LINKS, connected_components
from mastwatch.operators.sequences import (
    ChunkedWindow,
    aggregate_over_key,
    previous_row,
    quantile,
    find_consecutive_runs,
    with_ranks,
)
from mastwatch.operators.skew import salted_join
from mastwatch.session import materialize

_DEVICE_KEYS = ["device_id"]
_EVENT_ORDER = ["event_time", "reading_id"]


def region_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 device dimension with a new version for each change of region."""
    readings = silver.select(
        *_DEVICE_KEYS, *_EVENT_ORDER, "region_name", lit(1).alias("reading_count")
    )
    return find_consecutive_runs(
        readings, _DEVICE_KEYS, _EVENT_ORDER, "region_name", {"reading_count": F.sum}
    ).select(
        "device_id",
        col("run_no").alias("version_no"),
        "region_name",
        col("event_time").alias("valid_from"),
        col("next_start").alias("valid_to"),
        "reading_count",
    )


def outage_episodes(
    silver: DataFrame, min_readings: int = 3, limits: AnomalyLimits = ANOMALY_LIMITS
) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive weak readings per device, with their recovery times."""
    readings = silver.select(
        *_DEVICE_KEYS,
        *_EVENT_ORDER,
        limits.is_weak().alias("is_weak"),
        col("event_time").alias("ended_at"),
        lit(1).alias("reading_count"),
        col("signal_strength").alias("min_signal_strength"),
    )
    aggregations = {
        "ended_at": F.max,
        "reading_count": F.sum,
        "min_signal_strength": F.min,
    }
    return (
        find_consecutive_runs(
            readings, _DEVICE_KEYS, _EVENT_ORDER, "is_weak", aggregations
        )
        .filter(col("is_weak") & (col("reading_count") >= min_readings))
        .select(
            col("reading_id").alias("first_reading_id"),
            "device_id",
            col("event_time").alias("started_at"),
            *aggregations,
            col("next_start").alias("recovered_at"),
        )
    )


def sudden_signal_drops(
    silver: DataFrame, min_drop_db: float = 20.0, max_gap_seconds: int = HOUR
) -> DataFrame:
    """Find readings at least ``min_drop_db`` below the device's previous one and within ``max_gap_seconds`` of it."""
    readings = silver.select(*_DEVICE_KEYS, *_EVENT_ORDER, "signal_strength")
    return (
        ChunkedWindow.of(readings, _DEVICE_KEYS, _EVENT_ORDER)
        .with_columns(previous=previous_row(*_EVENT_ORDER, "signal_strength"))
        .rows.select(
            "reading_id",
            "device_id",
            "event_time",
            col("previous.reading_id").alias("previous_reading_id"),
            (col("previous.signal_strength") - col("signal_strength")).alias("fall_db"),
            (unix_seconds("event_time") - unix_seconds("previous.event_time")).alias(
                "gap_seconds"
            ),
        )
        .filter(
            (col("fall_db") >= min_drop_db) & (col("gap_seconds") <= max_gap_seconds)
        )
    )


def drop_rate_outliers(silver: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Find readings whose call drop rate exceeds their device's ``Q3 + iqr_multiplier * IQR``.

    Devices report on two scales, so no fixed threshold suits all of them. The quartiles are exact.
    """
    readings = silver.select("reading_id", "device_id", "call_drop_rate")
    return (
        with_ranks(readings, _DEVICE_KEYS, ["call_drop_rate", "reading_id"])
        .with_columns(
            q1=aggregate_over_key(F.max, quantile("call_drop_rate", 0.25)),
            q3=aggregate_over_key(F.max, quantile("call_drop_rate", 0.75)),
        )
        .rows.filter(
            col("call_drop_rate") > col("q3") + iqr_multiplier * (col("q3") - col("q1"))
        )
        .select(*readings.columns, "q1", "q3")
    )


def silent_devices(telemetry: DataFrame, geo: DataFrame, days: int = 30) -> DataFrame:
    """Find devices with no messages, valid or invalid, in the ``days`` before the latest arrival overall."""
    last_seen_cols = ("last_telemetry_at", "last_geo_at")
    arrivals = telemetry.select(
        "device_id", col("received_at").alias(last_seen_cols[0])
    ).unionByName(
        geo.select("device_id", col("received_at").alias(last_seen_cols[1])),
        allowMissingColumns=True,
    )
    last_seen_micros = unix_micros(greatest(*last_seen_cols))
    micros_per_day = DAY * 1_000_000
    return (
        arrivals.filter(col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(*(F.max(column).alias(column) for column in last_seen_cols))
        .withColumn(
            "silence", arrivals.agg(F.max(last_seen_micros)).scalar() - last_seen_micros
        )
        .filter(col("silence") > days * micros_per_day)
        .select(
            "device_id",
            *last_seen_cols,
            expr(f"int(silence DIV {micros_per_day})").alias("silent_days"),
        )
    )


def shared_device_groups(
    silver: DataFrame, block_links: int = BLOCK_LINKS
) -> DataFrame:
    """Assign customers to groups connected by shared devices, using the smallest customer id as the group id.

    A device's users are linked only to its owner (the user with the smallest id) rather than pairwise,
    so the edge count is linear in the number of users.
    """
    device_users = materialize(silver.select("device_id", "customer_id").distinct())
    owners = device_users.groupBy("device_id").agg(
        F.min("customer_id").alias("owner"), count("*").alias("users")
    )
    shared_device_users = salted_join(
        device_users,
        owners.filter("users > 1"),
        _DEVICE_KEYS,
        spread_by=["customer_id"],
    )
    edges = shared_device_users.select(
        col("owner").alias("source"), col("customer_id").alias("target")
    )
    components = connected_components(edges, block_links).withColumnRenamed(
        "node", "customer_id"
    )
    # Attribute each device to its owner so that a group's device count is a simple sum.
    members = materialize(
        device_users.select("customer_id", lit(0).alias("devices"))
        .union(owners.select("owner", lit(1)))
        .groupBy("customer_id")
        .agg(F.sum("devices").alias("devices"))
        .join(components, "customer_id", "left")
        .withColumn("component", coalesce("component", "customer_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_customers"),
        F.sum("devices").alias("group_devices"),
    )
    return salted_join(members, groups, ["component"], spread_by=["customer_id"]).drop(
        "component", "devices"
    )
