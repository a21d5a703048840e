"""Anomaly flagging, complaint triage and incident sessionization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_seconds

from mastwatch.functions.health import (
    ANOMALY_LIMITS,
    TRIAGE_LIMITS,
    AnomalyLimits,
    TriageLimits,
)
from mastwatch.functions.times import period_number

INCIDENT_GAP_SECONDS = 1_800


def flag_anomalies(
    silver: DataFrame, limits: AnomalyLimits = ANOMALY_LIMITS
) -> DataFrame:
    """Return anomalous readings with ``weak_signal`` and ``high_drop_rate`` flags. Supports batch and streaming."""
    flags = {"weak_signal": limits.is_weak(), "high_drop_rate": limits.drops_calls()}
    return silver.filter(limits.is_anomalous()).withColumns(flags)


def triage_complaints(
    silver: DataFrame, limits: TriageLimits = TRIAGE_LIMITS
) -> DataFrame:
    """Infer ``likely_complaint`` from the measures and set ``agrees`` if it matches the reported type."""
    suggested = silver.withColumn("likely_complaint", limits.likely_complaint())
    return suggested.withColumn(
        "agrees", col("likely_complaint") == col("complaint_type")
    )


def incident_fragments(
    anomalies: DataFrame, gap_seconds: int = INCIDENT_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate anomalous readings by device and time bucket of ``gap_seconds``.

    Readings in the same bucket always belong to the same incident. Each device produces at most one row
    per bucket, regardless of its volume.
    """
    fragments = anomalies.select(
        "device_id",
        col("event_time").alias("started_at"),
        col("event_time").alias("ended_at"),
        lit(1).alias("reading_count"),
        col("signal_strength").alias("min_signal_strength"),
        col("call_drop_rate").alias("max_call_drop_rate"),
    )
    return _aggregate_fragments(fragments, period_number("started_at", gap_seconds))


def merge_incidents(
    fragments: DataFrame, gap_seconds: int = INCIDENT_GAP_SECONDS
) -> DataFrame:
    """Merge each device's fragments or existing incidents that overlap or are at most ``gap_seconds`` apart."""
    device_window = Window.partitionBy("device_id").orderBy("started_at", "ended_at")
    previous_max_end = F.max("ended_at").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_incident = (
        unix_seconds("started_at") - unix_seconds(previous_max_end) > gap_seconds
    )
    return _aggregate_fragments(
        fragments.withColumn("after_gap", is_new_incident),
        count_if("after_gap").over(device_window),
    )


def _aggregate_fragments(fragments: DataFrame, group_key: Column) -> DataFrame:
    return (
        fragments.withColumn("part", group_key)
        .groupBy("device_id", "part")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("reading_count").alias("reading_count"),
            F.min("min_signal_strength").alias("min_signal_strength"),
            F.max("max_call_drop_rate").alias("max_call_drop_rate"),
        )
        .drop("part")
    )
