"""Jobs that monitor a stream of silver readings for network anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from mastwatch.catalog import SILVER_UPSTREAM
from mastwatch.functions.health import ANOMALY_LIMITS, AnomalyLimits
from mastwatch.functions.times import HOUR
from mastwatch.operators import anomalies, coverage, network
from mastwatch.operators.cooldown import raise_alerts
from mastwatch.operators.quality import GEO_RULES, filter_valid_rows
from mastwatch.session import cached
from mastwatch.sources.tables import TableSpec
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming.runtime import StreamingJob
from mastwatch.streaming.sinks import (
    MicroBatch,
    append_distinct_rows,
    append_rows,
    foreach_batch,
    get_state_table,
    upsert_groups,
)

ANOMALIES = TableSpec(
    "anomalies",
    "gold",
    "Readings with weak signal or a high drop rate.",
    upstream=SILVER_UPSTREAM,
)
REGION_HEALTH = TableSpec(
    "region_health",
    "gold",
    "Each region's last hour, every quarter of an hour.",
    keys=("window_start", "region_name"),
    bucket_by=("window_start",),
    upstream=SILVER_UPSTREAM,
)
INCIDENTS = TableSpec(
    "incidents",
    "gold",
    "Each device's anomaly bursts.",
    keys=("device_id",),
    upstream=SILVER_UPSTREAM,
)
ALERTS = TableSpec(
    "alerts",
    "gold",
    "Anomalies outside the quiet time of an earlier alert.",
    upstream=SILVER_UPSTREAM,
)
LATEST_ALERTS = TableSpec(
    "latest_alerts",
    None,
    "Each device's latest alert.",
    keys=("device_id",),
    upstream=(ALERTS.name,),
)
GEO_SIGNALS = TableSpec(
    "geo_signals", "silver", "The signal of each usable geo reading, once."
)
SIGNAL_CROSSCHECK = TableSpec(
    "signal_crosscheck",
    "gold",
    "The signal that telemetry and the geo feed report for the same device and hour.",
    keys=("device_id", "hour_start"),
    bucket_by=("hour_start",),
    upstream=(*SILVER_UPSTREAM, GEO_SIGNALS.name),
)

_ALERT_COLUMNS = "reading_id bigint, device_id string, alerted_at timestamp"


def anomaly_job(
    silver: DataFrame, warehouse: Warehouse, limits: AnomalyLimits = ANOMALY_LIMITS
) -> StreamingJob:
    """Append each anomalous reading, with its two anomaly flags, to ``anomalies``."""
    flagged_df = anomalies.flag_anomalies(silver, limits).select(
        "reading_id",
        "device_id",
        "region_name",
        "event_time",
        "weak_signal",
        "high_drop_rate",
    )
    return StreamingJob(
        warehouse.spark, [append_rows(flagged_df, warehouse, ANOMALIES)]
    )


def region_health_job(
    silver: DataFrame, warehouse: Warehouse, limits: AnomalyLimits = ANOMALY_LIMITS
) -> StreamingJob:
    """Incrementally update ``region_health``. A late reading updates the four sliding windows it falls in."""
    health_df = network.sliding_health(silver, limits=limits)
    return StreamingJob(
        warehouse.spark, [upsert_groups(health_df, warehouse, REGION_HEALTH)]
    )


def incident_job(
    silver: DataFrame,
    warehouse: Warehouse,
    gap_seconds: int = anomalies.INCIDENT_GAP_SECONDS,
    limits: AnomalyLimits = ANOMALY_LIMITS,
) -> StreamingJob:
    """Incrementally update ``incidents``. A late reading may extend an incident or merge two into one.

    Spark's session windows must either drop late data or emit all sessions after every batch. Instead, each
    batch is merged with the existing incidents for its devices, and those devices' rows are replaced.
    """
    anomalous_df = silver.filter(limits.is_anomalous())
    incidents_table = get_state_table(
        warehouse, INCIDENTS, anomalies.incident_fragments(anomalous_df).schema
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with batch.unmerged(
            anomalies.incident_fragments(batch_df, gap_seconds), incidents_table
        ) as (pending_df, state_df):
            batch.save(
                anomalies.merge_incidents(
                    state_df.unionByName(pending_df), gap_seconds
                ),
                incidents_table,
            )

    measures_df = anomalous_df.select(
        "device_id", "event_time", "signal_strength", "call_drop_rate"
    )
    return StreamingJob(
        warehouse.spark, [foreach_batch(measures_df, incidents_table, write_batch)]
    )


def alert_job(
    silver: DataFrame,
    warehouse: Warehouse,
    quiet_seconds: int = HOUR,
    limits: AnomalyLimits = ANOMALY_LIMITS,
) -> StreamingJob:
    """Append anomalies to ``alerts`` with a per-device cooldown of ``quiet_seconds``, measured in arrival time.

    Micro-batches must be in arrival order; a reading that predates its device's latest alert is
    counted as suppressed. Rows within a micro-batch can be in any order.
    """
    alerts_table = warehouse.define(
        ALERTS, StructType.fromDDL(f"{_ALERT_COLUMNS}, suppressed_before bigint")
    )
    state_table = get_state_table(
        warehouse,
        LATEST_ALERTS,
        StructType.fromDDL(f"{_ALERT_COLUMNS}, suppressed_since bigint"),
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with (
            batch.unmerged(batch_df, state_table) as (pending_df, state_df),
            cached(raise_alerts(pending_df, state_df, quiet_seconds)) as alerts_df,
        ):
            batch.append(
                alerts_df.filter("is_new").select(alerts_table.stored().columns),
                alerts_table,
            )
            batch.save(
                alerts_df.filter("is_latest").select(state_df.columns), state_table
            )

    anomalous_df = silver.filter(limits.is_anomalous()).select(
        "device_id", "reading_id", "received_at"
    )
    return StreamingJob(
        warehouse.spark, [foreach_batch(anomalous_df, state_table, write_batch)]
    )


def signal_crosscheck_job(
    silver: DataFrame, geo_df: DataFrame, warehouse: Warehouse
) -> StreamingJob:
    """Incrementally update ``signal_crosscheck`` from silver telemetry and the raw, at-least-once geo feed."""
    signals_df = filter_valid_rows(geo_df, GEO_RULES).select(
        "reading_id", "received_at", "device_id", "signal_strength"
    )
    dedup_flow = append_distinct_rows(
        signals_df.filter("device_id IS NOT NULL"), warehouse, GEO_SIGNALS
    )
    crosscheck_df = coverage.crosscheck_signal(
        silver, warehouse.stream(GEO_SIGNALS.name)
    )
    return StreamingJob(
        warehouse.spark,
        [dedup_flow],
        [upsert_groups(crosscheck_df, warehouse, SIGNAL_CROSSCHECK)],
    )
