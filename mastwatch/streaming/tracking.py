"""Jobs that track devices, customers and duplicates in a stream of silver readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.types import StructType

from mastwatch.catalog import SILVER_UPSTREAM
from mastwatch.operators import kpis, sketches, star
from mastwatch.schemas import TELEMETRY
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

# Devices buffer a reading for up to this long before they send it.
MAX_DELAY_SECONDS = 100_000
CUSTOMER_COUNTERS = 2_000

DISTINCT_READINGS = TableSpec(
    "distinct_readings",
    "silver",
    "Each reading once, however often it was resent.",
    upstream=SILVER_UPSTREAM,
)
DEVICE_STATE = TableSpec(
    "device_state",
    "gold",
    "Each device's latest reading.",
    keys=("device_id",),
    upstream=SILVER_UPSTREAM,
)
CLOSED_DAILY_SIGNAL = TableSpec(
    "closed_daily_signal",
    "gold",
    "Final mean signal per day and customer.",
    upstream=SILVER_UPSTREAM,
)
OFF_TIME_READINGS = TableSpec(
    "off_time_readings",
    "silver",
    "Readings that came too late or ahead of their time.",
    upstream=SILVER_UPSTREAM,
)
FREQUENT_CUSTOMERS = TableSpec(
    "frequent_customers",
    None,
    "Who sends the most readings.",
    keys=("scope",),
    upstream=SILVER_UPSTREAM,
)


def resend_filter_job(silver: DataFrame, warehouse: Warehouse) -> StreamingJob:
    """Deduplicate readings on all ten telemetry fields and append them to ``distinct_readings``."""
    telemetry_df = silver.select(*TELEMETRY.columns)
    return StreamingJob(
        warehouse.spark,
        [append_distinct_rows(telemetry_df, warehouse, DISTINCT_READINGS)],
    )


def device_state_job(silver: DataFrame, warehouse: Warehouse) -> StreamingJob:
    """Upsert one row per device into ``device_state``. Late readings are counted but never overwrite newer ones."""
    return StreamingJob(
        warehouse.spark,
        [upsert_groups(star.device_states(silver), warehouse, DEVICE_STATE)],
    )


def closed_days_job(
    silver: DataFrame, warehouse: Warehouse, max_delay_seconds: int = MAX_DELAY_SECONDS
) -> StreamingJob:
    """Append each daily window to ``closed_daily_signal`` once the watermark passes it, and evict its state.

    Readings that are too late or future-dated go to ``off_time_readings`` before watermarking, so clock skew
    on one device cannot close a window early. Micro-batches must be in arrival order.
    """
    delay_micros = unix_micros("received_at") - unix_micros("event_time")
    is_on_time = delay_micros.between(0, max_delay_seconds * 1_000_000)
    on_time_df = silver.filter(is_on_time).withWatermark(
        "event_time", f"{max_delay_seconds} seconds"
    )
    daily_flow = append_rows(
        kpis.signal_trend(on_time_df).drop("window_end"), warehouse, CLOSED_DAILY_SIGNAL
    )
    quarantine_flow = append_rows(
        silver.filter(~is_on_time), warehouse, OFF_TIME_READINGS
    )
    return StreamingJob(warehouse.spark, [daily_flow, quarantine_flow])


def frequent_customers_job(
    silver: DataFrame, warehouse: Warehouse, counters: int = CUSTOMER_COUNTERS
) -> StreamingJob:
    """Maintain a heavy-hitters sketch of at most ``counters`` customers in ``frequent_customers``."""
    schema = StructType.fromDDL(f"{sketches.FREQUENT_CUSTOMERS_SCHEMA}, scope string")
    sketch_table = get_state_table(warehouse, FREQUENT_CUSTOMERS, schema)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        # All rows share one key, so the upsert replaces the entire sketch.
        scope_key = {"scope": lit("network")}
        with batch.unmerged(
            sketches.summarise_customers(batch_df, counters).withColumns(scope_key),
            sketch_table,
        ) as (pending_df, state_df):
            batch.save(
                sketches.merge_summaries(
                    state_df.unionByName(pending_df), counters
                ).withColumns(scope_key),
                sketch_table,
            )

    return StreamingJob(
        warehouse.spark,
        [foreach_batch(silver.select("customer_id"), sketch_table, write_batch)],
    )


def read_heavy_customers(
    warehouse: Warehouse, min_share: float = 0.01, counters: int = CUSTOMER_COUNTERS
) -> DataFrame:
    """Return customers with approximately ``min_share`` or more of all readings, with no false negatives."""
    return sketches.heavy_customers(
        warehouse.read(FREQUENT_CUSTOMERS.name).drop("scope"), min_share, counters
    )
