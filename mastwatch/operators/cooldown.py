"""Alerting with a cooldown: after an alert, a device's anomalies are suppressed and counted until it expires.

Whether a reading triggers an alert depends on the previous alert, which no window function can express.
Instead, each device's arrivals are sorted and a binary search finds each successive alert. Hot devices with
too many arrivals for one task are first pruned in parallel.

Pruning splits time into periods of one cooldown, and each period into bands. An alert's cooldown expires in
the same band of the next period. The next alert is therefore either the first arrival in that band after
expiry, or the first arrival of a later band. Each band can thus compute its candidate alerts independently,
and the number of candidates depends on the time range rather than on the number of readings.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    least,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from mastwatch.functions.times import HOUR
from mastwatch.operators.skew import find_hot_keys, key_struct

_MAX_BANDS = 256
_ALERT_SCHEMA = (
    "device_id string, is_new boolean, micros bigint, reading_id bigint, "
    "suppressed_before bigint, suppressed_since bigint, is_latest boolean"
)


def raise_alerts(
    anomalies: DataFrame, latest_alerts: DataFrame, cooldown_seconds: int = HOUR
) -> DataFrame:
    """Generate alerts for new ``anomalies``, resuming from each device's state in ``latest_alerts``.

    Alerts have ``device_id``, ``reading_id``, ``alerted_at`` and ``suppressed_since``. The result adds
    ``suppressed_before``, ``is_new`` for alerts raised by this call, and ``is_latest`` for alerts that
    the next call resumes from. ``anomalies`` is scanned twice.
    """
    cooldown_micros = cooldown_seconds * 1_000_000
    arrivals = (
        anomalies.groupBy("device_id", unix_micros("received_at").alias("micros"))
        .agg(F.min("reading_id").alias("reading_id"), count("*").alias("readings"))
        .select(
            "device_id", lit(True).alias("is_new"), "micros", "reading_id", "readings"
        )
        .union(
            latest_alerts.select(
                "device_id",
                lit(False),
                unix_micros("alerted_at"),
                "reading_id",
                col("suppressed_since") + 1,
            )
        )
    )
    hot_keys = find_hot_keys(anomalies, ["device_id"])
    if hot_keys is not None:
        arrivals = _prune_hot_device_arrivals(arrivals, hot_keys.table, cooldown_micros)
    alerts = _partition_and_sort(arrivals, ["device_id"]).mapInArrow(
        lambda batches: _iter_alerts(batches, cooldown_micros), _ALERT_SCHEMA
    )
    return alerts.withColumn("alerted_at", timestamp_micros("micros")).drop("micros")


def _prune_hot_device_arrivals(
    arrivals: DataFrame, hot_devices: DataFrame, cooldown_micros: int
) -> DataFrame:
    joined = arrivals.join(
        broadcast(hot_devices), key_struct(["device_id"]) == col("hot_key"), "left"
    )
    band = floor(
        pmod("micros", lit(cooldown_micros))
        * least("pieces", lit(_MAX_BANDS))
        / cooldown_micros
    )
    hot_arrivals = joined.filter("pieces IS NOT NULL").select(
        *arrivals.columns, band.alias("band")
    )
    keys = ["device_id", "band"]
    pruned = _partition_and_sort(hot_arrivals, keys).mapInArrow(
        lambda batches: _iter_alert_candidates(batches, keys, cooldown_micros, True),
        hot_arrivals.schema,
    )
    return (
        joined.filter("pieces IS NULL")
        .select(*arrivals.columns)
        .union(pruned.drop("band"))
    )


def _partition_and_sort(arrivals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` and sort each key's rows: the stored alert first, then new arrivals by time."""
    return arrivals.repartition(*keys).sortWithinPartitions(*keys, "is_new", "micros")


def _is_first_in_key(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changes = [
        pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return np.append(True, np.any(key_changes, axis=0))


def _iter_alert_candidates(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    cooldown_micros: int,
    seed_every_period: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield candidate alerts by repeatedly skipping to the first arrival after the cooldown expires.

    The search is seeded with each key's first arrival, or its first in each period if ``seed_every_period`` is set.
    A candidate accumulates the ``readings`` of the arrivals dropped after it, and is buffered across batches
    until its cooldown expires.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        is_seed = _is_first_in_key(rows, keys)
        micros = rows["micros"].to_numpy()
        # Clamp arrivals that predate the stored alert to its timestamp.
        micros = np.maximum(micros, micros[is_seed][np.cumsum(is_seed) - 1])
        # Build a monotonic timeline with a full cooldown between keys, so one binary search covers all keys.
        timeline = np.cumsum(
            np.where(
                is_seed,
                cooldown_micros,
                np.diff(micros, prepend=0).clip(0, cooldown_micros),
            )
        )
        next_indices = np.searchsorted(timeline, timeline + cooldown_micros)
        if seed_every_period:
            is_seed |= np.diff(micros // cooldown_micros, prepend=0) != 0
        is_seed[: len(rows) - len(batch)] = True

        is_reachable = np.append(is_seed, True)
        jump_table = np.append(next_indices, len(rows))
        while not is_reachable[jump_table[is_reachable]].all():
            is_reachable[jump_table[is_reachable]] = True
            jump_table = jump_table[jump_table]
        candidate_indices = np.flatnonzero(is_reachable[:-1])
        reading_counts = pa.array(
            np.add.reduceat(rows["readings"].to_numpy(), candidate_indices)
        )
        column_index = rows.schema.get_field_index("readings")
        candidates = rows.take(candidate_indices).set_column(
            column_index, rows.field(column_index), reading_counts
        )
        num_finalized = int((next_indices[candidate_indices] < len(rows)).sum())
        yield candidates[:num_finalized]
        pending = [candidates[num_finalized:]]
    yield from pending


def _iter_alerts(
    batches: Iterator[pa.RecordBatch], cooldown_micros: int
) -> Iterator[pa.RecordBatch]:
    """Yield alerts from sorted arrivals, buffering the last alert until its ``is_latest`` flag is known."""

    def build_output(
        alerts: pa.RecordBatch, suppressed_before: np.ndarray, is_latest: Sequence[bool]
    ) -> pa.RecordBatch:
        columns = {
            name: alerts[name]
            for name in ("device_id", "is_new", "micros", "reading_id")
        }
        counts = {
            "suppressed_before": suppressed_before,
            "suppressed_since": pc.subtract(alerts["readings"], 1),
        }
        return pa.record_batch({**columns, **counts, "is_latest": is_latest})

    pending, suppressed_before = [], np.zeros(1, np.int64)
    for candidates in filter(
        len, _iter_alert_candidates(batches, ["device_id"], cooldown_micros, False)
    ):
        alerts = pa.concat_batches([*pending, candidates])
        is_latest = _is_first_in_key(alerts, ["device_id"])[1:]
        suppressed_before = np.append(
            suppressed_before[-1],
            np.where(is_latest, 0, alerts["readings"].to_numpy()[:-1] - 1),
        )
        yield build_output(alerts[:-1], suppressed_before[:-1], is_latest)
        pending = [alerts[-1:]]
    yield from (
        build_output(alert, suppressed_before[-1:], [True]) for alert in pending
    )
