"""Geospatial signal coverage. Inputs are geo readings from ``quality.clean_geo_readings``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    every,
    explode,
    floor,
    inline,
    lit,
    min_by,
    shiftleft,
    struct,
    unix_micros,
    when,
)

from mastwatch.functions.health import (
    ANOMALY_LIMITS,
    AnomalyLimits,
    means,
    reading_count,
    share_of,
)
from mastwatch.functions.times import DAY, HOUR, period_start
from mastwatch.operators.components import BLOCK_LINKS, connected_components
from mastwatch.operators.sequences import (
    ChunkedWindow,
    last_non_null,
    quantile,
    with_ranks,
)
from mastwatch.operators.skew import salted_join
from mastwatch.session import materialize

_CELL_KEYS = ["cell_y", "cell_x"]
_NEIGHBOUR_OFFSETS = [
    (dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1) if (dy, dx) != (0, 0)
]


def _cell_coordinates(cells_per_degree: Column | int) -> list[Column]:
    column_pairs = zip(("latitude", "longitude"), _CELL_KEYS)
    return [
        floor(col(source) * cells_per_degree).cast("int").alias(name)
        for source, name in column_pairs
    ]


def _explode_to_neighbours(
    cells: DataFrame, offsets: Sequence[tuple[int, int]]
) -> DataFrame:
    """Emit one copy of each row per ``(dy, dx)`` offset, with its cell coordinates shifted accordingly."""
    shifted_cells = [
        struct(
            (col("cell_y") + dy).alias("cell_y"), (col("cell_x") + dx).alias("cell_x")
        )
        for dy, dx in offsets
    ]
    return cells.select(inline(array(*shifted_cells)), *cells.drop(*_CELL_KEYS).columns)


def grid_tiles(
    geo: DataFrame,
    zoom_levels: Sequence[int] = (1, 10, 100),
    limits: AnomalyLimits = ANOMALY_LIMITS,
) -> DataFrame:
    """Aggregate readings, devices and signal per heatmap cell at each zoom level (in cells per degree)."""
    return (
        geo.withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .groupBy("cells_per_degree", *_cell_coordinates(col("cells_per_degree")))
        .agg(
            reading_count(),
            count_distinct("device_id").alias("device_count"),
            *means("signal_strength"),
            count_if(limits.is_weak()).alias("weak_count"),
        )
    )


def city_summary(geo: DataFrame, limits: AnomalyLimits = ANOMALY_LIMITS) -> DataFrame:
    """Compute signal quality and the exact median latitude and longitude per region and city."""
    city_keys = ["region_name", "city"]
    axes = ["latitude", "longitude"]
    readings = materialize(
        geo.select(*city_keys, *axes, "reading_id", "signal_strength")
    )
    # Unpivot to one row per reading and axis so that a single sort ranks both coordinates.
    coordinates = readings.unpivot(
        [*city_keys, "reading_id", "signal_strength"], axes, "axis", "degrees"
    )
    medians = [
        F.max(when(col("axis") == axis, quantile("degrees", 0.5))).alias(
            f"median_{axis}"
        )
        for axis in axes
    ]
    return (
        with_ranks(coordinates, [*city_keys, "axis"], ["degrees", "reading_id"])
        .rows.groupBy(*city_keys)
        .agg(
            F.max("size").alias("reading_count"),
            *means("signal_strength"),
            share_of(limits.is_weak()).alias("weak_share"),
            *medians,
        )
    )


def locate_complaints(
    silver: DataFrame, geo: DataFrame, max_age_seconds: int = DAY
) -> DataFrame:
    """As-of join each reading to its device's latest position, at most ``max_age_seconds`` before its event time.

    Both feeds are unioned into one timeline per device and the latest position is forward-filled,
    so each reading matches at most one position.
    """
    location = struct(
        col("reading_id").alias("geo_reading_id"),
        "latitude",
        "longitude",
        "city",
        "received_at",
    )
    positions = geo.select(
        "device_id",
        col("received_at").alias("at"),
        lit(False).alias("asks"),
        "reading_id",
        location.alias("place"),
    )
    complaints = silver.select(
        "device_id",
        col("event_time").alias("at"),
        lit(True).alias("asks"),
        "reading_id",
        "complaint_type",
    )
    timeline = materialize(
        positions.filter(col("device_id").isNotNull()).unionByName(
            complaints, allowMissingColumns=True
        )
    )
    age_micros = unix_micros("at") - unix_micros("known.received_at")
    return (
        ChunkedWindow.of(timeline, ["device_id"], ["at", "asks", "reading_id"])
        .with_columns(known=last_non_null(col("place")))
        .rows.filter("asks")
        .withColumn(
            "known", when(age_micros <= max_age_seconds * 1_000_000, col("known"))
        )
        .select("reading_id", "device_id", "complaint_type", "known.*")
        .drop("received_at")
    )


def weak_zones(
    geo: DataFrame,
    cells_per_degree: int = 100,
    limits: AnomalyLimits = ANOMALY_LIMITS,
    block_links: int = BLOCK_LINKS,
) -> DataFrame:
    """Assign each cell with mostly weak readings to a zone: an 8-connected component of such cells."""
    weak_cells = materialize(
        geo.groupBy(*_cell_coordinates(cells_per_degree))
        .agg(reading_count(), count_if(limits.is_weak()).alias("weak_count"))
        .filter(col("weak_count") * 2 > col("reading_count"))
        .withColumn("node", shiftleft(col("cell_y").cast("bigint"), 32) + col("cell_x"))
    )
    forward_offsets = [offset for offset in _NEIGHBOUR_OFFSETS if offset > (0, 0)]
    edges = _explode_to_neighbours(
        weak_cells.select(*_CELL_KEYS, col("node").alias("source")), forward_offsets
    ).join(weak_cells.select(*_CELL_KEYS, col("node").alias("target")), _CELL_KEYS)
    components = connected_components(edges, block_links)
    members = weak_cells.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    zones = members.groupBy("component").agg(
        min_by("cell_y", "node").alias("zone_y"),
        min_by("cell_x", "node").alias("zone_x"),
        count("*").alias("zone_cells"),
        F.sum("reading_count").alias("zone_readings"),
    )
    cells = members.select(*_CELL_KEYS, "component")
    return salted_join(
        cells, zones, ["component"], spread_by=_CELL_KEYS, count_in=components
    ).drop("component")


def fill_gaps(
    geo: DataFrame, num_rings: int = 3, cells_per_degree: int = 100
) -> DataFrame:
    """Compute mean signal per measured cell and impute ``num_rings`` rings of surrounding unmeasured cells.

    Each imputed cell gets the mean of its neighbours in the previous ring; ``fill_round`` is its ring number,
    or 0 if measured. Only the last two rings can overlap the next ring's candidates, so each iteration reads
    those instead of the whole grid.
    """
    measured = geo.groupBy(*_cell_coordinates(cells_per_degree)).agg(
        avg("signal_strength").alias("signal_estimate")
    )
    rings = [materialize(measured)]
    for _ in range(num_rings):
        candidates = _explode_to_neighbours(rings[-1], _NEIGHBOUR_OFFSETS)
        for filled_ring in rings[-2:]:
            candidates = candidates.union(
                filled_ring.withColumn("signal_estimate", lit(None))
            )
        is_unfilled = every(col("signal_estimate").isNotNull())
        ring = candidates.groupBy(*_CELL_KEYS).agg(
            when(is_unfilled, avg("signal_estimate")).alias("signal_estimate")
        )
        rings.append(materialize(ring.filter(col("signal_estimate").isNotNull())))
    return reduce(
        DataFrame.union,
        (ring.withColumn("fill_round", lit(index)) for index, ring in enumerate(rings)),
    )


def crosscheck_signal(silver: DataFrame, geo: DataFrame) -> DataFrame:
    """Compare reading counts and mean signal for each device and hour present in both feeds.

    Supports batch and streaming. The feeds are unioned and aggregated instead of joined, which avoids
    pairing individual readings and limits streaming state to one entry per device and hour.
    """
    feeds = {"telemetry": (silver, "event_time"), "geo": (geo, "received_at")}
    telemetry_signal, geo_signal = (
        df.select(
            "device_id",
            period_start(time_col, HOUR).alias("hour_start"),
            col("signal_strength").alias(feed),
        )
        for feed, (df, time_col) in feeds.items()
    )
    return (
        telemetry_signal.unionByName(geo_signal, allowMissingColumns=True)
        .groupBy("device_id", "hour_start")
        .agg(
            count("telemetry").alias("telemetry_count"),
            avg("telemetry").alias("telemetry_avg_signal"),
            count("geo").alias("geo_count"),
            avg("geo").alias("geo_avg_signal"),
        )
        .filter("telemetry_count > 0 AND geo_count > 0")
    )
