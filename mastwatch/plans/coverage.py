"""Geospatial signal coverage plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch.operators import coverage
from mastwatch.plans.inputs import read_valid_geo_readings, read_valid_readings
from mastwatch.plans.sql_parts import VALID_GEO_CTE, VALID_CTE

_CELLS = f"""{VALID_GEO_CTE},
cells AS (
    SELECT CAST(floor(latitude * 100) AS INT) AS cell_y, CAST(floor(longitude * 100) AS INT) AS cell_x,
        count(*) AS readings, count(*) FILTER (signal_strength < -100) AS weak_readings,
        avg(signal_strength) AS signal_estimate
    FROM mapped GROUP BY ALL)"""
_AROUND = """cell_y + unnest([-1, -1, -1, 0, 0, 1, 1, 1]) AS cell_y,
    cell_x + unnest([-1, 0, 1, -1, 1, -1, 0, 1]) AS cell_x"""


def heatmap_grid_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin geo readings into heatmap cells at three zoom levels."""
    return coverage.grid_tiles(read_valid_geo_readings(spark, data_dir))


HEATMAP_GRID_TILES_SQL = f"""
WITH {VALID_GEO_CTE}
SELECT cells_per_degree, CAST(floor(latitude * cells_per_degree) AS INT) AS cell_y,
    CAST(floor(longitude * cells_per_degree) AS INT) AS cell_x, count(*) AS reading_count,
    count(DISTINCT device_id) AS device_count, avg(signal_strength) AS avg_signal_strength,
    count(*) FILTER (signal_strength < -100) AS weak_count
FROM (SELECT *, unnest([1, 10, 100]) AS cells_per_degree FROM mapped) GROUP BY ALL"""


def city_signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate signal quality per city, using median coordinates for a position that is robust to outliers."""
    return coverage.city_summary(read_valid_geo_readings(spark, data_dir))


CITY_SIGNAL_SUMMARY_SQL = f"""
WITH {VALID_GEO_CTE}
SELECT region_name, city, count(*) AS reading_count, avg(signal_strength) AS avg_signal_strength,
    avg(CAST(signal_strength < -100 AS INT)) AS weak_share,
    list_sort(list(latitude))[(count(*) + 1) // 2] AS median_latitude,
    list_sort(list(longitude))[(count(*) + 1) // 2] AS median_longitude
FROM mapped GROUP BY ALL"""


def complaints_located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each complaint to its device's last known position as of the event time."""
    return coverage.locate_complaints(
        read_valid_readings(spark, data_dir), read_valid_geo_readings(spark, data_dir)
    )


COMPLAINTS_LOCATED_SQL = f"""
WITH {VALID_CTE}, {VALID_GEO_CTE}
SELECT valid.reading_id, valid.device_id, complaint_type, mapped.reading_id AS geo_reading_id,
    latitude, longitude, city
FROM valid LEFT JOIN mapped ON mapped.device_id = valid.device_id
    AND mapped.received_at BETWEEN event_time - INTERVAL 1 DAY AND event_time
QUALIFY 1 = row_number() OVER (
    PARTITION BY valid.reading_id ORDER BY mapped.received_at DESC, mapped.reading_id DESC)"""


def weak_coverage_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent weak-signal heatmap cells into contiguous zones (connected components)."""
    return coverage.weak_zones(read_valid_geo_readings(spark, data_dir))


WEAK_COVERAGE_ZONES_SQL = f"""
WITH RECURSIVE {_CELLS},
weak AS (SELECT * FROM cells WHERE weak_readings * 2 > readings),
reached(cell_y, cell_x, origin) AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] FROM weak
    UNION
    SELECT cell_y, cell_x, origin FROM (SELECT {_AROUND}, origin FROM reached) JOIN weak USING (cell_y, cell_x)
    WHERE [cell_y, cell_x] > origin),
members AS (SELECT cell_y, cell_x, min(origin) AS origin FROM reached GROUP BY ALL)
SELECT cell_y, cell_x, origin[1] AS zone_y, origin[2] AS zone_x,
    count(*) OVER (PARTITION BY origin) AS zone_cells,
    CAST(sum(readings) OVER (PARTITION BY origin) AS BIGINT) AS zone_readings
FROM members JOIN weak USING (cell_y, cell_x)"""


def heatmap_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measured heatmap cells plus three surrounding rings of cells interpolated from their neighbours."""
    return coverage.fill_gaps(read_valid_geo_readings(spark, data_dir))


_FILLED_RINGS = ",".join(f"""
filled_{ring} AS (
    SELECT * FROM filled_{ring - 1}
    UNION ALL
    SELECT cell_y, cell_x, avg(signal_estimate), {ring}
    FROM (SELECT {_AROUND}, signal_estimate FROM filled_{ring - 1})
        ANTI JOIN filled_{ring - 1} USING (cell_y, cell_x)
    GROUP BY cell_y, cell_x)""" for ring in (1, 2, 3))
HEATMAP_GAP_FILL_SQL = f"""
WITH {_CELLS},
filled_0 AS (SELECT cell_y, cell_x, signal_estimate, 0 AS fill_round FROM cells), {_FILLED_RINGS}
SELECT * FROM filled_3"""
