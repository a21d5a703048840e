"""Boundary tests for the device, network and coverage plans, with hand-computed expected results."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from mastwatch.plans import coverage, devices, kpis, network
from mastwatch.sources.datasets import DATASET_SCHEMAS
from tests.builders import (
    make_arrow_table,
    timestamp_at,
    make_geo_reading,
    make_reading,
    collect_dicts,
    values,
    make_weak_signal_reading,
)

HOUR, DAY = 3_600, 86_400


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan, telemetry=(), geo=()):
        for name, rows in (("telemetry_readings", telemetry), ("geo_readings", geo)):
            pq.write_table(
                make_arrow_table(list(rows)[::-1], DATASET_SCHEMAS[name]),
                tmp_path / f"{name}.parquet",
            )
        return plan(spark, str(tmp_path))

    return run_plan


def make_reading_in_cell(y: int, x: int, signal: float = -110.0, **fields) -> dict:
    return make_geo_reading(
        latitude=(y + 0.5) / 100,
        longitude=(x + 0.5) / 100,
        signal_strength=signal,
        **fields,
    )


def test_signal_trend_is_sorted_by_day(run):
    rows = [
        make_reading(day * 7 % 30 * DAY, customer_id=str(day % 4)) for day in range(30)
    ]
    assert [
        row["window_start"]
        for row in collect_dicts(run(kpis.signal_strength_trend, rows))
    ] == [timestamp_at(day * DAY) for day in range(30)]


def test_outage_requires_three_readings_strictly_below_threshold_regardless_of_gaps(
    run,
):
    signals = [-101, -101, -100, -101, -115, -102, -80, -103, -104, -105]
    rows = [
        make_reading(day * DAY, signal_strength=float(signal))
        for day, signal in enumerate(signals)
    ]
    episodes = values(
        run(devices.device_outage_episodes, rows),
        "started_at",
        "min_signal_strength",
        "recovered_at",
    )
    assert episodes == [
        (timestamp_at(3 * DAY), -115, timestamp_at(6 * DAY)),
        (timestamp_at(7 * DAY), -105, None),
    ]


def test_sudden_drop_thresholds_are_inclusive(run):
    readings = [
        (0, -60),
        (HOUR, -80),
        (2 * HOUR + 1, -100),
        (3 * HOUR, -119.5),
        (4 * HOUR, -60),
        (4 * HOUR, -90),
    ]
    rows = [
        make_reading(seconds, signal_strength=float(signal))
        for seconds, signal in readings
    ]
    assert values(run(devices.sudden_signal_drops, rows), "fall_db", "gap_seconds") == [
        (20, HOUR),
        (30, 0),
    ]


def test_returning_to_region_creates_new_history_version(run):
    visits = [(0, "East"), (5, "East"), (9, "West"), (9, "East")]
    rows = [make_reading(seconds, region_name=name) for seconds, name in visits]
    assert [
        row[1:] for row in values(run(devices.device_region_history, rows), "*")
    ] == [
        (1, "East", timestamp_at(0), timestamp_at(9), 2),
        (2, "West", timestamp_at(9), timestamp_at(9), 1),
        (3, "East", timestamp_at(9), None, 1),
    ]


def test_outlier_is_strictly_above_per_device_iqr_fence(run):
    rates_by_device = {
        "on the fence": [1, 2, 3, 6],
        "beyond": [1, 2, 3, 6.5],
        "alone": [10],
    }
    rows = [
        make_reading(device_id=device_id, call_drop_rate=float(rate))
        for device_id, rates in rates_by_device.items()
        for rate in rates
    ]
    assert [
        row[1:] for row in values(run(devices.device_drop_rate_outliers, rows), "*")
    ] == [("beyond", 6.5, 1, 3)]


def test_silent_device_is_inactive_over_thirty_days_on_both_feeds(run):
    last_seen = {"just in time": 0, "silent": -1, "only on the map": -9 * DAY}
    rows = [
        make_reading(seconds, delay=0, device_id=device_id, signal_strength=None)
        for device_id, seconds in last_seen.items()
    ]
    geo = [
        make_geo_reading(DAY, device_id="only on the map"),
        make_geo_reading(30 * DAY, device_id=None),
    ]
    assert values(run(devices.silent_devices, rows, geo), "*") == [
        ("silent", timestamp_at(-1), None, 30)
    ]


def test_regional_outage_requires_two_devices_and_majority_in_consecutive_hours(run):
    devices_by_hour = {
        0: ("ab", "c"),
        1: ("acc", ""),
        3: ("ab", ""),
        4: ("ab", "cd"),
        5: ("aa", ""),
    }
    rows = [
        make_weak_signal_reading(hour * HOUR, device_id=device_id)
        for hour, (weak_ids, _) in devices_by_hour.items()
        for device_id in weak_ids
    ]
    rows += [
        make_reading(hour * HOUR, device_id=device_id)
        for hour, (_, healthy_ids) in devices_by_hour.items()
        for device_id in healthy_ids
    ]
    assert values(run(network.regional_outage_periods, rows), "*") == [
        ("East", timestamp_at(0), timestamp_at(2 * HOUR), 5, 3, 1),
        ("East", timestamp_at(3 * HOUR), timestamp_at(4 * HOUR), 2, 2, 1),
    ]


def test_worst_devices_break_ties_by_reading_count_then_code_point(run):
    rows = [
        make_weak_signal_reading(device_id=device_id) for device_id in "zzabcdefghiZ"
    ] + [make_reading(device_id=device_id) for device_id in "aA"]
    ranked = values(
        run(network.worst_devices_per_region, rows), "device_rank", "device_id"
    )
    assert ranked == list(enumerate("zZbcdefghi", 1))


def test_complaint_joins_latest_position_within_past_day(run):
    geo = [
        make_geo_reading(0, city="lost the tie"),
        make_geo_reading(0, city="here"),
        make_geo_reading(5, latitude=91.0),
    ]
    rows = [make_reading(seconds) for seconds in (-1, 0, DAY, DAY + 1)]
    located = values(run(coverage.complaints_located, rows, geo), "reading_id", "city")
    assert [city for _, city in located] == [None, "here", "here", None]


def test_zones_connect_diagonally_but_not_through_half_weak_cells(run):
    duplicate = make_reading_in_cell(1, 1)
    geo = [
        make_reading_in_cell(-1, -1),
        make_reading_in_cell(0, 0),
        make_reading_in_cell(0, 0),
        make_reading_in_cell(0, 0, -100.0),
        make_reading_in_cell(2, 2),
    ]
    zones_df = run(
        coverage.weak_coverage_zones,
        geo=[*geo, duplicate, duplicate, make_reading_in_cell(1, 1, -100.0)],
    )
    assert values(zones_df, "*") == [
        (-1, -1, -1, -1, 2, 4),
        (0, 0, -1, -1, 2, 4),
        (2, 2, 2, 2, 1, 1),
    ]


def test_gap_fill_runs_three_rounds_using_only_earlier_rounds(run):
    filled_df = run(
        coverage.heatmap_gap_fill,
        geo=[make_reading_in_cell(0, 0, -60.0), make_reading_in_cell(0, 4, -100.0)],
    )
    assert filled_df.count() == 7 * 11
    eastward_cells_df = filled_df.filter("cell_y = 0 AND cell_x >= 0")
    estimates = [
        cell[1:]
        for cell in values(eastward_cells_df, "cell_x", "signal_estimate", "fill_round")
    ]
    assert estimates == [
        (-60, 0),
        (-60, 1),
        (-80, 2),
        (-100, 1),
        (-100, 0),
        (-100, 1),
        (-100, 2),
        (-100, 3),
    ]


def test_tiles_floor_coordinates_and_count_only_non_null_devices(run):
    tiles_df = run(
        coverage.heatmap_grid_tiles,
        geo=[
            make_reading_in_cell(-1, 19),
            make_reading_in_cell(-1, 19, -100.0, device_id=None),
        ],
    )
    assert values(tiles_df, "*") == [
        (zoom, -1, x, 2, 1, -105, 1) for zoom, x in ((1, 0), (10, 1), (100, 19))
    ]
