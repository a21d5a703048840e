"""Boundary and out-of-range rows to add to the sample datasets.

All rows, including the deliberately corrupted payloads, are synthetic test data.
"""

from __future__ import annotations

from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from mastwatch.schemas import GEO, TELEMETRY
from mastwatch.sources.datasets import DATASET_SCHEMAS
from tests.builders import (
    make_geo_reading,
    message,
    make_payload,
    make_reading,
    make_weak_signal_reading,
)

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "east",
    "007",
    "a/b=c%20",
    "__HIVE_DEFAULT_PARTITION__",
    '"\\\n\t',
    "é" * 300,
    "～",
    "📶",
]
INVALID_TIMESTAMPS = [
    "",
    "2024-02-30 10:00:00",
    "2023-02-29 10:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05 23:59:60",
    "2024-1-5 1:02:03",
    "2024-01-05T10:00:00",
    "2024-01-05 10:00:00.5",
    "2024-01-05 10:00:00\n",
    " 2024-01-05 10:00:00",
    "0000-01-01 00:00:00",
    "２０２４-01-05 10:00:00",
]
EDGE_CASE_TIMESTAMPS = [
    "2024-02-29 23:59:59",
    "2024-03-10 02:30:00",
    "1969-12-31 23:59:59",
    "1500-03-01 00:00:00",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"null",
    b"17",
    b"[]",
    b"heartbeat",
    b"\x1f\x8b\xff",
    b'{"DeviceID": "\xff"}',
    b'{"SignalStrength": -70, "DeviceID": "cut',
    b'{"SignalStrength": -70, "DeviceID": "bad \\q}',
    b'{"SignalStrength": -70, "Note": "raw \n break"}',
    b"[" + make_payload() + b"]",
]


def telemetry_readings() -> list[dict]:
    edge_cases = {
        "signal_strength": [
            -120.0,
            -60.0,
            -120.01,
            -59.99,
            -100.0,
            -100.01,
            -95.0,
            nan,
            -inf,
        ],
        "call_drop_rate": [0.0, 10.0, -0.01, 10.01, 0.7, 0.71, 0.5, nan],
        "data_transfer_speed": [20.0, 100.0, 19.99, 100.01, 33.333333, inf, nan],
        "customer_satisfaction": [0.0, 99.0, 1.0, 10.0, nan],
        "complaint_id": [0.0, -7.0, 1.5, 500000042.0, 1e15, nan, nan, inf, -inf],
        "event_time": INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS,
    }
    resent_reading = make_reading(30, device_id="Device_R")
    return [
        *(
            make_reading(**{column: value})
            for column, cases in edge_cases.items()
            for value in cases
        ),
        *(make_reading(**{column: None}) for column in TELEMETRY.columns),
        *(
            make_weak_signal_reading(device_id=text, customer_id=text)
            for text in EDGE_CASE_STRINGS
        ),
        *(
            make_reading(customer_id=text, region_name=text, complaint_type=text)
            for text in EDGE_CASE_STRINGS
        ),
        make_reading(
            customer_id="Customer_I",
            customer_satisfaction=inf,
            region_name="Unseen",
            complaint_type="Unseen",
        ),
        resent_reading,
        {**resent_reading, "reading_id": make_reading()["reading_id"]},
        *(
            make_weak_signal_reading(seconds, device_id="Device_W")
            for seconds in (0, 0, 1800, 3599, 3600, 5401, 7200)
        ),
        *(
            make_reading(delay=delay)
            for delay in (-0.001, 0, 3599.999, 3600, 100_000, 100_000.001)
        ),
        *(
            make_reading(seconds, device_id="Device_G")
            for seconds in (-1, 0, 86_400, 86_401)
        ),
    ]


def geo_readings() -> list[dict]:
    edge_cases = {
        "latitude": [-90.0, 90.0, 90.01, 0.0, -0.001, nan, inf],
        "longitude": [-180.0, 180.0, -180.01, 0.0, -0.001, nan],
        "signal_strength": [-120.0, -60.0, -100.0, 0.0, -999.0, nan],
    }
    duplicate_reading = make_geo_reading(5, device_id="Device_R")
    diagonal_points = [(-0.015 + step / 100, 0.015 - step / 100) for step in range(4)]
    return [
        *(
            make_geo_reading(**{column: value})
            for column, cases in edge_cases.items()
            for value in cases
        ),
        *(make_geo_reading(**{column: None}) for column in GEO.columns),
        *(
            make_geo_reading(device_id=text, region_name=text, city=text)
            for text in EDGE_CASE_STRINGS
        ),
        *[duplicate_reading] * 3,
        *(
            make_geo_reading(latitude=lat, longitude=lon, signal_strength=-110.0)
            for lat, lon in diagonal_points
        ),
        *(
            make_geo_reading(device_id="Device_G", city=city)
            for city in ("Earlier", None)
        ),
    ]


def make_edge_case_messages() -> list[dict]:
    json_payloads = [
        b"{}",
        make_payload(SignalStrength="-70"),
        make_payload(SignalStrength="NaN", CallDropRate=True, ComplaintID=[1]),
        make_payload(DeviceID=17, Region=True, Extra={"Region": "nested"}),
        make_payload(signalstrength=-61.0, SignalStrength=None),
        make_payload(
            SignalStrength=50,
            CustomerID=None,
            Region=None,
            ComplaintType=None,
            Timestamp="soon",
        ),
        *(
            make_payload(Region=text, SignalStrength=signal)
            for text in EDGE_CASE_STRINGS
            for signal in (-70, 70)
        ),
        b'{"\\u0044eviceID": "escaped key"}',
    ]
    offset_gap_messages = [
        message(b"{}", partition_no=8, offset_no=offset)
        for offset in (-65, -1, 0, 63, 64, 127, 129, 2**62)
    ]
    return [*map(message, MALFORMED_PAYLOADS + json_payloads), *offset_gap_messages]


def write_edge_case_datasets(sample_dir: str, output_dir: Path) -> str:
    """Write each dataset as a directory with one Parquet file of sample rows and one of edge-case rows."""
    extra_rows = {
        "telemetry_readings": telemetry_readings(),
        "geo_readings": geo_readings(),
    }
    extra_rows |= {"endpoint_replies": [], "ingest_sessions": []}
    for name in DATASET_SCHEMAS:
        sample = pq.read_table(Path(sample_dir, f"{name}.parquet"))
        if name == "endpoint_replies":
            sample = sample.slice(100)
        (dataset_dir := output_dir / f"{name}.parquet").mkdir()
        pq.write_table(sample, dataset_dir / "sample.parquet")
        pq.write_table(
            pa.Table.from_pylist(
                extra_rows.get(name, make_edge_case_messages()), sample.schema
            ),
            dataset_dir / "awkward.parquet",
        )
    return str(output_dir)
