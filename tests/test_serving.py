"""Tests for requests, retries and delivery receipts. No test opens a connection; the URL and its key are fake."""

from __future__ import annotations

import http.client
import json
import math
import os
import time
import uuid
from collections import Counter, defaultdict
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark import TaskContext

from mastwatch import loads
from mastwatch.operators import star
from mastwatch.plans import dashboards
from mastwatch.schemas import GEO, GEO_READING_SCHEMA, RecordSchema
from mastwatch.serving import feeds, payloads, pushes
from mastwatch.serving.delivery import (
    FIRST_WAVE_REQUESTS,
    DEFAULT_SENDERS,
    DashboardSink,
    PushInterrupted,
    RetryPolicy,
)
from mastwatch.serving.endpoints import HttpEndpoint, Request, FakeEndpoint
from mastwatch.sources.datasets import read_dataset
from tests.builders import (
    LandingDirectory,
    delete_last_commit,
    make_df,
    make_geo_reading,
    make_reading,
    collect_dicts,
    silver,
    values,
)
from tests.compare import assert_same_rows, run_sql


class RequestRecorder:
    """Creates stub endpoints that record each request body in a folder and respond using a callback."""

    def __init__(self, folder: Path) -> None:
        self.folder, self.seen = folder, set()
        folder.mkdir()

    def endpoint(self, respond=lambda body: 200):
        folder = self.folder

        def post(request):
            (folder / uuid.uuid4().hex).write_bytes(request.body.encode())
            return respond(request.body)

        return SimpleNamespace(connect=lambda: nullcontext(post))

    def new_bodies(self) -> list[list[dict]]:
        files = set(self.folder.iterdir()) - self.seen
        self.seen |= files
        return [json.loads(file.read_bytes()) for file in files]


@pytest.fixture
def wiretap(tmp_path):
    return RequestRecorder(tmp_path / "wire")


@pytest.fixture
def geo(spark):
    """Three batches of readings, from the cities "first", "second" and "third"."""
    cities = ["first"] * 10 + ["second"] * 10 + ["third"] * 5
    return make_df(
        spark,
        [make_geo_reading(second, city=city) for second, city in enumerate(cities)],
        GEO_READING_SCHEMA,
    )


def extract_cities(bodies) -> list[str]:
    return sorted(body[0]["City"] for body in bodies)


@pytest.mark.parametrize(
    ("answers", "outcome"),
    [
        ([200], (1, 200, None)),
        ([429, 200], (2, 200, None)),
        ([429, 429, 429, 200], (3, 429, None)),
        ([202], (1, 202, None)),
        ([429, 500], (2, 500, None)),
        ([429, ConnectionError("no answer")], (2, None, "no answer")),
    ],
)
def test_retries_only_rate_limited_requests_with_two_second_delay(
    monkeypatch, answers, outcome
):
    delays = []
    monkeypatch.setattr(
        "mastwatch.serving.delivery.time", Mock(time, sleep=delays.append)
    )
    assert RetryPolicy().send(Mock(side_effect=answers), "[]", None) == outcome
    assert delays == [2] * (outcome[0] - 1)


def test_http_endpoint_reuses_connection_and_does_not_leak_key(monkeypatch):
    mock_connection_cls = Mock()
    mock_connection_cls.return_value.getresponse.side_effect = [
        Mock(status=429),
        http.client.BadStatusLine("key=made-up"),
    ]
    monkeypatch.setattr(http.client, "HTTPSConnection", mock_connection_cls)
    endpoint = HttpEndpoint("https://dashboard.invalid/rows?key=made-up")
    with endpoint.connect() as post:
        assert post(Request('["é"]', 1, None)) == 429
        with pytest.raises(ConnectionError, match="^BadStatusLine$"):
            post(Request("[]", 1, None))
    mock_connection_cls.assert_called_once_with("dashboard.invalid", None, timeout=30.0)
    first_request = mock_connection_cls.return_value.request.call_args_list[0].args
    assert first_request == (
        "POST",
        "/rows?key=made-up",
        '["é"]'.encode(),
        {"Content-Type": "application/json"},
    )
    assert "made-up" not in repr(endpoint)


def test_http_endpoint_reconnects_once_after_remote_disconnect(monkeypatch):
    mock_connection_cls = Mock()
    disconnect = http.client.RemoteDisconnected()
    mock_connection_cls.return_value.getresponse.side_effect = [
        disconnect,
        Mock(status=200),
        disconnect,
        disconnect,
    ]
    monkeypatch.setattr(http.client, "HTTPSConnection", mock_connection_cls)
    with HttpEndpoint("https://dashboard.invalid/rows").connect() as post:
        assert post(Request("[]", 1, None)) == 200
        with pytest.raises(ConnectionError, match="RemoteDisconnected"):
            post(Request("[]", 1, None))


def test_fake_endpoint_accepts_only_strict_json_arrays():
    with FakeEndpoint().connect() as post:
        assert [post(Request(body, 1, 0)) for body in ("[{}]", "{}", "[NaN]", "[")] == [
            200,
            400,
            400,
            400,
        ]


def test_each_feed_sends_exactly_its_keys(spark, warehouse, wiretap):
    loads.create_star(
        silver(
            spark,
            [make_reading(complaint_id=500000042.0, customer_satisfaction=math.inf)],
        ),
        warehouse,
    )
    ids = {"CustomerID": "Customer_A", "DeviceID": "Device_A"}
    averages = {
        "AvgSignalStrength": -80.0,
        "AvgCallDropRate": 0.25,
        "AvgDataTransferSpeed": 50.0,
    }
    expected = {
        "dim_complaints": {
            "ComplaintID": "500000042.0",
            "ComplaintType": "Other",
            "Timestamp": "2024-01-31 00:00:00",
        },
        "dim_customers": {"CustomerID": "Customer_A", "CustomerSatisfaction": None},
        "dim_devices": {"DeviceID": "Device_A", "Region": "East"},
        "fact": {**ids, **averages, "TotalComplaints": 1},
    }
    for table, record in expected.items():
        pushes.push_table(warehouse, table, wiretap.endpoint())
        assert wiretap.new_bodies() == [[record]]
    pushes.push_composite(warehouse, wiretap.endpoint(), senders=1)
    assert wiretap.new_bodies() == [
        [{key: value for record in expected.values() for key, value in record.items()}]
    ]


def test_push_table_supports_user_created_tables(spark, warehouse, wiretap):
    spark.range(2).write.saveAsTable(table_name := f"{warehouse.database}.own")
    pushes.push_table(
        warehouse, table_name, wiretap.endpoint(), feed=RecordSchema({"id": "bigint"})
    )
    assert sorted(record["id"] for (record,) in wiretap.new_bodies()) == [0, 1]


def test_only_last_request_per_partition_is_a_partial_batch(spark):
    df = spark.range(0, 50, numPartitions=2)
    record = feeds.feed_record(df, RecordSchema({"id": "bigint"}))
    requests = sorted(
        payloads.pack_requests(payloads.with_request_numbers(df), record).collect()
    )
    assert [row[:3] for row in requests] == [
        (0, 1, 10),
        (0, 2, 10),
        (0, 3, 5),
        (1, 1, 10),
        (1, 2, 10),
        (1, 3, 5),
    ]
    assert [
        record["id"] for row in requests for record in json.loads(row.body)
    ] == list(range(50))


@pytest.mark.parametrize("size", [7, 25_000])
def test_packs_requests_across_arrow_batches_without_shuffle(spark, size):
    numbered_df = payloads.with_request_numbers(
        spark.range(0, 30_000, numPartitions=1), size
    )
    packed_df = payloads.pack_requests(numbered_df, numbered_df["id"].cast("string"))
    plan = packed_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan
    expected = [
        list(range(start, min(start + size, 30_000)))
        for start in range(0, 30_000, size)
    ]
    actual = [
        (row.payload_no, row.row_count, json.loads(row.body))
        for row in packed_df.collect()
    ]
    assert actual == [
        (payload_no, len(ids), ids) for payload_no, ids in enumerate(expected, 1)
    ]


def test_composite_push_skips_records_already_delivered_by_send_rows(
    spark, warehouse, wiretap
):
    edge_case_strings = ["{", "}", '"},\n{"', "", "é\\"]
    rows = [
        make_reading(customer_id=text, region_name=text, complaint_type=text)
        for text in edge_case_strings
    ]
    loads.create_star(silver(spark, rows), warehouse)
    joined_df = star.composite(
        {name: warehouse.read(name) for name in star.STAR_TABLES}
    )
    DashboardSink("composite", wiretap.endpoint(), warehouse).send_rows(
        joined_df, feeds.COMPOSITE_FEED, 10
    )
    assert sum(map(len, wiretap.new_bodies())) == joined_df.count() > len(rows)
    pushes.push_composite(warehouse, wiretap.endpoint())
    assert wiretap.new_bodies() == []


def test_composite_push_delivers_all_rows_in_batches_of_ten(spark, data_dir):
    sent_df = dashboards.composite_dashboard_push(spark, data_dir)
    assert_same_rows(
        sent_df.drop("sender_no", "payload_no"),
        run_sql(dashboards.COMPOSITE_FEED_ROWS_SQL, data_dir),
    )
    sizes_by_sender = defaultdict(list)
    for (sender, _), size in Counter(
        values(sent_df, "sender_no", "payload_no")
    ).items():
        sizes_by_sender[sender].append(size)
    assert all(
        set(sizes[:-1]) <= {10} and sizes[-1] <= 10
        for sizes in sizes_by_sender.values()
    )


def test_payload_batches_contain_each_reading_once_in_order(spark, data_dir):
    readings_by_id = {
        row["reading_id"]: row
        for row in collect_dicts(read_dataset(spark, data_dir, "geo_readings"))
    }
    sorted_readings = sorted(
        readings_by_id.values(), key=lambda row: (row["received_at"], row["reading_id"])
    )

    def to_json_record(row: dict) -> dict:
        json_values = [
            None if isinstance(v, float) and not math.isfinite(v) else v
            for v in map(row.get, GEO.columns)
        ]
        return dict(zip(GEO.json_keys, json_values))

    batches = [
        sorted_readings[start : start + 10]
        for start in range(0, len(sorted_readings), 10)
    ]
    expected = [
        (
            batch_no,
            len(rows),
            rows[0]["reading_id"],
            rows[-1]["reading_id"],
            list(map(to_json_record, rows)),
        )
        for batch_no, rows in enumerate(batches, 1)
    ]
    actual = values(dashboards.payload_batches(spark, data_dir), "*")
    assert [(*row[:-1], json.loads(row[-1])) for row in actual] == expected


def test_rerun_sends_only_undelivered_batches_and_reading_receipts_does_not_resend(
    geo, warehouse, wiretap
):
    failing_endpoint = wiretap.endpoint(lambda body: 500 if "second" in body else 200)
    receipts_df = pushes.push_heatmap_batches(geo, warehouse, failing_endpoint)
    assert extract_cities(wiretap.new_bodies()) == ["first", "second", "third"]
    assert values(receipts_df, "batch_no", "row_count", "delivered") == [
        (1, 10, True),
        (2, 10, False),
        (3, 5, True),
    ]
    for expected_cities in (["second"], []):
        pushes.push_heatmap_batches(geo, warehouse, wiretap.endpoint())
        assert extract_cities(wiretap.new_bodies()) == expected_cities


@pytest.mark.parametrize("job", ["table", "composite", "heatmap batches"])
def test_rerun_after_crash_resends_only_in_flight_request(
    spark, warehouse, wiretap, job
):
    device_ids = [f"Device_{number}" for number in range(600)]
    geo_df = make_df(
        spark,
        [make_geo_reading(device_id=device_id) for device_id in device_ids],
        GEO_READING_SCHEMA,
    )
    loads.create_star(
        silver(spark, [make_reading(device_id=device_id) for device_id in device_ids]),
        warehouse,
    )
    push = {
        "table": lambda endpoint: pushes.push_table(warehouse, "dim_devices", endpoint),
        "composite": lambda endpoint: pushes.push_composite(warehouse, endpoint),
        "heatmap batches": lambda endpoint: pushes.push_heatmap_batches(
            geo_df, warehouse, endpoint
        ),
    }[job]
    with pytest.raises(PushInterrupted):
        push(wiretap.endpoint(lambda body: 1 / 0 if "Device_500" in body else 200))
    first_run_batches = [
        [record["DeviceID"] for record in body] for body in wiretap.new_bodies()
    ]
    push(wiretap.endpoint())
    delivered_ids = [
        device_id
        for batch in first_run_batches
        if "Device_500" not in batch
        for device_id in batch
    ]
    rerun_ids = [record["DeviceID"] for body in wiretap.new_bodies() for record in body]
    assert len(delivered_ids) > 400 and sorted(delivered_ids + rerun_ids) == sorted(
        device_ids
    )


def test_killed_push_keeps_completed_wave_receipts_and_limits_concurrency(
    spark, warehouse, wiretap
):
    spark.range(0, 300, numPartitions=1).write.saveAsTable(f"{warehouse.database}.own")
    feed = RecordSchema({"id": "bigint"})
    crashing_endpoint = wiretap.endpoint(
        lambda body: os._exit(1) if "299" in body else 200
    )
    with pytest.raises(Exception, match="exited unexpectedly"):
        pushes.push_table(warehouse, "own", crashing_endpoint, feed=feed)
    partition_id_endpoint = wiretap.endpoint(
        lambda body: TaskContext.get().partitionId()
    )
    receipts = pushes.push_table(
        warehouse, "own", partition_id_endpoint, feed=feed
    ).collect()
    assert sorted(json.loads(row.body)[0]["id"] for row in receipts) == list(
        range(FIRST_WAVE_REQUESTS, 300)
    )
    assert 1 < len({row.http_status for row in receipts}) <= DEFAULT_SENDERS


@pytest.mark.parametrize("packed", [False, True])
def test_senders_pause_to_write_receipts_when_endpoint_is_slow(
    spark, warehouse, wiretap, packed
):
    df = spark.range(0, 12, numPartitions=3).selectExpr("id % 9 AS id")
    feed = RecordSchema({"id": "bigint"})
    slow_endpoint = wiretap.endpoint(lambda body: time.sleep(0.1) or 200)
    sink = DashboardSink(
        "slow", slow_endpoint, warehouse, senders=2, wave_seconds=0.075
    )
    requests_df = payloads.build_single_row_requests(df, feed)
    receipts_df = sink.send_rows(df, feed, 1) if packed else sink.send(requests_df)
    assert sorted((record["id"],) for (record,) in wiretap.new_bodies()) == values(
        df, "id"
    )
    receipts_per_wave = Counter(values(receipts_df.filter("delivered"), "sent_at"))
    assert receipts_per_wave.total() == 12 and max(receipts_per_wave.values()) <= 4


def test_fast_endpoint_receives_all_remaining_requests_in_second_wave(spark, warehouse):
    sink = DashboardSink("fast", FakeEndpoint(), warehouse)
    receipts_df = sink.send_rows(spark.range(10_000), RecordSchema({"id": "bigint"}), 1)
    wave_sizes = list(Counter(values(receipts_df, "sent_at")).values())
    assert wave_sizes == [FIRST_WAVE_REQUESTS, 10_000 - FIRST_WAVE_REQUESTS]


def test_duplicate_rows_are_each_delivered_once(spark, warehouse, wiretap):
    sink = DashboardSink("twins", wiretap.endpoint(), warehouse)
    for num_copies, expected_count in ((3, 3), (5, 2)):
        sink.send_rows(
            spark.range(num_copies).selectExpr("'a,\\nb' AS note"),
            RecordSchema({"note": "string"}),
            2,
        )
        assert [record for body in wiretap.new_bodies() for record in body] == [
            {"note": "a,\nb"}
        ] * expected_count


def test_failed_requests_can_be_resent_from_their_receipts(geo, warehouse, wiretap):
    failing_sink = DashboardSink(
        "map", wiretap.endpoint(lambda body: 503 if "third" in body else 200), warehouse
    )
    receipts_df = failing_sink.send(
        payloads.build_single_row_requests(geo, feeds.HEATMAP_FEED, ["reading_id"])
    )
    assert len(wiretap.new_bodies()) == 25
    resent_df = DashboardSink("map", wiretap.endpoint(), warehouse).resend_failed(
        receipts_df
    )
    assert (
        extract_cities(wiretap.new_bodies()) == ["third"] * 5
        and values(resent_df, "delivered") == [(True,)] * 5
    )


def test_task_retry_does_not_duplicate_receipts(geo, warehouse, wiretap):
    crash_once_endpoint = wiretap.endpoint(
        lambda body: (
            os._exit(1)
            if "third" in body and not TaskContext.get().attemptNumber()
            else 200
        )
    )
    requests_df = payloads.build_single_row_requests(
        geo, feeds.HEATMAP_FEED, ["reading_id"]
    )
    receipts_df = DashboardSink("map", crash_once_endpoint, warehouse).send(requests_df)
    assert len(wiretap.new_bodies()) > 25
    assert values(receipts_df.filter("delivered"), "reading_id") == values(
        geo, "reading_id"
    )


def test_live_dashboard_receives_only_customers_with_new_readings(
    spark, tmp_path, warehouse, wiretap
):
    landing_dir = LandingDirectory(spark, tmp_path / "bronze")

    def ingest_and_push(*rows) -> dict:
        landing_dir.deliver(*rows)
        pushes.live_customer_job(
            landing_dir.silver(), warehouse, wiretap.endpoint()
        ).drain()
        sent_records = [record for body in wiretap.new_bodies() for record in body]
        return {
            record["CustomerID"]: (record["ReadingCount"], record["AvgSignalStrength"])
            for record in sent_records
        }

    assert ingest_and_push(
        make_reading(customer_id="a"), make_reading(customer_id="b")
    ) == {"a": (1, -80), "b": (1, -80)}
    delete_last_commit(warehouse.table("live_customer_receipts").progress)
    assert ingest_and_push(make_reading(customer_id="a", signal_strength=-100.0)) == {
        "a": (2, -90)
    }
    assert values(
        pushes.read_live_customers(warehouse), "customer_id", "reading_count"
    ) == [("a", 2), ("b", 1)]
