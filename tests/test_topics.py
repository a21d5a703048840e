"""Tests for message topics. Broker connectors are mocked; the addresses and secret are fake."""

from __future__ import annotations

import json
from unittest.mock import Mock

import pytest

from mastwatch.schemas import INGEST_SESSION_SCHEMA, MESSAGE_SCHEMA
from mastwatch.session import create_small_df
from mastwatch.sources.topics import (
    EventHub,
    FolderTopic,
    KafkaTopic,
    SessionReplayTopic,
    StartingPosition,
)
from mastwatch.streaming import ingest
from tests.builders import (
    START_TIME,
    LandingDirectory,
    timestamp_at,
    delete_last_commit,
    message,
    make_payload,
    values,
)


def mock_connector(source_df) -> tuple[Mock, Mock]:
    """Return a mock session whose stream reader loads ``source_df``, and the reader's ``options`` mock."""
    session = Mock()
    options = session.readStream.format.return_value.options
    options.return_value.load.return_value = source_df
    return session, options


@pytest.mark.parametrize("start", list(StartingPosition))
def test_kafka_options_and_envelope(spark, start):
    schema = "partition int, offset long, timestamp timestamp, value binary"
    session, options = mock_connector(
        create_small_df(spark, [(2, 7, START_TIME, b"{}")], schema)
    )
    topic = KafkaTopic(
        "broker.invalid:9092", "telemetry", start, options={"minPartitions": "64"}
    )
    assert values(topic.stream(session, "unused"), "*") == [
        (2 * 2**48 + 7, 2, 7, START_TIME, b"{}")
    ]
    session.readStream.format.assert_called_once_with("kafka")
    assert options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "telemetry",
        "startingOffsets": start.value,
        "failOnDataLoss": False,
        "minPartitions": "64",
    }


def test_kafka_publishes_values_without_keys():
    messages_df = Mock()
    KafkaTopic("broker.invalid:9092", "telemetry").publish(messages_df)
    (value_col,) = messages_df.select.call_args.args
    assert "payload AS value" in str(value_col)
    options = messages_df.select.return_value.write.format.return_value.options
    assert options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "topic": "telemetry",
    }


def test_event_hub_options_and_envelope(spark):
    schema = (
        "partition string, sequenceNumber long, enqueuedTime timestamp, body binary"
    )
    session, options = mock_connector(
        create_small_df(spark, [("1", 5, START_TIME, b"{}")], schema)
    )
    hub = EventHub({"eventhubs.connectionString": "made-up-secret"})
    assert values(hub.stream(session, "unused"), "*") == [
        (2**48 + 5, 1, 5, START_TIME, b"{}")
    ]
    assert options.call_args.kwargs["eventhubs.connectionString"] == "made-up-secret"
    assert (
        json.loads(options.call_args.kwargs["eventhubs.startingPosition"])["offset"]
        == "@latest"
    )
    assert "made-up-secret" not in repr(hub)


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingDirectory(spark, tmp_path / "topic", MESSAGE_SCHEMA)


def test_latest_starting_position_skips_backlog_only_on_first_run(inbox, warehouse):
    topic = FolderTopic(str(inbox.folder), StartingPosition.LATEST)
    inbox.deliver(message(make_payload(DeviceID="backlog")))
    # Deliberately corrupt a backlog file so the job fails if it reads the backlog.
    inbox.deliver().write_bytes(b"not Parquet")
    ingest.telemetry_ingest_job(topic, warehouse).drain()
    inbox.deliver(
        message(make_payload(DeviceID="live")),
        message(make_payload(DeviceID="new partition"), partition_no=3),
    )
    ingest.telemetry_ingest_job(topic, warehouse).drain()
    assert values(warehouse.read("bronze"), "device_id") == [
        ("live",),
        ("new partition",),
    ]


def test_job_recovers_when_uncommitted_batch_records_have_expired(inbox, warehouse):
    topic = FolderTopic(str(inbox.folder))
    expiring_file = inbox.deliver(message(make_payload(DeviceID="first")))
    ingest.strict_ingest_job(topic, warehouse).drain()
    delete_last_commit(warehouse.table("bronze").progress)
    expiring_file.unlink()
    inbox.deliver(message(make_payload(DeviceID="second")))
    ingest.strict_ingest_job(topic, warehouse).drain()
    assert values(warehouse.read("bronze"), "device_id") == [("first",), ("second",)]


def test_session_replay_skips_backlog_and_messages_expired_between_sessions(
    spark, inbox, warehouse
):
    sessions = [
        (1, "topic", timestamp_at(10), timestamp_at(20), 5),
        (2, "topic", timestamp_at(50), timestamp_at(60), 10),
        (3, "topic", timestamp_at(80), timestamp_at(90), None),
    ]
    inbox.deliver(
        *(
            message(b"", received_at=timestamp_at(second))
            for second in (9, 10, 19, 20, 39, 40, 70, 89, 90)
        )
    )
    topic = SessionReplayTopic(
        FolderTopic(str(inbox.folder)),
        create_small_df(spark, sessions[:2], INGEST_SESSION_SCHEMA),
    )
    ingest.consumer_job(topic, warehouse, "limited").drain()
    assert values(warehouse.read("limited"), "received_at") == [
        (timestamp_at(second),) for second in (10, 19, 40)
    ]
    topic = SessionReplayTopic(
        topic.archive, create_small_df(spark, sessions[1:], INGEST_SESSION_SCHEMA)
    )
    ingest.consumer_job(topic, warehouse, "unlimited").drain()
    assert values(warehouse.read("unlimited"), "received_at") == [
        (timestamp_at(70),),
        (timestamp_at(89),),
    ]


def test_stopped_consumer_resumes_from_checkpoint(inbox, warehouse):
    topic = FolderTopic(str(inbox.folder), max_batch_bytes=1)
    for _ in range(8):
        inbox.deliver(message(b"same"))
    ingest.consumer_job(topic, warehouse, "replay").step()
    assert 1 <= warehouse.read("replay").count() < 8
    ingest.consumer_job(topic, warehouse, "replay").drain()
    assert values(warehouse.read("replay"), "*") == values(inbox.read(), "*")


def test_consumers_have_independent_checkpoints(inbox, warehouse):
    topic = FolderTopic(str(inbox.folder))
    messages = [message(b"same"), message(b"same"), message(None)]
    inbox.deliver(messages[0])
    ingest.consumer_job(topic, warehouse, "early").drain()
    inbox.deliver(*messages[1:])
    for consumer in ("early", "early", "late"):
        ingest.consumer_job(topic, warehouse, consumer).drain()
        assert values(warehouse.read(consumer), "*") == [
            tuple(msg.values()) for msg in messages
        ]
