"""Schemas for JSON records and their landing tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Maps each column name to the JSON key that devices send and dashboards expect.
JSON_KEYS = {
    "device_id": "DeviceID",
    "customer_id": "CustomerID",
    "event_time": "Timestamp",
    "region_name": "Region",
    "signal_strength": "SignalStrength",
    "call_drop_rate": "CallDropRate",
    "data_transfer_speed": "DataTransferSpeed",
    "complaint_type": "ComplaintType",
    "customer_satisfaction": "CustomerSatisfaction",
    "complaint_id": "ComplaintID",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "city": "City",
    "avg_signal_strength": "AvgSignalStrength",
    "avg_call_drop_rate": "AvgCallDropRate",
    "avg_data_transfer_speed": "AvgDataTransferSpeed",
    "total_complaints": "TotalComplaints",
    "reading_count": "ReadingCount",
}


@dataclass(frozen=True)
class RecordSchema:
    """Schema of a JSON record type, as a mapping of column names to SQL types."""

    fields: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def json_keys(self) -> list[str]:
        """The JSON key for each column, defaulting to the column name if it is not in ``JSON_KEYS``."""
        return [JSON_KEYS.get(column, column) for column in self.fields]

    @property
    def table_schema(self) -> str:
        """The DDL schema string, using column names."""
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.fields.items()
        )

    @property
    def json_schema(self) -> str:
        """The DDL schema string, using JSON keys as field names."""
        return ", ".join(
            f"{key} {data_type}"
            for key, data_type in zip(self.json_keys, self.fields.values())
        )


LEGACY_TELEMETRY = RecordSchema(
    {
        "device_id": "string",
        "customer_id": "string",
        "event_time": "string",
        "region_name": "string",
        "signal_strength": "double",
        "call_drop_rate": "double",
        "data_transfer_speed": "double",
        "complaint_type": "string",
        "customer_satisfaction": "double",
    }
)
TELEMETRY = RecordSchema({**LEGACY_TELEMETRY.fields, "complaint_id": "double"})
GEO = RecordSchema(
    {
        "device_id": "string",
        "latitude": "double",
        "longitude": "double",
        "signal_strength": "double",
        "region_name": "string",
        "city": "string",
    }
)

MESSAGE_SCHEMA = "message_id bigint, partition_no int, offset_no bigint, received_at timestamp, payload binary"
TELEMETRY_READING_SCHEMA = (
    f"reading_id bigint, received_at timestamp, {TELEMETRY.table_schema}"
)
GEO_READING_SCHEMA = f"reading_id bigint, received_at timestamp, {GEO.table_schema}"
ENDPOINT_REPLY_SCHEMA = (
    "minute_of_day bigint, first_status int, second_status int, third_status int"
)
INGEST_SESSION_SCHEMA = "session_id bigint, source_name string, connected_at timestamp, disconnected_at timestamp, retention_seconds int"
