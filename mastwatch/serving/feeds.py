"""Dashboard feed schemas and their JSON serialization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    from_json,
    inline_outer,
    lit,
)

from mastwatch.functions.numbers import decimal_text
from mastwatch.functions.times import clock_text
from mastwatch.operators.codec import to_json_record
from mastwatch.schemas import GEO, RecordSchema

HEATMAP_FEED = GEO
COMPLAINT_FEED = RecordSchema(
    {"complaint_id": "string", "complaint_type": "string", "event_time": "string"}
)
CUSTOMER_FEED = RecordSchema(
    {"customer_id": "string", "customer_satisfaction": "double"}
)
DEVICE_FEED = RecordSchema({"device_id": "string", "region_name": "string"})
FACT_FEED = RecordSchema(
    {
        "customer_id": "string",
        "device_id": "string",
        "avg_signal_strength": "double",
        "avg_call_drop_rate": "double",
        "avg_data_transfer_speed": "double",
        "total_complaints": "bigint",
    }
)
# Fields of the composite feed in output order, grouped by source star table.
COMPOSITE_PARTS = {
    "fact": FACT_FEED,
    "dim_customers": RecordSchema({"customer_satisfaction": "double"}),
    "dim_devices": RecordSchema({"region_name": "string"}),
    "dim_complaints": RecordSchema(
        {"complaint_type": "string", "complaint_id": "string", "event_time": "string"}
    ),
}
COMPOSITE_FEED = RecordSchema(
    {
        column: data_type
        for part in COMPOSITE_PARTS.values()
        for column, data_type in part.fields.items()
    }
)
LIVE_CUSTOMER_FEED = RecordSchema(
    {
        "customer_id": "string",
        "reading_count": "bigint",
        "avg_signal_strength": "double",
        "avg_call_drop_rate": "double",
    }
)

# Feed schema for each warehouse table that has its own dashboard.
TABLE_FEEDS = {
    "geo": HEATMAP_FEED,
    "dim_complaints": COMPLAINT_FEED,
    "dim_customers": CUSTOMER_FEED,
    "dim_devices": DEVICE_FEED,
    "fact": FACT_FEED,
}

_STRING_FORMATTERS = {"double": decimal_text, "timestamp": clock_text}


def feed_record(df: DataFrame, feed: RecordSchema) -> Column:
    """Serialize each row to a JSON object, formatting IDs and timestamps as strings where ``feed`` requires it."""
    source_types = dict(df.dtypes)

    def cast_column(column: str, target_type: str) -> Column:
        if target_type == "string" and source_types[column] in _STRING_FORMATTERS:
            return _STRING_FORMATTERS[source_types[column]](col(column))
        return col(column).cast(target_type)

    return to_json_record(
        feed,
        [cast_column(column, data_type) for column, data_type in feed.fields.items()],
    )


def to_json_fragment(df: DataFrame, schema: RecordSchema) -> Column:
    """Return :func:`feed_record` without its outer braces. Braces in values are quoted, so they are not trimmed."""
    return btrim(feed_record(df, schema), lit("{}"))


def concat_json_fragments(fragment_columns: Sequence[str]) -> Column:
    """Concatenate the named :func:`to_json_fragment` columns into one JSON object."""
    return concat(lit("{"), concat_ws(",", *fragment_columns), lit("}"))


def unpack_requests(
    requests_df: DataFrame, feed: RecordSchema, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse and explode each request's JSON ``body`` into feed rows, appending the ``keep`` columns."""
    records = from_json("body", f"array<struct<{feed.json_schema}>>")
    return requests_df.select(inline_outer(records).alias(*feed.columns), *keep)
