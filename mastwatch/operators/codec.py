"""JSON payload encoding and decoding. All functions support batch and streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bround,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    json_object_keys,
    lit,
    octet_length,
    overlay,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from mastwatch.functions.numbers import finite_or_null, to_json_number
from mastwatch.schemas import JSON_KEYS, LEGACY_TELEMETRY, RecordSchema

_STRICT_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "_rejected_text",
}


def payload_text() -> Column:
    """Decode ``payload`` as a string, returning null for invalid UTF-8."""
    return try_validate_utf8(col("payload").cast("string"))


def is_json_object(text: Column) -> Column:
    """Check that ``text`` is a single well-formed JSON object. Parsing no data fields rules out type errors."""
    valid_result = struct(lit(None).cast("string").alias("_rejected_text"))
    return from_json(text, "_rejected_text string", _STRICT_JSON_OPTIONS).eqNullSafe(
        valid_result
    )


def object_keys(text: Column) -> Column:
    """Return the distinct top-level keys of a JSON object, or null for any other input."""
    # json_object_keys accepts unescaped control characters, so input containing them also needs the strict check.
    is_acceptable = ~text.rlike(r"[\x00-\x1f]") | is_json_object(text)
    return when(is_acceptable, array_distinct(json_object_keys(text)))


def inspect_messages(messages: DataFrame, schema: RecordSchema) -> DataFrame:
    """Parse each message into the ``schema`` fields and add ``fault``, which is null for valid messages.

    ``empty`` (no bytes) and ``not_object`` (anything but a UTF-8 JSON object) leave all fields null.
    ``wrong_type`` (a non-number in a numeric field) nulls only that field. Keys are case-sensitive, and
    missing or unknown keys are not errors.
    """
    parsed = from_json(
        payload_text(),
        f"{schema.json_schema}, _rejected_text string",
        _STRICT_JSON_OPTIONS,
    )
    record = col("_record")
    fault = (
        when(record.isNotNull() & record["_rejected_text"].isNull(), lit(None))
        .when(coalesce(octet_length("payload"), lit(0)) == 0, "empty")
        .when(~is_json_object(payload_text()), "not_object")
        .otherwise("wrong_type")
    )
    is_object = col("fault").isNull() | (col("fault") == "wrong_type")
    fields = {
        column: when(is_object, record[key])
        for column, key in zip(schema.columns, schema.json_keys)
    }
    return (
        # The single-element explode stops downstream filters on these fields from re-parsing the payload.
        messages.withColumn("_record", explode(array(parsed)))
        .withColumn("fault", explode(array(fault)))
        .withColumns(fields)
        .drop("_record")
    )


def decode_messages(
    messages: DataFrame,
    schema: RecordSchema,
    passthrough_cols: Sequence[str] = ("message_id", "received_at"),
) -> DataFrame:
    """Return one bronze row per message, even if malformed, with ``passthrough_cols`` and the decoded fields."""
    return inspect_messages(messages, schema).select(*passthrough_cols, *schema.columns)


def to_json_record(schema: RecordSchema, values: Sequence[Column]) -> Column:
    """Serialize ``values`` as a JSON object with every ``schema`` key. Null, NaN and infinity become JSON null."""
    fields = [
        (finite_or_null(value) if data_type == "double" else value).alias(key)
        for value, key, data_type in zip(
            values, schema.json_keys, schema.fields.values(), strict=True
        )
    ]
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def encode_readings(readings: DataFrame, decimals: int = 2) -> DataFrame:
    """Add the ``payload`` that a device would send for each unvalidated reading.

    Measures are rounded to ``decimals`` places. The complaint id is stored as a double but written as an
    integer, which ``to_json`` cannot do, so it is serialized separately and prepended to the other nine fields.
    """
    values = [
        bround(column, decimals) if data_type == "double" else col(column)
        for column, data_type in LEGACY_TELEMETRY.fields.items()
    ]
    prefix = concat(
        lit(f'{{"{JSON_KEYS["complaint_id"]}":'),
        to_json_number(col("complaint_id")),
        lit(","),
    )
    message = overlay(to_json_record(LEGACY_TELEMETRY, values), prefix, 1, 1)
    return readings.withColumn("payload", message.cast("binary"))
