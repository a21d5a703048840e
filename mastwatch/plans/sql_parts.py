"""DuckDB SQL fragments shared by the plans' reference queries."""

from __future__ import annotations

from mastwatch.schemas import RecordSchema

RECEIVED_AT = "make_timestamp(epoch_us(received_at))"
EVENT_TIME = r"""CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    AND event_time >= '0001' THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END"""
IS_ANOMALOUS = "(signal_strength < -100 OR call_drop_rate > 0.7)"
LIKELY_COMPLAINT = """CASE WHEN signal_strength < -95 OR call_drop_rate > 0.7 THEN 'Network Issue'
    WHEN call_drop_rate > 0.5 THEN 'Service Disruption' END"""
AVG_METRICS = """avg(signal_strength) AS avg_signal_strength, avg(call_drop_rate) AS avg_call_drop_rate,
    avg(data_transfer_speed) AS avg_data_transfer_speed"""


def build_valid_cte(bronze_relation: str) -> str:
    """Build the ``valid`` CTE over a relation of decoded readings."""
    return f"""valid AS (
    SELECT * FROM (SELECT * REPLACE ({EVENT_TIME} AS event_time) FROM {bronze_relation})
    WHERE customer_id IS NOT NULL AND device_id IS NOT NULL AND region_name IS NOT NULL
      AND complaint_type IS NOT NULL AND NOT isnan(customer_satisfaction) AND event_time IS NOT NULL
      AND signal_strength BETWEEN -120 AND -60 AND call_drop_rate BETWEEN 0 AND 10
      AND data_transfer_speed BETWEEN 20 AND 100)"""


def build_json_objects_sql(messages_relation: str) -> str:
    """Build a subquery that adds an ``object`` column: the payload if it is a JSON object, otherwise null."""
    return f"""(
    SELECT *, CASE WHEN encode(text) = payload AND json_valid(text) AND regexp_matches(text, '^[[:space:]]*{{')
        THEN text END AS object
    FROM (SELECT *, decode(payload, 'replace') AS text FROM {messages_relation}))"""


def build_decoded_sql(messages_relation: str, schema: RecordSchema) -> str:
    """Build a subquery that selects each message's ID and decoded fields."""
    field_exprs = [
        (
            f"object ->> '{key}' AS {column}"
            if data_type == "string"
            else f"""CASE WHEN json_type(object, '{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(object ->> '{key}' AS DOUBLE) END AS {column}"""
        )
        for (column, data_type), key in zip(schema.fields.items(), schema.json_keys)
    ]
    return f"(SELECT message_id, {', '.join(field_exprs)} FROM {build_json_objects_sql(messages_relation)})"


# Shared CTEs. COMPLETE_CTES includes VALID_CTE; STAR_CTES requires a CTE named ``valid``.
VALID_CTE = build_valid_cte(
    f"(SELECT * REPLACE ({RECEIVED_AT} AS received_at) FROM telemetry_readings)"
)
COMPLETE_CTES = f"""{VALID_CTE},
complete AS (SELECT * FROM valid WHERE isfinite(complaint_id) AND isfinite(customer_satisfaction))"""
VALID_GEO_CTE = f"""mapped AS (
    SELECT DISTINCT * REPLACE ({RECEIVED_AT} AS received_at) FROM geo_readings
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND signal_strength BETWEEN -120 AND -60)"""
STAR_CTES = f"""dim_customers AS (SELECT DISTINCT customer_id, customer_satisfaction FROM valid),
dim_devices AS (SELECT DISTINCT device_id, region_name FROM valid),
dim_complaints AS (SELECT DISTINCT complaint_id, complaint_type, event_time FROM valid),
fact AS (
    SELECT customer_id, device_id, complaint_id, {AVG_METRICS}, count(*) AS total_complaints
    FROM valid GROUP BY ALL)"""

COMPLAINT_ID_TEXT = """CASE WHEN isnan(complaint_id) THEN 'NaN'
    WHEN isinf(complaint_id) THEN if(complaint_id > 0, 'Infinity', '-Infinity')
    WHEN complaint_id = floor(complaint_id) THEN printf('%.1f', complaint_id)
    ELSE CAST(complaint_id AS VARCHAR) END"""
