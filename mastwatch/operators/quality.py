"""Named data quality rules, and the filters that apply them to produce silver readings.

A rule is a SQL predicate over bronze columns. A row passes only if it evaluates to true, so null fails. The
filters support batch and streaming DataFrames, and range predicates are pushed down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    expr,
    floor,
    inline,
    lit,
    struct,
    unix_seconds,
    when,
)

from mastwatch.functions.health import reading_count
from mastwatch.functions.numbers import is_finite
from mastwatch.functions.times import (
    HOUR,
    parse_validated_timestamp,
    try_parse_timestamp,
    valid_timestamp_condition,
    utc_date,
)
from mastwatch.operators.sequences import ChunkedWindow, aggregate_over_key, running_sum
from mastwatch.session import materialize

Rules = Mapping[str, str]

_VALID_EVENT_TIME = valid_timestamp_condition("event_time")

# Current devices: signal in dBm, drop rate on either of its two scales, speed in Mbps.
TELEMETRY_RULES: Rules = {
    "has_keys": "customer_id IS NOT NULL AND device_id IS NOT NULL",
    "has_attributes": (
        "region_name IS NOT NULL AND complaint_type IS NOT NULL"
        " AND customer_satisfaction IS NOT NULL AND NOT isnan(customer_satisfaction)"
    ),
    "valid_event_time": _VALID_EVENT_TIME,
    "valid_signal_strength": "signal_strength BETWEEN -120 AND -60",
    "valid_call_drop_rate": "call_drop_rate BETWEEN 0 AND 10",
    "valid_data_transfer_speed": "data_transfer_speed BETWEEN 20 AND 100",
}

# Legacy devices: signal in percent and lower transfer speeds. Only the three measures are required.
PERCENT_SCALE_RULES: Rules = {
    "valid_signal_strength": "signal_strength BETWEEN 0 AND 100",
    "valid_call_drop_rate": "call_drop_rate BETWEEN 0 AND 10",
    "valid_data_transfer_speed": "data_transfer_speed BETWEEN 5 AND 100",
}

GEO_RULES: Rules = {
    "valid_latitude": "latitude BETWEEN -90 AND 90",
    "valid_longitude": "longitude BETWEEN -180 AND 180",
    "valid_signal_strength": TELEMETRY_RULES["valid_signal_strength"],
}


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(
        " AND ".join(f"({condition})" for condition in rules.values()) or "true"
    )


def to_silver(bronze: DataFrame, rules: Rules = TELEMETRY_RULES) -> DataFrame:
    """Return readings that pass ``rules``, with ``event_time`` parsed to a timestamp (null if unparseable)."""
    is_time_validated = _VALID_EVENT_TIME in rules.values()
    event_time = (
        parse_validated_timestamp("event_time")
        if is_time_validated
        else try_parse_timestamp("event_time")
    )
    return filter_valid_rows(bronze, rules).withColumn("event_time", event_time)


def complete_cases(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of ``columns`` (all columns by default)."""
    for column, dtype in df.select(*(columns or df.columns)).dtypes:
        df = df.filter(
            is_finite(column) if dtype == "double" else col(column).isNotNull()
        )
    return df


def clean_geo_readings(geo: DataFrame) -> DataFrame:
    """Return geo readings with valid coordinates and signal strength, deduplicated by ``reading_id``.

    Redelivered duplicates are partially aggregated before the shuffle, so they do not cause skew.
    """
    return filter_valid_rows(geo, GEO_RULES).dropDuplicates(["reading_id"])


def failed_rules(rules: Rules) -> Column:
    """Return the comma-separated names of the rules a row fails, in rule order."""
    return concat_ws(
        ",", *(when(~expr(rule).eqNullSafe(True), name) for name, rule in rules.items())
    )


def get_rejected_rows(bronze: DataFrame, rules: Rules = TELEMETRY_RULES) -> DataFrame:
    """Return the original rows rejected by :func:`to_silver`, with a ``failed_rules`` column added."""
    return bronze.withColumn("failed_rules", failed_rules(rules)).filter(
        col("failed_rules") != ""
    )


def rule_outcomes_per_day(
    bronze: DataFrame, rules: Rules = TELEMETRY_RULES
) -> DataFrame:
    """Count passing and failing readings per rule and arrival date in a single scan."""
    outcomes = [
        struct(lit(name).alias("rule_name"), count_if(expr(rule)).alias("passed_count"))
        for name, rule in rules.items()
    ]
    return (
        bronze.groupBy(utc_date("received_at").alias("arrival_date"))
        .agg(reading_count(), array(*outcomes).alias("outcomes"))
        .select("arrival_date", "reading_count", inline("outcomes"))
        .withColumn("failed_count", col("reading_count") - col("passed_count"))
        .drop("reading_count")
    )


def lateness_profile(silver: DataFrame) -> DataFrame:
    """Return a histogram of event-to-arrival delay in whole hours, with the cumulative share of readings."""
    delay_seconds = unix_seconds("received_at") - unix_seconds("event_time")
    histogram = materialize(
        silver.groupBy(floor(delay_seconds / HOUR).alias("delay_hours")).agg(
            reading_count()
        )
    )
    count = col("reading_count")
    return (
        ChunkedWindow.of(histogram, [], ["delay_hours"])
        .with_columns(so_far=running_sum(count), total=aggregate_over_key(F.sum, count))
        .rows.select(
            "delay_hours",
            count,
            (col("so_far") / col("total")).alias("cumulative_share"),
        )
    )


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with the ``row_count`` and ``column_count`` of ``df``, even if it is empty."""
    return df.agg(
        F.count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )
