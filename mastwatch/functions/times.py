"""UTC time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

HOUR = 3_600
DAY = 86_400

# Device timestamps use yyyy-MM-dd HH:mm:ss. The regex validates the format and a cast rejects
# invalid dates. Together they cost about half as much as parsing with a format string.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def valid_timestamp_condition(col_name: str) -> str:
    """Return a SQL predicate that checks whether ``col_name`` holds a valid device timestamp string."""
    return f"{col_name} RLIKE r'{_TIMESTAMP_PATTERN}' AND try_cast({col_name} AS TIMESTAMP_NTZ) IS NOT NULL"


def parse_validated_timestamp(col_name: str) -> Column:
    """Parse a string that already passed :func:`valid_timestamp_condition` as a UTC timestamp."""
    since_epoch = col(col_name).try_cast("timestamp_ntz") - expr(_EPOCH)
    return timestamp_seconds(since_epoch.cast("bigint"))


def try_parse_timestamp(col_name: str) -> Column:
    """Parse a device timestamp string as UTC, returning null for other formats or invalid dates."""
    return when(
        expr(valid_timestamp_condition(col_name)), parse_validated_timestamp(col_name)
    )


def clock_text(instant: Column | str) -> Column:
    """Format a timestamp in the device format (yyyy-MM-dd HH:mm:ss), in UTC."""
    return timestamp_add("SECOND", unix_seconds(instant), expr(_EPOCH)).cast("string")


def period_number(instant: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the epoch and a timestamp."""
    return floor(unix_seconds(instant) / period_seconds)


def period_start(instant: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return timestamp_seconds(period_number(instant, period_seconds) * period_seconds)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(instant, DAY).cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month. Group by this and format once per group."""
    return trunc(utc_date(instant), "month")


def month_key(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date_col, "yyyy-MM")
