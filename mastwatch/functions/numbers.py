"""Expressions for formatting doubles as JSON or text and generating deterministic random numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    greatest,
    length,
    lit,
    printf,
    regexp_extract,
    regexp_replace,
    rint,
    shiftrightunsigned,
    substring_index,
    when,
    xxhash64,
)

_BIGINT_UPPER_BOUND = float(2**63)


def is_finite(number: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinity with null, since JSON cannot represent them."""
    return when(is_finite(number), number)


def decimal_text(number: Column) -> Column:
    """Format a double in fixed-point notation with at least one decimal place: 42.0, 500000042.0, 0.00001.

    A plain cast would produce 5.00000042E8, which would not match the id that a dashboard user types.
    """
    number_str = number.cast("string")
    fraction_digits = length(regexp_extract(number_str, r"\.(\d*?)0*E", 1))
    exponent = substring_index(number_str, "E", -1).try_cast("int")
    decimal_places = greatest(lit(1), fraction_digits - exponent)
    is_integer = (F.abs(number) < _BIGINT_UPPER_BOUND) & (number == rint(number))
    return (
        when(is_integer, concat(number.try_cast("bigint").cast("string"), lit(".0")))
        .when(
            number_str.contains("E"),
            printf(format_string("%%.%df", decimal_places), number),
        )
        .otherwise(number_str)
    )


def to_json_number(number: Column) -> Column:
    """Serialize a double as JSON, writing whole numbers as integers and non-finite values as ``null``."""
    return when(
        is_finite(number), regexp_replace(decimal_text(number), r"\.0$", "")
    ).otherwise("null")


def deterministic_rand(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the seed, salt and key columns.

    Unlike ``rand``, the result is stable across partitioning, row order and task retries. Different salts
    produce independent values.
    """
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), *key_cols), 11) / float(
        2**53
    )
