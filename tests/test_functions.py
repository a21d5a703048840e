"""Tests for timestamp, numeric and random-number column expressions."""

from __future__ import annotations

from datetime import UTC, date, datetime
from math import inf, nan

from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr

from mastwatch.functions import numbers, times
from mastwatch.session import create_small_df
from tests.awkward import INVALID_TIMESTAMPS, EDGE_CASE_TIMESTAMPS
from tests.builders import collect_dicts


def evaluate_expression(spark, cases, data_type, expression):
    df = create_small_df(spark, [(case,) for case in cases], f"value {data_type}")
    return [
        row["result"] for row in collect_dicts(df.select(expression.alias("result")))
    ]


def test_invalid_timestamps_parse_to_null(spark):
    assert set(
        evaluate_expression(
            spark,
            [*INVALID_TIMESTAMPS, None],
            "string",
            times.try_parse_timestamp("value"),
        )
    ) == {None}


def test_timestamps_parse_and_format_as_utc_regardless_of_session_time_zone(spark):
    parsed = times.try_parse_timestamp("value")
    expected = [
        datetime.fromisoformat(text).replace(tzinfo=UTC)
        for text in EDGE_CASE_TIMESTAMPS
    ]
    assert (
        evaluate_expression(spark, EDGE_CASE_TIMESTAMPS, "string", parsed) == expected
    )
    assert (
        evaluate_expression(
            spark, EDGE_CASE_TIMESTAMPS, "string", times.clock_text(parsed)
        )
        == EDGE_CASE_TIMESTAMPS
    )


def test_days_and_months_change_at_utc_midnight(spark):
    cases = ["1969-12-31 23:59:59", "2024-01-31 23:59:59", "2024-02-01 00:00:00"]
    parsed = times.try_parse_timestamp("value")
    days = evaluate_expression(spark, cases, "string", times.utc_date(parsed))
    months = evaluate_expression(
        spark, cases, "string", times.month_key(times.utc_month(parsed))
    )
    assert days == [date(1969, 12, 31), date(2024, 1, 31), date(2024, 2, 1)]
    assert months == ["1969-12", "2024-01", "2024-02"]


def test_decimal_text_never_uses_scientific_notation(spark):
    cases = {
        42.0: "42.0",
        -500000042.0: "-500000042.0",
        12345678.25: "12345678.25",
        1e20: "100000000000000000000.0",
        0.5: "0.5",
        1e-5: "0.00001",
        -1.25e-7: "-0.000000125",
        nan: "NaN",
        -inf: "-Infinity",
        None: None,
    }
    assert evaluate_expression(
        spark, cases, "double", numbers.decimal_text(col("value"))
    ) == list(cases.values())


def test_to_json_number_formats_whole_numbers_as_integers(spark):
    cases = {
        100.0: "100",
        1e20: "100000000000000000000",
        1.05: "1.05",
        inf: "null",
        nan: "null",
        None: "null",
    }
    assert evaluate_expression(
        spark, cases, "double", numbers.to_json_number(col("value"))
    ) == list(cases.values())


def test_deterministic_rand_is_uniform_and_independent_across_salts_and_seeds(spark):
    baseline = numbers.deterministic_rand(1, "a", "id")
    variants = [
        numbers.deterministic_rand(1, "b", "id"),
        numbers.deterministic_rand(2, "a", "id"),
    ]
    summary_df = spark.range(20_000).agg(
        F.min(baseline),
        F.max(baseline),
        avg(baseline),
        *(corr(baseline, variant) for variant in variants),
    )
    minimum, maximum, mean, *correlations = summary_df.first()
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1 and abs(mean - 0.5) < 0.01
    assert max(map(abs, correlations)) < 0.03
