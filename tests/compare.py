"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from mastwatch.plans.registry import PLANS
from mastwatch.sources.datasets import DATASET_SCHEMAS


def run_selected_plans(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Yield a dict of futures with the DataFrame and Arrow table of each plan selected by the module's tests.

    Intended for use in a fixture. Plans run concurrently because on small inputs each spends most of its time waiting.
    """

    def run_plan(name: str) -> tuple[DataFrame, pa.Table]:
        result_df = PLANS[name](spark, data_dir)
        return result_df, result_df.toArrow()

    plan_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_plan, name) for name in plan_names}
        pool.shutdown(cancel_futures=True)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return (column name, type) pairs, ignoring type parameters such as time zones and list element names."""
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table
    ]
    indices_floats_last = sorted(
        range(len(columns)), key=lambda index: pa.types.is_floating(columns[index].type)
    )

    def to_sort_key(value) -> tuple:
        if isinstance(value, float):
            # The small offset keeps short decimals away from rounding boundaries.
            return (1,) if math.isnan(value) else (2, round(value + 1.2345e-7, 6))
        return (0,) if value is None else (2, value)

    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows, key=lambda row: [to_sort_key(row[index]) for index in indices_floats_last]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
