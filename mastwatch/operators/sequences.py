"""Exact window functions that tolerate key skew.

A standard window sends all rows of a key to one task. This module range-partitions each hot key into chunks,
using boundaries sampled from the sort order. The window is evaluated within each chunk, then corrected using
one-row summaries of the other chunks. Sampling affects only load balancing, never the result. If there are
no hot keys, the plan is a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    every,
    flatten,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from mastwatch.functions.numbers import deterministic_rand
from mastwatch.operators.skew import (
    SKEW_SAMPLE_FRACTION,
    HotKeys,
    detect_hot_keys_from_sample,
    key_struct,
    materialise_bounded,
)
from mastwatch.session import cached, materialize

Aggregate = Callable[[Column], Column]

# Minimum number of sampled rows per chunk when a key is split.
MIN_CHUNK_ROWS = 32

_CHUNK = "_chunk"


@dataclass(frozen=True)
class ChunkedFunction:
    """A window function decomposed into four steps for per-chunk evaluation.

    ``within`` evaluates the function within a chunk. ``summary`` aggregates a chunk, given the sort key.
    ``across`` computes each chunk's carry-over from its key's summaries, and ``combine`` merges that value
    with the chunk-local result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def _frame_through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def previous_row(*columns: Column | str) -> ChunkedFunction:
    """Return a struct of ``columns`` from the previous row (lag), or null for a key's first row."""
    row = struct(*columns)
    return ChunkedFunction(
        within=lag(row).over,
        summary=lambda order: max_by(row, order),
        across=lambda summary, window: lag(summary).over(window),
    )


def next_row(*columns: Column | str) -> ChunkedFunction:
    """Return a struct of ``columns`` from the next row (lead), or null for a key's last row."""
    row = struct(*columns)
    return ChunkedFunction(
        within=lead(row).over,
        summary=lambda order: min_by(row, order),
        across=lambda summary, window: lead(summary).over(window),
    )


def last_non_null(value: Column) -> ChunkedFunction:
    """Return the last non-null ``value`` up to and including the current row (forward fill)."""
    return ChunkedFunction(
        within=lambda rows: last(value, ignorenulls=True).over(
            _frame_through_current_row(rows)
        ),
        summary=lambda order: max_by(value, when(value.isNotNull(), order)),
        across=lambda summary, window: last(summary, ignorenulls=True).over(
            _frame_before_current_row(window)
        ),
    )


def running_sum(value: Column) -> ChunkedFunction:
    """Return the cumulative sum of ``value`` through the current row. ``value`` must not be null."""
    return ChunkedFunction(
        within=lambda rows: F.sum(value).over(_frame_through_current_row(rows)),
        summary=lambda order: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            _frame_before_current_row(window)
        ),
        combine=lambda local, carryover: local + coalesce(carryover, lit(0)),
    )


def row_number() -> ChunkedFunction:
    """Return the 1-based row number as a bigint."""
    return running_sum(lit(1))


def aggregate_over_key(agg_func: Aggregate, value: Column) -> ChunkedFunction:
    """Aggregate ``value`` over all rows of the key using ``F.sum``, ``F.min`` or ``F.max``."""
    return ChunkedFunction(
        within=lambda rows: agg_func(value).over(_unbounded_frame(rows)),
        summary=lambda order: agg_func(value),
        across=lambda summary, window: agg_func(summary).over(_unbounded_frame(window)),
        combine=lambda local, carryover: coalesce(carryover, local),
    )


@dataclass(frozen=True)
class ChunkedWindow:
    """A window partitioned by ``keys`` and sorted ascending by ``order``. Its functions share one shuffle."""

    chunked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> ChunkedWindow:
        """Build a chunked window over ``rows``. Empty ``keys`` define a global window.

        The last ``order`` column must break all ties. The input is scanned more than once, so materialize it
        first if it is downstream of a shuffle.
        """
        is_sampled = (
            deterministic_rand(0, "census", *keys, order[-1]) < SKEW_SAMPLE_FRACTION
        )
        with cached(rows.select(*keys, *order).filter(is_sampled)) as sample_df:
            hot_keys = detect_hot_keys_from_sample(sample_df, keys)
            boundaries_df = (
                None
                if hot_keys is None
                else _compute_chunk_boundaries(sample_df, keys, order, hot_keys)
            )
        chunked_df = rows.withColumn(_CHUNK, lit(0))
        if boundaries_df is None:
            return cls(chunked_df, keys, order, None)
        return cls(
            _assign_chunks(chunked_df, struct(*keys, *order), boundaries_df),
            keys,
            order,
            hot_keys,
        )

    @property
    def rows(self) -> DataFrame:
        return self.chunked.drop(_CHUNK)

    def sorted_chunks(self) -> DataFrame:
        """Repartition and sort so that each chunk can be scanned in order within a single partition."""
        partitioned_df = self.chunked.repartition(*self.keys, _CHUNK)
        return partitioned_df.sortWithinPartitions(*self.keys, *self.order).drop(_CHUNK)

    def with_columns(self, **functions: ChunkedFunction) -> ChunkedWindow:
        """Add one column per function. Functions may reference columns added by earlier calls."""
        chunk_window = Window.partitionBy(*self.keys, _CHUNK).orderBy(*self.order)
        df = self.chunked.withColumns(
            {name: func.within(chunk_window) for name, func in functions.items()}
        )
        if self.hot is not None:
            join_condition = struct(*self.keys, _CHUNK) == col("_heir")
            combined = {
                name: func.combine(col(name), col("_inherited")[name])
                for name, func in functions.items()
            }
            df = df.join(
                broadcast(self._inheritance(functions)), join_condition, "left"
            )
            df = df.withColumns(combined).drop("_heir", "_inherited")
        return replace(self, chunked=df)

    def _inheritance(self, functions: dict[str, ChunkedFunction]) -> DataFrame:
        """Return one carry-over row per hot-key chunk: a few rows per task, regardless of input size."""
        sort_key = struct(*self.order)
        summaries = (
            _filter_hot_key_rows(self.chunked, self.keys, self.hot)
            .groupBy(*self.keys, _CHUNK)
            .agg(
                *(
                    func.summary(sort_key).alias(name)
                    for name, func in functions.items()
                )
            )
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(_CHUNK)
        carryover = [
            func.across(col(name), summary_window).alias(name)
            for name, func in functions.items()
        ]
        chunk_key = struct(*self.keys, _CHUNK)
        return materialise_bounded(
            summaries.select(
                chunk_key.alias("_heir"), struct(*carryover).alias("_inherited")
            )
        )


def _filter_hot_key_rows(
    rows: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    if not keys:
        return rows
    return rows.join(
        broadcast(hot_keys.table), key_struct(keys) == col("hot_key"), "left_semi"
    )


def _compute_chunk_boundaries(
    sample_df: DataFrame, keys: Sequence[str], order: Sequence[str], hot_keys: HotKeys
) -> DataFrame | None:
    """Return one row with ``cuts``, a sorted array of (key, order) chunk boundaries, or None if there are none.

    The sample has a fixed number of rows per chunk, so it scales with the task count rather than the row count.
    """
    is_sampled = deterministic_rand(0, "cut points", *keys, *order) < MIN_CHUNK_ROWS / (
        hot_keys.piece_rows * SKEW_SAMPLE_FRACTION
    )
    candidates_df = (
        _filter_hot_key_rows(sample_df, keys, hot_keys)
        .filter(is_sampled)
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct(*keys, *order))).alias("points"))
    )

    def is_boundary(point: Column, index: Column) -> Column:
        is_interior = index.between(MIN_CHUNK_ROWS, size("points") - MIN_CHUNK_ROWS)
        return is_interior & (index % MIN_CHUNK_ROWS == 0)

    boundaries = sort_array(flatten(collect_list(F.filter("points", is_boundary))))
    return materialise_bounded(
        candidates_df.agg(boundaries.alias("cuts")).filter(size("cuts") > 0)
    )


def _assign_chunks(
    rows: DataFrame, sort_key: Column, boundaries_df: DataFrame
) -> DataFrame:
    """Set each row's chunk id to the number of boundaries at or before its ``sort_key``, using binary search."""
    boundaries = boundaries_df.scalar()
    for bit in reversed(
        range(boundaries_df.select(size("cuts")).first()[0].bit_length())
    ):
        candidate_chunk = col(_CHUNK) + (1 << bit)
        boundary_reached = get(boundaries, candidate_chunk - 1) <= sort_key
        rows = rows.withColumn(
            _CHUNK, when(boundary_reached, candidate_chunk).otherwise(col(_CHUNK))
        )
    return rows


def find_consecutive_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    state_col: str,
    aggregations: Mapping[str, Aggregate],
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with equal ``state_col`` (gaps and islands).

    Each run has a 1-based ``run_no``, the ``order`` values of its first row, and ``next_start``, the first order
    value of the next run. ``aggregations`` maps additional columns to ``F.sum``, ``F.min`` or ``F.max``.
    """
    window = ChunkedWindow.of(rows, keys, order)
    # Find runs within each chunk first, so only that much smaller result is merged across chunks.
    partial_runs = _collapse_runs(
        replace(window, hot=None), [*keys, _CHUNK], state_col, aggregations
    )
    if window.hot is None:
        return partial_runs.drop(_CHUNK)
    return _collapse_runs(
        replace(window, chunked=materialize(partial_runs)),
        keys,
        state_col,
        aggregations,
    )


def _collapse_runs(
    window: ChunkedWindow,
    group_cols: Sequence[str],
    state_col: str,
    aggregations: Mapping[str, Aggregate],
) -> DataFrame:
    is_run_start = col("_previous").isNull() | ~col("_previous")[state_col].eqNullSafe(
        col(state_col)
    )
    has_next_run = every(col("_next").isNotNull())
    start_col = window.order[0]
    return (
        window.with_columns(
            _previous=previous_row(state_col), _next=next_row(start_col)
        )
        .with_columns(run_no=running_sum(is_run_start.cast("int")))
        .chunked.groupBy(*group_cols, "run_no", state_col)
        .agg(
            *(
                F.max(when(is_run_start, col(column))).alias(column)
                for column in window.order
            ),
            *(
                agg_func(col(column)).alias(column)
                for column, agg_func in aggregations.items()
            ),
            when(has_next_run, F.max(col("_next")[start_col])).alias("next_start"),
        )
    )


def with_ranks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> ChunkedWindow:
    """Add the per-key ``rank`` and ``size`` (row count) columns required by :func:`quantile`."""
    return ChunkedWindow.of(rows, keys, order).with_columns(
        rank=row_number(), size=aggregate_over_key(F.sum, lit(1))
    )


def quantile(value_col: str, fraction: float) -> Column:
    """Return ``value_col`` on each key's row with rank ``ceil(size * fraction)``, and null on all other rows."""
    return when(col("rank") == ceil(col("size") * fraction), col(value_col))
