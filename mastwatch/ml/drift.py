"""Data drift since the model's training period, measured as a weekly population stability index (PSI)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit, log, trunc, when

from mastwatch.functions.times import utc_date
from mastwatch.ml.encoding import CATEGORY_COLUMNS
from mastwatch.ml.features import PREDICTORS
from mastwatch.operators.sequences import ChunkedWindow, running_sum
from mastwatch.session import materialize

NUMERIC_COLUMNS = tuple(name for name in PREDICTORS if name not in CATEGORY_COLUMNS)
# Lower bound on bin proportions, which keeps the PSI term finite when a bin is empty on one side.
MIN_SHARE = 1e-4


def weekly_drift(df: DataFrame, trained_until: datetime) -> DataFrame:
    """Compute the PSI per UTC week for readings received from ``trained_until`` on, using all earlier ones as the baseline.

    ``df`` must contain complete readings. Returns ``week_start`` (a Monday), ``column_name``, ``reading_count`` and
    ``stability_index`` for the predictors and the target. Numeric columns are binned by the baseline's exact deciles
    and categorical columns by value. The result is empty if there is no baseline.
    """
    is_baseline = col("received_at") < lit(trained_until)
    week_start = when(~is_baseline, trunc(utc_date("received_at"), "week")).alias(
        "week_start"
    )
    readings = materialize(df.select(week_start, *NUMERIC_COLUMNS, *CATEGORY_COLUMNS))
    baseline_size = readings.filter("week_start IS NULL").count()
    deciles = _compute_deciles(readings.filter("week_start IS NULL"), baseline_size)
    bins = {
        name: sum(((col(name) > edge).cast("int") for edge in deciles[name]), lit(0))
        for name in NUMERIC_COLUMNS
    }
    bin_counts = materialize(
        readings.withColumns(
            {name: bin_index.cast("string") for name, bin_index in bins.items()}
        )
        .unpivot("week_start", None, "column_name", "bin")
        .groupBy("week_start", "column_name", "bin")
        .count()
    )

    expected = (col("count") / baseline_size).alias("expected")
    baseline = bin_counts.filter("week_start IS NULL").select(
        "column_name", "bin", expected
    )
    weekly_counts = bin_counts.filter("week_start IS NOT NULL")
    weekly_totals = weekly_counts.groupBy("week_start", "column_name").agg(
        F.sum("count").alias("reading_count")
    )
    # Compute the PSI as if all bins were empty, then correct for non-empty ones. This avoids cross joining weeks and bins.
    empty_bin_term = _psi_term(lit(0), col("expected"))
    correction = (
        _psi_term(col("count") / col("reading_count"), col("expected")) - empty_bin_term
    )
    return (
        weekly_counts.join(weekly_totals, ["week_start", "column_name"])
        .join(baseline, ["column_name", "bin"], "left")
        .groupBy(*weekly_totals.columns)
        .agg(F.sum(correction).alias("correction"))
        .join(
            baseline.groupBy("column_name").agg(
                F.sum(empty_bin_term).alias("if_empty")
            ),
            "column_name",
        )
        .select(
            *weekly_totals.columns,
            expr("greatest(if_empty + correction, 0) AS stability_index"),
        )
    )


def _psi_term(actual: Column, expected: Column) -> Column:
    actual, expected = (
        greatest(proportion, lit(MIN_SHARE)) for proportion in (actual, expected)
    )
    return (actual - expected) * log(actual / expected)


def _compute_deciles(baseline: DataFrame, row_count: int) -> dict[str, list[float]]:
    """Return the nine exact deciles of each numeric column. Pre-aggregation reduces each frequent value to one row."""
    values = baseline.unpivot([], list(NUMERIC_COLUMNS), "column_name", "value")
    value_counts = materialize(values.groupBy("column_name", "value").count())
    cumulative_counts = (
        ChunkedWindow.of(value_counts, ["column_name"], ["value"])
        .with_columns(up_to=running_sum(col("count")))
        .rows
    )
    decile_ranks = lit([-(-decile * row_count // 10) for decile in range(1, 10)])
    matching_ranks = F.filter(
        decile_ranks,
        lambda rank: rank.between(col("up_to") - col("count") + 1, col("up_to")),
    )
    decile_rows = cumulative_counts.select(
        "column_name", "value", explode(matching_ranks)
    ).collect()
    return {
        name: [row.value for row in decile_rows if row.column_name == name]
        for name in NUMERIC_COLUMNS
    }
