"""Build training rows, features and labels for the complaint-type model from silver readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from mastwatch.functions.numbers import deterministic_rand
from mastwatch.ml.encoding import CategoryEncoder
from mastwatch.operators.quality import complete_cases
from mastwatch.schemas import TELEMETRY

SEED = 123
TARGET = "complaint_type"
PREDICTORS = (
    "signal_strength",
    "call_drop_rate",
    "data_transfer_speed",
    "region_name",
    "customer_satisfaction",
)
FEATURE_COLUMNS = tuple(
    "region_index" if name == "region_name" else name for name in PREDICTORS
)


def training_rows(silver: DataFrame, optional_columns: Sequence[str] = ()) -> DataFrame:
    """Return the id, predictors and target of readings with valid values in all fields except ``optional_columns``."""
    required_columns = [
        column for column in TELEMETRY.columns if column not in optional_columns
    ]
    return complete_cases(silver, required_columns).select(
        "reading_id", *PREDICTORS, TARGET
    )


def with_features(df: DataFrame, encoder: CategoryEncoder) -> DataFrame:
    """Add ``features``: the unscaled predictors as an array of doubles, with the region encoded as an index."""
    encoded_df = encoder.encode(df, "region_name", "region_index")
    return encoded_df.withColumn(
        "features", array(*FEATURE_COLUMNS).cast("array<double>")
    ).drop("region_index")


def feature_matrix(df: DataFrame, encoder: CategoryEncoder) -> DataFrame:
    """Return each reading's ``features`` and ``label``, the index of its complaint type."""
    return encoder.encode(with_features(df, encoder), TARGET, "label").select(
        "reading_id", "features", "label"
    )


def is_held_out(fraction: float = 0.2, seed: int = SEED) -> Column:
    """Flag a pseudo-random ``fraction`` of readings as the holdout set, independent of row order and file layout."""
    return deterministic_rand(seed, "held out", "reading_id") < fraction


def sample_rows(df: DataFrame, size: int = 500, seed: int = SEED) -> DataFrame:
    """Return a deterministic uniform sample of ``size`` readings, numbered by ``sample_no``.

    Each task keeps only the ``size`` rows with the smallest random keys, which avoids a full sort or shuffle.
    """
    keyed_df = df.select(
        deterministic_rand(seed, "sample", "reading_id").alias("draw"),
        struct(*df.columns).alias("row"),
    )
    return (
        keyed_df.orderBy("draw", "row")
        .limit(size)
        .agg(sort_array(collect_list(struct("draw", "row"))).alias("sample"))
        .select(posexplode("sample.row").alias("place", "row"))
        .select((col("place") + 1).alias("sample_no"), "row.*")
    )
