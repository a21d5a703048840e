"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from mastwatch.session import get_shuffle_parallelism

# A key with fewer rows than this is never worth splitting.
MIN_HOT_ROWS = 2_000
# Each split is a fraction of the average task size, so two splits in one task cause little skew.
_SPLITS_PER_TASK = 4
# A small sample is enough to detect hot keys, and avoids shuffling many rare keys.
SKEW_SAMPLE_FRACTION = 0.02

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HotKeys:
    """Keys whose row count exceeds half the average number of rows per task.

    There are fewer than two such keys per task, so ``table`` is bounded regardless of input size. Its
    columns are ``hot_key``, as built by :func:`key_struct`, and ``pieces``, the number of splits of about
    ``piece_rows`` rows each that the key needs.
    """

    table: DataFrame
    piece_rows: float


def key_struct(keys: Sequence[str]) -> Column:
    """Combine the key columns into a struct for null-safe comparison, or a constant if ``keys`` is empty."""
    return struct(*keys) if keys else lit(0)


def materialise_bounded(df: DataFrame) -> DataFrame | None:
    """Collect ``df`` into a local DataFrame, or return None if it is empty. ``df`` must be provably small."""
    arrow_table = df.toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table, df.schema)
        if arrow_table.num_rows
        else None
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys by estimating per-key row counts in one pass. Return None if there are none.

    The estimate affects only how work is distributed, never the query results.
    """
    return detect_hot_keys_from_sample(df.sample(SKEW_SAMPLE_FRACTION, seed=0), keys)


def detect_hot_keys_from_sample(
    sample_df: DataFrame, keys: Sequence[str]
) -> HotKeys | None:
    """Detect a dataset's hot keys from ``sample_df``, a random sample taken at ``SKEW_SAMPLE_FRACTION``."""
    key_counts = sample_df.groupBy(*keys).agg(
        (count("*") / SKEW_SAMPLE_FRACTION).alias("_rows")
    )
    total_splits = get_shuffle_parallelism(sample_df.sparkSession) * _SPLITS_PER_TASK
    hot_keys_df = (
        key_counts.withColumn(
            "_piece_rows", key_counts.agg(F.sum("_rows") / total_splits).scalar()
        )
        .filter(
            (col("_rows") > 2 * col("_piece_rows")) & (col("_rows") >= MIN_HOT_ROWS)
        )
        .select(
            key_struct(keys).alias("hot_key"),
            expr("ceil(_rows / _piece_rows) AS pieces"),
            "_piece_rows",
        )
    )
    table = materialise_bounded(hot_keys_df)
    if table is None:
        return None
    log.info("spreading the hot values of %s over several tasks", list(keys))
    return HotKeys(table.drop("_piece_rows"), table.first()["_piece_rows"])


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join, salting the hot keys of ``df`` to mitigate skew.

    Hot-key rows are salted with a hash of the ``spread_by`` columns, and only their matching lookup rows are
    replicated for each salt value. The salt is deterministic, so task retries are safe. For hot key detection,
    ``count_in`` can supply a DataFrame that has the same keys as ``df`` but is cheaper to scan.
    """
    if how not in ("inner", "left"):
        raise ValueError("copied lookup rows make only inner and left joins correct")
    hot_keys = find_hot_keys(df if count_in is None else count_in, join_keys)
    if hot_keys is None:
        return df.join(lookup_df, list(join_keys), how)

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        tagged_df = input_df.join(
            broadcast(hot_keys.table), key_struct(join_keys) == col("hot_key"), "left"
        )
        return tagged_df.select(*input_df.columns, salt.alias("_salt"))

    num_splits = coalesce("pieces", lit(1))
    salted_df = add_salt(df, pmod(xxhash64(*spread_by), num_splits))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_splits - 1)))
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
