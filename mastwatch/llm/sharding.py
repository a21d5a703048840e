"""Sharding by proportional stratified interleaving.

The rows of each source are shuffled and spaced evenly between 0 and 1. When sorted by that fractional rank, every
contiguous range of the corpus, and therefore every shard, preserves the overall source proportions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from mastwatch.operators.sequences import with_ranks
from mastwatch.operators.skew import find_hot_keys
from mastwatch.session import materialize, get_shuffle_parallelism

_RANGES_PER_TASK = 32


def assign_shards(
    docs: DataFrame, num_shards: int, stratify_by: str = "source", seed: int = 0
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot``, a consecutive zero-based position within that shard.

    Shard sizes differ by at most one row, and each shard preserves the distribution of the ``stratify_by`` column.
    The result depends on the rows and the ``seed``, not on input partitioning. Each task holds only a narrow range
    of any stratum. All columns go through two shuffles, so pass only those that the shards need.

    Null is treated as its own stratum. Texts are not inspected. Rows that share a ``doc_id``, including null, are
    adjacent in their stratum, ordered by a hash of the row, and each duplicate row gets its own slot. Existing
    ``shard`` and ``slot`` columns are replaced. With fewer rows than shards, some shards stay empty, and empty
    input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = docs.select(
        struct("*").alias("row"),
        struct(stratify_by).alias("group"),
        _uniform(seed, "order", col("doc_id")).alias("point"),
    ).withColumn("tie_break", _uniform(seed, "tie", to_json("row")))
    ranked_df = (
        _rank_within_groups(keyed_df)
        if find_hot_keys(keyed_df, ["point"]) is None
        else _rank_in_chunks(keyed_df)
    )
    # Give each stratum its own random offset. Otherwise all single-row strata would land in the middle shard.
    fractional_rank = (col("rank") + _uniform(seed, "phase", col("group"))) / col(
        "total"
    )
    interleaved_df = materialize(
        ranked_df.select(
            "row", lit(0).alias("group"), fractional_rank.alias("point"), "tie_break"
        )
    )
    sharded_df = _rank_within_groups(interleaved_df).withColumn(
        "shard", expr(f"rank * {num_shards} DIV total")
    )
    slot = expr(f"rank - (shard * total + {num_shards - 1}) DIV {num_shards}")
    output_row = (
        col("row").withField("shard", col("shard").cast("int")).withField("slot", slot)
    )
    return sharded_df.select(output_row.alias("row")).select("row.*")


def write_shards(
    sharded_df: DataFrame, path: str, file_format: str = "parquet"
) -> None:
    """Write the output of :func:`assign_shards` to a new directory, with one ``shard=N`` partition per shard.

    Multiple tasks may write one shard. Reading its files in part-number order yields its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.format(file_format).partitionBy("shard").save(path)


def _uniform(seed: int, salt: str, value: Column) -> Column:
    """Hash ``value`` to a deterministic, uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), lit(salt), value), 11) / (1 << 53)


def _rank_within_groups(df: DataFrame) -> DataFrame:
    """Add each row's zero-based ``rank`` by ``point`` within its ``group``, and the group's row count as ``total``.

    Points are uniform over [0, 1), so equal-width buckets are ranked independently and offset by cumulative counts.
    """
    bucketed_df = df.withColumn(
        "range",
        floor(
            col("point") * get_shuffle_parallelism(df.sparkSession) * _RANGES_PER_TASK
        ),
    )
    group_window = Window.partitionBy("group")
    offsets = (
        bucketed_df.groupBy("group", "range")
        .count()
        .withColumn(
            "before", F.sum("count").over(group_window.orderBy("range")) - col("count")
        )
        .withColumn("total", F.sum("count").over(group_window))
    )
    bucket_window = Window.partitionBy("group", "range").orderBy("point", "tie_break")
    rank = col("before") + row_number().over(bucket_window) - 1
    return bucketed_df.join(offsets, ["group", "range"]).select(
        *df.columns, rank.alias("rank"), "total"
    )


def _rank_in_chunks(df: DataFrame) -> DataFrame:
    """Rank like :func:`_rank_within_groups` when a hot id maps many rows to one point, which bucketing cannot split."""
    # Identical rows may come in any order, so any unique id works as a tiebreaker, provided it is materialized.
    materialized_df = materialize(df.withColumn("copy", monotonically_increasing_id()))
    ranked_df = with_ranks(
        materialized_df, ["group"], ["point", "tie_break", "copy"]
    ).rows
    return ranked_df.select(
        *df.columns, (col("rank") - 1).alias("rank"), col("size").alias("total")
    )
