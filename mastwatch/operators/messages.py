"""Audits of raw broker records: consumed offsets, offset gaps and JSON key usage."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    expr,
    inline,
    length,
    lit,
    octet_length,
    struct,
    try_add,
    zip_with,
)

from mastwatch.operators.codec import object_keys, payload_text
from mastwatch.operators.sequences import ChunkedWindow, previous_row
from mastwatch.schemas import RecordSchema
from mastwatch.session import materialize


def payload_bytes() -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return coalesce(octet_length("payload"), lit(0)).cast("bigint")


def union_with_source_label(
    sources: Mapping[str, DataFrame], label_col: str = "source_name"
) -> DataFrame:
    """Union DataFrames by column name, labelling each row with its source. Missing columns are filled with null."""
    labelled = [
        df.select(lit(name).alias(label_col), "*") for name, df in sources.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def partition_positions(messages: DataFrame) -> DataFrame:
    """Return the first offset, next offset to read, message count and payload bytes per broker partition."""
    return messages.groupBy("partition_no").agg(
        F.min("offset_no").alias("first_offset"),
        (F.max("offset_no") + 1).alias("next_offset"),
        count("*").alias("message_count"),
        F.sum(payload_bytes()).alias("payload_bytes"),
    )


def key_usage(
    messages: DataFrame, schema: RecordSchema, redelivers: bool = True
) -> DataFrame:
    """Profile each top-level JSON key: message count, first and last seen times, and whether ``schema`` declares it.

    Set ``redelivers=False`` for sources that never redeliver a message, to skip deduplication and its shuffle.
    """
    keys = object_keys(payload_text()).alias("json_keys")
    message_keys = messages.select("message_id", "received_at", keys)
    return (
        (message_keys.distinct() if redelivers else message_keys)
        # explode_outer stops Spark from inferring a filter that would parse each payload two more times.
        .select("received_at", explode_outer("json_keys").alias("json_key"))
        .filter(col("json_key").isNotNull())
        .groupBy("json_key")
        .agg(
            count("*").alias("message_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("is_declared", col("json_key").isin(schema.json_keys))
    )


def lost_offset_ranges(messages: DataFrame) -> DataFrame:
    """Find the maximal ranges of missing offsets within each ``source_name`` and ``partition_no``.

    Offsets are first packed into 64-bit bitmaps, one bit per offset. This deduplicates them and shrinks
    the shuffle and the subsequent ordered comparison by up to 64x.
    """
    partition_keys = ["source_name", "partition_no"]
    bitmaps = materialize(
        messages.groupBy(*partition_keys, expr("offset_no & -64").alias("base")).agg(
            expr("bit_or(shiftleft(1L, int(offset_no & 63)))").alias("bits")
        )
    )
    with_previous = ChunkedWindow.of(bitmaps, partition_keys, ["base"]).with_columns(
        previous=previous_row("base", "bits")
    )
    previous_offset = col("previous.base") + length(F.bin("previous.bits")) - 1
    present_offsets = expr(
        "transform(filter(sequence(0, 63), bit -> getbit(bits, bit) = 1), bit -> base + bit)"
    )

    def build_gap(lower: Column, upper: Column) -> Column:
        return struct(
            try_add(lower, lit(1)).alias("first_lost"),
            try_add(upper, lit(-1)).alias("last_lost"),
        )

    return (
        with_previous.rows.filter(
            (col("bits") != -1) | (previous_offset != col("base") - 1)
        )
        .withColumn("present", present_offsets)
        .select(
            *partition_keys,
            inline(
                zip_with(
                    concat(array(previous_offset), "present"), "present", build_gap
                )
            ),
        )
        .filter("first_lost <= last_lost")
        .withColumn("lost_count", col("last_lost") - col("first_lost") + 1)
    )
