"""Fixed-size sketches that approximate metrics whose exact computation would shuffle every id or value."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from mastwatch.functions.health import NETWORK_MEASURES, reading_count
from mastwatch.functions.times import month_key, utc_date, utc_month
from mastwatch.session import create_small_df

FREQUENT_CUSTOMERS_SCHEMA = "customer_id string, reading_estimate bigint"


def active_counts(silver: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct devices, customers and complaints per region and day. A null date means all time.

    Uses HyperLogLog sketches with ``2**precision`` registers (about 0.8% standard error by default).
    All-time estimates are unions of the daily sketches, so readings are scanned once.
    """

    def build_hll_sketch(column: str) -> Column:
        # Hash first so that doubles and empty strings, which the sketch would skip, are counted.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), precision
        )

    entities = ("device", "customer", "complaint")
    daily_sketches = silver.groupBy(
        "region_name", utc_date("event_time").alias("day")
    ).agg(
        reading_count(),
        *(build_hll_sketch(f"{entity}_id").alias(entity) for entity in entities),
    )
    return (
        daily_sketches.withColumn("event_date", explode(array("day", lit(None))))
        .groupBy("region_name", "event_date")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            *(
                hll_sketch_estimate(hll_union_agg(entity)).alias(f"{entity}_estimate")
                for entity in entities
            ),
        )
    )


def measure_percentiles(
    silver: DataFrame,
    percentiles: Sequence[int] = (5, 50, 95),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of each network measure per region and month, within ``rank_error`` in rank."""
    fractions = [percentile / 100 for percentile in percentiles]
    accuracy = round(1 / rank_error)
    return (
        silver.groupBy("region_name", utc_month("event_time").alias("month"))
        .agg(
            reading_count(),
            *(
                percentile_approx(m, fractions, accuracy).alias(m)
                for m in NETWORK_MEASURES
            ),
        )
        .unpivot(
            ["region_name", "month", "reading_count"],
            list(NETWORK_MEASURES),
            "metric_name",
            "estimates",
        )
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .withColumns(
            {
                "month_key": month_key("month"),
                "pct": lit(list(percentiles))[col("place")],
            }
        )
        .select(
            "region_name",
            "month_key",
            "metric_name",
            "pct",
            "reading_count",
            "estimate",
        )
    )


def summarise_customers(silver: DataFrame, num_counters: int) -> DataFrame:
    """Build a Misra-Gries summary of at most ``num_counters`` customers per partition, without a shuffle.

    An extra row with a null ``customer_id`` holds the partition's exact reading count.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"customer_id": pa.string(), "reading_estimate": pa.int64()})
        summary, total = schema.empty_table(), 0
        for batch in batches:
            total += len(batch)
            batch_counts = pa.table(
                batch["customer_id"].drop_null().value_counts().flatten(), schema=schema
            )
            merged = (
                pa.concat_tables([summary, batch_counts])
                .group_by("customer_id")
                .aggregate([("reading_estimate", "sum")])
            )
            customers, counts = merged.sort_by(
                [("reading_estimate_sum", "descending")]
            ).columns
            decrement = counts[num_counters] if len(counts) > num_counters else 0
            summary = pa.table(
                [customers, pc.subtract(counts, decrement)], schema=schema
            )[:num_counters]
        yield from summary.to_batches()
        yield pa.record_batch([[None], [total]], schema=schema)

    return silver.select("customer_id").mapInArrow(
        summarise_partition, FREQUENT_CUSTOMERS_SCHEMA
    )


def merge_summaries(summaries: DataFrame, num_counters: int) -> DataFrame:
    """Merge any number of Misra-Gries summaries into one with at most ``num_counters`` customers.

    Each estimate undercounts by at most ``1 / (num_counters + 1)`` of all readings, regardless of
    partitioning and batching (Agarwal et al., "Mergeable summaries", PODS 2012).
    """
    top_rows = (
        summaries.groupBy("customer_id")
        .agg(F.sum("reading_estimate").alias("reading_estimate"))
        .orderBy(desc("reading_estimate"), asc_nulls_first("customer_id"))
        .take(num_counters + 2)
    )
    total = top_rows[:1]
    candidates = top_rows[1 : num_counters + 1]
    overflow = top_rows[num_counters + 1 :]
    decrement = overflow[0].reading_estimate if overflow else 0
    estimates = [
        (customer, count - decrement)
        for customer, count in candidates
        if count > decrement
    ]
    return create_small_df(
        summaries.sparkSession, [*total, *estimates], FREQUENT_CUSTOMERS_SCHEMA
    )


def heavy_customers(
    summary: DataFrame, min_share: float, num_counters: int
) -> DataFrame:
    """Return heavy-hitter candidates: customers who may account for at least ``min_share`` of the readings."""
    total = (
        summary.filter(col("customer_id").isNull()).select("reading_estimate").scalar()
    )
    return (
        summary.filter(col("customer_id").isNotNull())
        .withColumn("total_readings", total)
        .filter(
            col("reading_estimate")
            >= col("total_readings") * (min_share - 1 / (num_counters + 1))
        )
    )
