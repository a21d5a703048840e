"""Service KPIs computed from silver readings. The first six support both batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, unix_date, year

from mastwatch.functions.health import NETWORK_MEASURES, means, reading_count
from mastwatch.functions.times import month_key, utc_date, utc_month
from mastwatch.operators.skew import salted_join
from mastwatch.session import materialize


def signal_trend(silver: DataFrame, period: str = "1 day") -> DataFrame:
    """Compute mean signal per customer and UTC-aligned ``period`` window. Null event times are excluded."""
    return (
        silver.groupBy(F.window("event_time", period), "customer_id")
        .agg(reading_count(), *means("signal_strength"))
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "customer_id",
            "reading_count",
            "avg_signal_strength",
        )
    )


def call_drop_rates(silver: DataFrame) -> DataFrame:
    """Compute the mean call drop rate per customer."""
    return silver.groupBy("customer_id").agg(*means("call_drop_rate"))


def monthly_speed(silver: DataFrame) -> DataFrame:
    """Compute mean transfer speed per customer and ``month`` (the first day of the month)."""
    month = utc_month("event_time").alias("month")
    return silver.groupBy(month, "customer_id").agg(*means("data_transfer_speed"))


def regional_signal(silver: DataFrame) -> DataFrame:
    """Compute the reading count and mean signal per region."""
    return silver.groupBy("region_name").agg(reading_count(), *means("signal_strength"))


def complaint_counts(silver: DataFrame, *by: str) -> DataFrame:
    """Count readings per complaint type and any additional grouping columns in ``by``."""
    return silver.groupBy(*by, "complaint_type").agg(
        count("*").alias("complaint_count")
    )


def satisfaction_vs_call_drop(silver: DataFrame) -> DataFrame:
    """Compute the mean call drop rate and mean satisfaction per customer."""
    return silver.groupBy("customer_id").agg(
        *means("call_drop_rate", "customer_satisfaction")
    )


def month_over_month_speed(silver: DataFrame) -> DataFrame:
    """Compare each customer's monthly mean speed with the previous calendar month's, if it has readings.

    The window runs over monthly aggregates, so partitions stay small even for the largest customer.
    """
    month_index = year("month") * 12 + F.month("month")
    previous_month_window = (
        Window.partitionBy("customer_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    speed = col("avg_data_transfer_speed")
    return (
        monthly_speed(silver)
        .withColumn("previous_avg_speed", F.max(speed).over(previous_month_window))
        .select(
            month_key("month").alias("month_key"),
            "customer_id",
            speed,
            "previous_avg_speed",
            try_divide(speed, "previous_avg_speed").alias("speed_ratio"),
        )
    )


def rolling_customer_means(silver: DataFrame, days: int = 7) -> DataFrame:
    """Compute rolling means per customer and day with readings, over that day and the preceding ``days - 1``.

    The window runs over daily sums, which weights all readings equally and keeps partitions small.
    """
    daily_totals = silver.groupBy(
        "customer_id", utc_date("event_time").alias("event_date")
    ).agg(
        count("*").alias("readings"),
        *(F.sum(measure).alias(measure) for measure in NETWORK_MEASURES),
    )
    window = (
        Window.partitionBy("customer_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(1 - days, 0)
    )
    total_readings = F.sum("readings").over(window)
    return daily_totals.select(
        "customer_id",
        "event_date",
        total_readings.alias("reading_count"),
        *(
            (F.sum(measure).over(window) / total_readings).alias(f"avg_{measure}")
            for measure in NETWORK_MEASURES
        ),
    )


def complaint_shares(silver: DataFrame) -> DataFrame:
    """Compute each complaint type's share of readings per region and network-wide.

    Complaint types are partly free text and can have high cardinality, so totals use a join instead of a window.
    """
    counts = materialize(complaint_counts(silver, "region_name"))
    complaint_count = col("complaint_count")
    group_cols = ["region_name", "complaint_type"]
    shares = counts
    for group_col in group_cols:
        totals = counts.groupBy(group_col).agg(
            F.sum(complaint_count).alias(f"{group_col}_total")
        )
        shares = salted_join(
            shares, totals, [group_col], spread_by=group_cols, count_in=counts
        )
    return shares.select(
        *group_cols,
        complaint_count,
        (complaint_count / col("region_name_total")).alias("region_share"),
        (
            col("complaint_type_total") / counts.agg(F.sum(complaint_count)).scalar()
        ).alias("network_share"),
    )
