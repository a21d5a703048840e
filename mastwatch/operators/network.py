"""Regional network health metrics computed from silver readings."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    desc,
    floor,
    grouping_id,
    inline,
    lit,
    stddev_pop,
    struct,
    timestamp_seconds,
    try_divide,
    when,
    window,
)

from mastwatch.functions.health import (
    ANOMALY_LIMITS,
    NETWORK_ISSUE,
    NETWORK_MEASURES,
    AnomalyLimits,
    has_scored_satisfaction,
    means,
    reading_count,
    share_of,
)
from mastwatch.functions.times import (
    HOUR,
    month_key,
    period_number,
    utc_date,
    utc_month,
)
from mastwatch.operators.skew import salted_join
from mastwatch.session import materialize


def health_rollup(
    silver: DataFrame, limits: AnomalyLimits = ANOMALY_LIMITS
) -> DataFrame:
    """Compute health metrics at the region-day, region, day and network levels.

    Readings are pre-aggregated by region, day and device, so the cube expands only those aggregates to
    the four levels and distinct device counts stay exact.
    """
    device_days = silver.groupBy(
        "region_name", utc_date("event_time").alias("event_date"), "device_id"
    ).agg(
        count("*").alias("readings"),
        count_if(limits.is_anomalous()).alias("anomalies"),
        *(F.sum(measure).alias(measure) for measure in NETWORK_MEASURES),
    )
    level_name = lit(["region_day", "region", "day", "network"])[grouping_id()]
    total_readings = F.sum("readings")
    metrics = device_days.cube("region_name", "event_date").agg(
        total_readings.alias("reading_count"),
        count_distinct("device_id").alias("device_count"),
        *(
            (F.sum(measure) / total_readings).alias(f"avg_{measure}")
            for measure in NETWORK_MEASURES
        ),
        (F.sum("anomalies") / total_readings).alias("anomaly_share"),
        level_name.alias("level_name"),
    )
    return metrics.select("level_name", *metrics.columns[:-1])


def sliding_health(
    silver: DataFrame,
    duration: str = "1 hour",
    slide: str = "15 minutes",
    limits: AnomalyLimits = ANOMALY_LIMITS,
) -> DataFrame:
    """Aggregate signal, call drops and anomalies per region over sliding windows. Supports batch and streaming."""
    metrics = silver.groupBy(window("event_time", duration, slide), "region_name").agg(
        reading_count(),
        *means("signal_strength", "call_drop_rate"),
        count_if(limits.is_anomalous()).alias("anomaly_count"),
    )
    return metrics.select(
        col("window.start").alias("window_start"), *metrics.columns[1:]
    )


def worst_devices(
    silver: DataFrame, top_n: int = 10, limits: AnomalyLimits = ANOMALY_LIMITS
) -> DataFrame:
    """Return the ``top_n`` devices by anomaly count per month and region, breaking ties by fewest readings.

    Spark applies the rank limit in every task before the shuffle, so no task receives a whole region.
    """
    rank_window = Window.partitionBy("month", "region_name").orderBy(
        desc("anomaly_count"), "reading_count", "device_id"
    )
    return (
        silver.groupBy(
            utc_month("event_time").alias("month"), "region_name", "device_id"
        )
        .agg(count_if(limits.is_anomalous()).alias("anomaly_count"), reading_count())
        .filter("anomaly_count > 0")
        .withColumn("device_rank", F.row_number().over(rank_window))
        .filter(col("device_rank") <= top_n)
        .withColumn("month_key", month_key("month"))
        .select(
            "month_key",
            "region_name",
            "device_rank",
            "device_id",
            "anomaly_count",
            "reading_count",
        )
    )


def outage_periods(
    silver: DataFrame, min_devices: int = 2, limits: AnomalyLimits = ANOMALY_LIMITS
) -> DataFrame:
    """Find runs of consecutive outage hours per region and count the affected readings, devices and customers.

    In an outage hour, at least ``min_devices`` devices, and more than half of those reporting, had a weak reading.
    """
    region_hour_keys = ["region_name", "hour"]
    hourly_counts = materialize(
        silver.groupBy(
            "region_name",
            period_number("event_time", HOUR).alias("hour"),
            "device_id",
            "customer_id",
        ).agg(count_if(limits.is_weak()).alias("weak_readings"))
    )
    outage_hours = (
        hourly_counts.groupBy(*region_hour_keys, "device_id")
        .agg((F.sum("weak_readings") > 0).alias("is_weak"))
        .groupBy(*region_hour_keys)
        .agg(count_if("is_weak").alias("weak_devices"), count("*").alias("devices"))
        .filter(
            (col("weak_devices") >= min_devices)
            & (col("weak_devices") * 2 > col("devices"))
        )
    )
    # Gaps and islands: hour minus row number is constant within a run. Each region has one row per hour here.
    row_number = F.row_number().over(Window.partitionBy("region_name").orderBy("hour"))
    periods = outage_hours.select(
        *region_hour_keys, (col("hour") - row_number).alias("period")
    )
    return (
        salted_join(
            hourly_counts.filter("weak_readings > 0"),
            periods,
            region_hour_keys,
            ["device_id", "customer_id"],
        )
        .groupBy("region_name", "period")
        .agg(
            timestamp_seconds(F.min("hour") * HOUR).alias("started_at"),
            timestamp_seconds((F.max("hour") + 1) * HOUR).alias("ended_at"),
            F.sum("weak_readings").alias("weak_readings"),
            count_distinct("device_id").alias("affected_devices"),
            count_distinct("customer_id").alias("affected_customers"),
        )
        .drop("period")
    )


def signal_band_profile(silver: DataFrame, band_db: int = 5) -> DataFrame:
    """Aggregate call drops, speed, satisfaction and network complaints per region and signal strength band."""
    band_start = (floor(col("signal_strength") / band_db) * band_db).cast("int")
    return silver.groupBy("region_name", band_start.alias("band_start")).agg(
        reading_count(),
        *means("call_drop_rate", "data_transfer_speed", "customer_satisfaction"),
        share_of(col("complaint_type") == NETWORK_ISSUE).alias("network_issue_share"),
    )


def measure_correlations(silver: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the network measures and satisfaction per region, in one scan.

    The correlation is null if either column is constant.
    """

    def build_correlation(metric_a: str, metric_b: str) -> Column:
        has_variance = (F.min(metric_a) < F.max(metric_a)) & (
            F.min(metric_b) < F.max(metric_b)
        )
        pearson = try_divide(
            covar_pop(metric_a, metric_b), stddev_pop(metric_a) * stddev_pop(metric_b)
        )
        return struct(
            lit(metric_a).alias("metric_a"),
            lit(metric_b).alias("metric_b"),
            reading_count(),
            when(has_variance, F.round(pearson, 6)).alias("correlation"),
        )

    pairs = [
        build_correlation(*names)
        for names in combinations(
            sorted([*NETWORK_MEASURES, "customer_satisfaction"]), 2
        )
    ]
    return (
        silver.filter(has_scored_satisfaction())
        .groupBy("region_name")
        .agg(array(*pairs).alias("pairs"))
        .select("region_name", inline("pairs"))
    )
