"""Tests that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from mastwatch.functions.health import NETWORK_MEASURES
from mastwatch.operators import sketches
from mastwatch.plans import monitoring, network
from mastwatch.plans.inputs import read_valid_readings
from mastwatch.plans.sql_parts import VALID_CTE
from mastwatch.session import create_small_df
from tests.builders import collect_dicts
from tests.compare import run_sql

EXACT_ACTIVE_COUNTS_SQL = f"""
WITH {VALID_CTE}
SELECT region_name, CAST(event_time AS DATE) AS event_date, count(*) AS readings,
    count(DISTINCT device_id) AS device, count(DISTINCT customer_id) AS customer,
    count(DISTINCT complaint_id) AS complaint
FROM valid GROUP BY region_name, ROLLUP (event_date)"""


def test_active_counts_within_tolerance_for_small_groups(spark, data_dir):
    exact_counts = {
        (row["region_name"], row["event_date"]): row
        for row in run_sql(EXACT_ACTIVE_COUNTS_SQL, data_dir).to_pylist()
    }
    for row in network.approx_active_counts(spark, data_dir).collect():
        expected = exact_counts.pop((row.region_name, row.event_date))
        assert row.reading_count == expected["readings"]
        for entity in ("device", "customer", "complaint"):
            assert (
                abs(row[f"{entity}_estimate"] - expected[entity])
                <= 0.02 * expected[entity]
            )
    assert not exact_counts


def test_active_counts_within_tolerance_for_large_groups(spark):
    silver_df = spark.range(300_000).selectExpr(
        "'East' AS region_name",
        "timestamp_seconds(id) AS event_time",
        "string(id) AS device_id",
        "string(id % 50000) AS customer_id",
        "double(NULL) AS complaint_id",
    )
    rollup_row = sketches.active_counts(silver_df).filter("event_date IS NULL").first()
    assert abs(rollup_row.device_estimate / 300_000 - 1) < 0.03
    assert abs(rollup_row.customer_estimate / 50_000 - 1) < 0.03
    assert rollup_row.complaint_estimate == 0


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in collect_dicts(read_valid_readings(spark, data_dir)):
        for measure in NETWORK_MEASURES:
            groups[row["region_name"], f"{row['event_time']:%Y-%m}", measure].append(
                row[measure]
            )
    estimates = network.approx_metric_percentiles(spark, data_dir).collect()
    assert len(estimates) == 3 * len(groups)
    for row in estimates:
        group = np.array(groups[row.region_name, row.month_key, row.metric_name])
        assert row.reading_count == len(group) and row.estimate in group
        assert 100 * np.mean(group < row.estimate) <= row.pct + 1
        assert 100 * np.mean(group <= row.estimate) >= row.pct - 1


def test_heavy_hitter_error_bounds_hold_when_sketch_is_full(spark):
    rng, num_counters = random.Random(5), 20
    batches = [
        [f"rare-{rng.randrange(300)}" for _ in range(700)] + ["steady"] * 100
        for _ in range(3)
    ]
    batches += [[], ["late"] * 300]
    summary_df = create_small_df(spark, [], sketches.FREQUENT_CUSTOMERS_SCHEMA)
    for batch in batches:
        readings_df = create_small_df(
            spark, zip(batch), "customer_id string"
        ).repartition(3)
        partial_summary_df = sketches.summarise_customers(readings_df, num_counters)
        assert partial_summary_df.count() <= 3 * (num_counters + 1)
        summary_df = sketches.merge_summaries(
            summary_df.union(partial_summary_df), num_counters
        )
        assert summary_df.count() <= num_counters + 1
    exact_counts = Counter(customer for batch in batches for customer in batch)
    heavy_hitters = sketches.heavy_customers(summary_df, 0.1, num_counters).collect()
    assert {row.customer_id for row in heavy_hitters} == {"steady", "late"}
    for customer, estimate, total in heavy_hitters:
        assert total == exact_counts.total() and 0 <= exact_counts[
            customer
        ] - estimate <= total / (num_counters + 1)


def test_streaming_heavy_hitters_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        row.customer_id
        for row in read_valid_readings(spark, data_dir).select("customer_id").collect()
    )
    heavy_hitters = {
        row.customer_id: row
        for row in monitoring.approx_heavy_customers(spark, data_dir).collect()
    }
    assert heavy_hitters.keys() >= {
        customer
        for customer, count in exact_counts.items()
        if count >= 0.01 * exact_counts.total()
    }
    for customer, estimate, total in heavy_hitters.values():
        assert total == exact_counts.total() and exact_counts[customer] >= 0.009 * total
        assert abs(estimate - exact_counts[customer]) <= 0.001 * total
