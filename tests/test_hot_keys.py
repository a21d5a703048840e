"""Skew handling spreads hot keys across tasks and matches the results of the standard operations."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
    timestamp_seconds,
    when,
)

from mastwatch.operators import sequences, star
from mastwatch.operators.sequences import ChunkedWindow
from mastwatch.operators.skew import find_hot_keys, salted_join
from mastwatch.session import materialize, create_small_df
from tests.builders import settings, values
from tests.compare import assert_same_rows

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}
NUM_ROWS = 48_000


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed rows: a third share the key "hot" and one time value, and another third have a null key."""
    rng = random.Random(7)

    def make_row(row_id: int) -> tuple:
        key = ["hot", None, f"key-{rng.randrange(200)}"][row_id % 3]
        time = 5 if key == "hot" else rng.randrange(50)
        return (
            key,
            time,
            row_id,
            rng.randrange(10),
            row_id if rng.random() < 0.0005 else None,
        )

    schema = "key string, time int, id int, amount int, rare int"
    return materialize(create_small_df(spark, map(make_row, range(NUM_ROWS)), schema))


def get_max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_find_hot_keys_returns_only_skewed_keys(rows):
    assert values(find_hot_keys(rows, ["key"]).table, "hot_key.key") == [
        (None,),
        ("hot",),
    ]
    assert find_hot_keys(rows, ["id"]) is None
    assert find_hot_keys(rows.limit(0), ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(spark, rows, how):
    lookup_df = create_small_df(
        spark,
        [("hot", 1), ("hot", 2), ("key-3", 3), (None, 4), ("unused", 5)],
        "key string, tag int",
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        joined_df = salted_join(rows, lookup_df, ["key"], spread_by=["id"], how=how)
        assert_same_rows(joined_df, rows.join(lookup_df, "key", how))
        assert get_max_partition_size(joined_df) < NUM_ROWS / 4


def test_salted_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError, match="inner and left"):
        salted_join(rows, rows, ["key"], spread_by=["id"], how="full")


@pytest.mark.parametrize("keys", [["key"], []])
def test_chunked_window_matches_native_window_functions(spark, rows, keys):
    ordered_window = Window.partitionBy(*keys).orderBy("time", "id")
    amount = col("amount")
    expected_df = rows.withColumns(
        {
            "previous": lag(struct("rare")).over(ordered_window),
            "next": lead(struct("id", "rare")).over(ordered_window),
            "known": last("rare", ignorenulls=True).over(ordered_window),
            "so_far": F.sum(amount).over(ordered_window),
            "place": count("*").over(ordered_window),
            "total": F.sum(amount).over(Window.partitionBy(*keys)),
        }
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        chunked_window = ChunkedWindow.of(rows, keys, ["time", "id"])
        actual = chunked_window.with_columns(
            previous=sequences.previous_row("rare"),
            next=sequences.next_row("id", "rare"),
            known=sequences.last_non_null(col("rare")),
            so_far=sequences.running_sum(amount),
            place=sequences.row_number(),
        ).with_columns(total=sequences.aggregate_over_key(F.max, col("so_far")))
        assert_same_rows(actual.rows, expected_df)
        assert get_max_partition_size(chunked_window.sorted_chunks()) < NUM_ROWS / 5


@pytest.mark.parametrize(
    "state", ["amount < 5", "rare IS NULL", "nullif(id DIV 5000, 1)"]
)
def test_consecutive_runs_match_python_reference(rows, state):
    state_df = rows.withColumn("state", expr(state))
    expected = []
    for key, key_rows in itertools.groupby(
        values(state_df, "key", "time", "id", "state", "amount"), lambda row: row[0]
    ):
        runs = [list(run) for _, run in itertools.groupby(key_rows, lambda row: row[3])]
        next_starts = [run[0][1] for run in runs[1:]] + [None]
        for run_no, (run, next_start) in enumerate(zip(runs, next_starts), 1):
            expected.append(
                (key, run_no, *run[0][1:4], sum(row[4] for row in run), next_start)
            )
    runs_df = sequences.find_consecutive_runs(
        state_df, ["key"], ["time", "id"], "state", {"amount": F.sum}
    )
    assert (
        values(runs_df, "key", "run_no", "time", "id", "state", "amount", "next_start")
        == expected
    )


def test_star_join_handles_skewed_customer_and_device_keys(spark):
    def make_skewed_key(name: str):
        return (
            when(col("id") % 2 == 0, "hot")
            .otherwise(col("id").cast("string"))
            .alias(name)
        )

    silver_df = spark.range(0, NUM_ROWS, numPartitions=4).select(
        make_skewed_key("customer_id"),
        make_skewed_key("device_id"),
        timestamp_seconds("id").alias("event_time"),
        *(lit("same").alias(name) for name in ("region_name", "complaint_type")),
        *(
            col("id").cast("double").alias(name)
            for name in (
                "complaint_id",
                "signal_strength",
                "call_drop_rate",
                "data_transfer_speed",
            )
        ),
        lit(5.0).alias("customer_satisfaction"),
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        joined_df = star.composite(star.build_star(materialize(silver_df)))
        assert (
            joined_df.count() == NUM_ROWS
            and get_max_partition_size(joined_df) < NUM_ROWS / 5
        )
