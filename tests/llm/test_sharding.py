"""Tests for stratified sharding."""

from __future__ import annotations

import zlib
from collections import Counter
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from mastwatch.llm import sharding
from mastwatch.llm.plans import read_table, shard_manifest
from mastwatch.llm.sharding import assign_shards, write_shards
from mastwatch.operators.sequences import ChunkedWindow, with_ranks
from mastwatch.session import materialize, create_small_df
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "doc_id long, text string, source string"
MIXTURE = {"hot": 1500, "warm": 411, None: 97, "rare": 5}


@pytest.fixture(scope="module")
def docs(spark):
    return create_small_df(
        spark,
        [(n, None, source) for n, source in enumerate(Counter(MIXTURE).elements())],
        SCHEMA,
    )


def assert_shards_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)


def test_shards_preserve_source_mixture_regardless_of_partitioning(docs):
    rows = sorted(assign_shards(docs, 7).collect())
    assert_shards_balanced_and_contiguous(rows, 7)
    counts = Counter((row.shard, row.source) for row in rows)
    assert all(
        abs(counts[shard, source] - size / 7) < 3
        for shard in range(7)
        for source, size in MIXTURE.items()
    )
    assert sorted(assign_shards(docs.repartition(5), 7).collect()) == rows
    reseeded = sorted(assign_shards(docs, 7, seed=1).collect())
    assert (
        sum(
            left.shard == right.shard
            for left, right in zip(rows, reseeded, strict=True)
        )
        < len(rows) / 4
    )


def test_single_row_sources_are_distributed_across_all_shards(spark, docs):
    singletons_df = create_small_df(
        spark, [(-n, "single", f"source {n}") for n in range(400)], SCHEMA
    )
    counts = (
        assign_shards(docs.union(singletons_df), 4)
        .filter("text = 'single'")
        .groupBy("shard")
        .count()
        .collect()
    )
    assert len(counts) == 4 and all(60 < count < 140 for _, count in counts)


def test_shard_assignment_for_null_ids_depends_on_seed(spark):
    docs = create_small_df(
        spark, [(None, f"text {n}", "s") for n in range(200)], SCHEMA
    )
    first, second = (
        set(assign_shards(docs, 8, seed=seed).select("text", "shard").collect())
        for seed in (0, 1)
    )
    assert len(first & second) < 60


def test_chunked_ranking_of_hot_keys_matches_unchunked_result(spark, monkeypatch):
    skewed_rows = [
        row
        for n in range(12_000)
        for row in ((None, f"text {n}", "s"), (-1, "copy", None), (n, None, "s"))
    ]
    docs = materialize(create_small_df(spark, skewed_rows, SCHEMA))
    monkeypatch.setattr(
        sharding, "with_ranks", with_ranks_spy := Mock(wraps=with_ranks)
    )
    rows = assign_shards(docs, 7).collect()
    assert_shards_balanced_and_contiguous(rows, 7)
    chunks = (
        ChunkedWindow.of(*with_ranks_spy.call_args.args)
        .chunked.groupBy("group", "_chunk")
        .count()
        .collect()
    )
    assert max(chunk["count"] for chunk in chunks) < 6000

    monkeypatch.setattr(sharding, "find_hot_keys", lambda *_: None)
    assert Counter(assign_shards(docs, 7).collect()) == Counter(rows)


@pytest.mark.parametrize("shards", [3, 16])
def test_assigns_slot_to_every_edge_case_row(spark, shards):
    rows = [
        (None, None, None),
        (None, "", None),
        (1, "a", "s"),
        (1, "a", "s"),
        (1, "long " * 400_000, "s"),
    ]
    actual = assign_shards(
        with_conflicting_columns(create_small_df(spark, rows, SCHEMA)), shards
    ).collect()
    assert Counter(row[:3] for row in actual) == Counter(rows) and all(
        row.rank == "own" for row in actual
    )
    assert_shards_balanced_and_contiguous(actual, shards)
    assert assign_shards(create_small_df(spark, [], SCHEMA), shards).count() == 0


def test_shard_files_are_sorted_by_slot(docs, tmp_path):
    write_shards(assign_shards(docs, 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(671))


def test_shard_manifest_on_sample_data(spark, sample_dir):
    rows = shard_manifest(spark, sample_dir).collect()
    assert_shards_balanced_and_contiguous(rows, 16)
    texts = {
        row.doc_id: (row.text or "").encode()
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    assert {row.doc_id: row[1:3] for row in rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
