"""Tests for scratch directories and related session helpers."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col

from mastwatch import session
from mastwatch.sources.warehouse import Warehouse


def stub_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock(**{"conf.get.return_value": checkpoint_dir})
    sc = spark.sparkContext
    sc.configure_mock(
        master=master, applicationId="app-1", **{"getCheckpointDir.return_value": None}
    )
    sc.setCheckpointDir.side_effect = lambda path: setattr(
        sc.getCheckpointDir, "return_value", path
    )
    return spark


def test_scratch_dirs_are_unique_and_under_checkpoint_dir():
    spark = stub_session("yarn", "hdfs:///shared/")
    first_dir, second_dir = (session.new_scratch_dir(spark, "rows") for _ in range(2))
    assert (
        first_dir.startswith("hdfs:///shared/mastwatch-app-1/rows-")
        and first_dir != second_dir
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_dir(stub_session(master, None), "rows")


def test_local_session_without_checkpoint_dir_falls_back_to_temp_dir():
    assert Path(
        session.new_scratch_dir(stub_session("local[2]", None), "rows")
    ).parent.parent.is_dir()


def test_scratch_context_removes_only_data_created_in_its_scope(spark):
    existing_df = session.materialize(spark.range(3))
    with session.own_scratch(spark):
        files = [
            Path(urlsplit(file).path)
            for file in session.materialize(spark.range(5)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and existing_df.count() == 3


def test_materialized_rows_are_read_from_files(spark):
    materialized_df = session.materialize(
        spark.range(5).withColumn("half", col("id") / 2)
    )
    assert materialized_df.inputFiles()
    assert sorted(materialized_df.collect()) == [(i, i / 2) for i in range(5)]


def test_cleanup_removes_only_library_created_resources(spark, monkeypatch):
    monkeypatch.setattr(session, "_RELEASES", defaultdict(list))
    scratch_dir = Path(
        urlsplit(session.materialize(spark.range(1)).inputFiles()[0]).path
    ).parent
    database = Warehouse.scratch(spark).database
    (external_dir := scratch_dir.with_name("not-made-by-the-library")).mkdir()
    session.cleanup_scratch(spark)
    assert (
        external_dir.exists()
        and not scratch_dir.exists()
        and not spark.catalog.databaseExists(database)
    )


def test_run_in_parallel_preserves_result_order_and_propagates_errors(spark):
    assert session.run_in_parallel(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        session.run_in_parallel(spark, lambda x: 1 / x, [1, 0])
