"""SparkSession setup, shared scratch storage and lineage truncation."""

from __future__ import annotations

import tempfile
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Cleanup callbacks for the scratch data created by this process, keyed by application ID.
_RELEASES: dict[str, list[Callable[[], object]]] = defaultdict(list)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession configured for the library's jobs. Any other session also works."""
    builder = (
        SparkSession.builder.appName("mastwatch")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Unlike Spark's default timestamp encoding, this one supports row group pruning on time filters.
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config(map=dict(conf or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the application runs in local mode (a single JVM)."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_driver_heap_bytes(spark: SparkSession) -> int:
    """Return the maximum heap size of the driver JVM in bytes."""
    return spark.sparkContext._jvm.Runtime.getRuntime().maxMemory()


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    folder = _generate_scratch_path(spark, purpose)
    register_cleanup(spark, lambda: _remove_scratch_dir(spark, folder))
    return folder


def register_cleanup(spark: SparkSession, step: Callable[[], object]) -> None:
    """Register a callback for :func:`cleanup_scratch`. Callbacks run in reverse order of registration."""
    _RELEASES[spark.sparkContext.applicationId].append(step)


def cleanup_scratch(spark: SparkSession) -> None:
    """Remove only the scratch data that this process created for the application.

    Call this after results are written, because DataFrames returned by the library may read from that data.
    """
    _run_cleanup_callbacks(spark, 0)


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, remove the scratch data that any thread created during the block. Existing data is preserved."""
    initial_count = len(_RELEASES[spark.sparkContext.applicationId])
    try:
        yield
    finally:
        _run_cleanup_callbacks(spark, initial_count)


def _run_cleanup_callbacks(spark: SparkSession, kept_steps: int) -> None:
    callbacks = _RELEASES[spark.sparkContext.applicationId]
    while len(callbacks) > kept_steps:
        callbacks.pop()()


def _remove_scratch_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete the directory at a path returned by :func:`_generate_scratch_path`."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
        path, True
    )


def _generate_scratch_path(spark: SparkSession, purpose: str) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mastwatch-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/mastwatch-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, so they can be reused even after executor loss."""
    return _materialize_to_parquet(
        rows, new_scratch_dir(rows.sparkSession, "rows"), partition_by
    )


@contextmanager
def temporarily_stored(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the data when the block exits."""
    folder = _generate_scratch_path(rows.sparkSession, "rows")
    try:
        yield _materialize_to_parquet(rows, folder, partition_by)
    finally:
        _remove_scratch_dir(rows.sparkSession, folder)


def _materialize_to_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str]
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist them on exit. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a small collection of tuples without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
