"""Run a set of streaming queries as one job, until the available input is processed or the job is stopped."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mastwatch.session import is_local
from mastwatch.sources.tables import Table

STOP_TIMEOUT_SECONDS = 120

# Use RocksDB because several tables keep about one state entry per reading, far more than fits on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local disk, the default checkpoint file manager spawns several shell processes per file rename.
_LOCAL_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_SETTINGS_LOCK = threading.RLock()


@dataclass(frozen=True)
class Flow:
    """A streaming query that updates ``table``, via ``toTable`` if ``by_name`` or else the sink set by ``writer``."""

    table: Table
    writer: Callable[[], DataStreamWriter]
    by_name: bool = False

    def start(self, **trigger: str | bool) -> StreamingQuery:
        writer = self.writer().trigger(**trigger)
        return writer.toTable(self.table.name) if self.by_name else writer.start()


class StreamingJob:
    """Streaming queries grouped into stages, where each stage reads tables written by earlier stages.

    Each query has its own checkpoint, so a restarted job resumes where it stopped or failed. Once the job
    ends, reads by table name see all new rows. While it runs, use ``Warehouse.read`` or ``REFRESH TABLE``.
    """

    def __init__(self, spark: SparkSession, *stages: Sequence[Flow]) -> None:
        self._spark = spark
        self._stages = stages
        self._stop_requested = False
        self._started: Sequence[Flow] = ()
        self.queries: list[StreamingQuery] = []

    @classmethod
    def side_by_side(cls, *jobs: StreamingJob) -> StreamingJob:
        """Combine ``jobs`` into one that runs their first stages concurrently, then their second stages, and so on."""
        stage_groups = zip_longest(*(job._stages for job in jobs), fillvalue=())
        return cls(
            jobs[0]._spark,
            *([flow for stage in group for flow in stage] for group in stage_groups),
        )

    def drain(self) -> None:
        """Process all available input, stage by stage, and return. Call :meth:`stop` to end early."""
        self._stop_requested = False
        for stage in self._stages:
            with _SETTINGS_LOCK:
                if self._stop_requested:
                    return
                self._start(stage, availableNow=True)
            self.wait()

    def step(self) -> None:
        """Run each stage until all of its queries have committed a micro-batch or found no new input."""
        for stage in self._stages:
            self._start(stage, availableNow=True)
            try:
                for query in self.queries:
                    while not (query.awaitTermination(0.05) or query.lastProgress):
                        continue
            finally:
                self.stop()

    def start(self, interval: str = "10 seconds") -> StreamingJob:
        """Start all stages concurrently with a processing-time trigger of ``interval``."""
        self._start(
            [flow for stage in self._stages for flow in stage], processingTime=interval
        )
        return self

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and re-raise its error."""
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        except BaseException:
            self.stop()
            raise
        self._refresh_tables()

    def stop(self, timeout_seconds: int = STOP_TIMEOUT_SECONDS) -> None:
        """Stop all queries, waiting at most ``timeout_seconds`` for each."""
        timeout_conf = {"spark.sql.streaming.stopTimeout": f"{timeout_seconds}s"}
        with _temporary_conf(self._spark, timeout_conf), ExitStack() as stack:
            self._stop_requested = True
            stack.callback(self._refresh_tables)
            for query in self.queries:
                if query.isActive:
                    stack.callback(query.stop)

    def _refresh_tables(self) -> None:
        """Refresh the session's cached file listings, which Spark's file sink does not update."""
        for flow in self._started:
            if flow.by_name:
                flow.table.refresh()

    def _start(self, flows: Sequence[Flow], **trigger: str | bool) -> None:
        if any(query.isActive for query in self.queries):
            raise RuntimeError("the job is already running")
        self._started, self.queries = flows, []
        try:
            with _temporary_conf(self._spark, _get_missing_defaults(self._spark)):
                for flow in flows:
                    self.queries.append(flow.start(**trigger))
        except BaseException:
            self.stop()
            raise


def _get_missing_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default streaming settings that are not already set on the session."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _LOCAL_CHECKPOINT_FILE_MANAGER
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query keeps the settings in effect when it started."""
    with _SETTINGS_LOCK:
        previous_conf = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
