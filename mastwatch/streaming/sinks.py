"""Exactly-once streaming sinks for catalog tables. Each returns a flow that has not been started."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from mastwatch.session import cached
from mastwatch.sources.filesystem import FileSystem
from mastwatch.sources.tables import FILE_FORMATS, LAST_BATCH, Table, TableSpec
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming.runtime import Flow

DEFAULT_WRITER = "batches"
_TABLE_SINK = "stream"


class MicroBatch(NamedTuple):
    """A micro-batch's ID and replay flag. A replayed batch may already be fully or partially written."""

    number: int
    is_replay: bool

    def append(self, df: DataFrame, table: Table) -> None:
        """Append rows, skipping any written by a previous attempt. No other batch may contain identical rows."""
        table.append(
            df.exceptAll(table.stored().select(df.columns)) if self.is_replay else df
        )

    @contextmanager
    def unmerged(
        self, incoming_df: DataFrame, state_table: Table
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the rows not yet merged into a :func:`get_state_table` table, and the existing state for their keys."""
        with cached(incoming_df):
            state_df = state_table.read_matching(incoming_df)
            is_merged = col(LAST_BATCH) == self.number
            merged_df = state_df.filter(is_merged)
            pending_df = (
                incoming_df.join(merged_df, list(state_table.spec.keys), "anti")
                if self.is_replay
                else incoming_df
            )
            yield pending_df, state_df.filter(~is_merged).drop(LAST_BATCH)

    def save(self, df: DataFrame, state_table: Table) -> None:
        """Upsert the state computed from the :meth:`unmerged` rows, tagged with this batch ID."""
        state_table.upsert(df.withColumn(LAST_BATCH, lit(self.number)))


def get_state_table(warehouse: Warehouse, spec: TableSpec, schema: StructType) -> Table:
    """Get or create a keyed state table. Each row records the ID of the last micro-batch merged into it."""
    return warehouse.define(spec, StructType(list(schema)).add(LAST_BATCH, "long"))


def _build_checkpointed_writer(
    stream_df: DataFrame, table: Table, writer: str, output_mode: str
) -> DataStreamWriter:
    checkpoint = f"{table.progress}/{writer}"
    query_name = f"{table.spec.name}-{zlib.crc32(checkpoint.encode()):08x}"
    return (
        stream_df.writeStream.queryName(query_name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )


def foreach_batch(
    stream_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, MicroBatch], None],
    output_mode: str = "append",
    writer: str = DEFAULT_WRITER,
) -> Flow:
    """Call ``write_batch`` for every micro-batch, using the checkpoint directory of ``table``.

    Streams that share a table need different ``writer`` names.
    """

    def build_writer() -> DataStreamWriter:
        started_batch_ids = FileSystem(table.spark, table.progress).names(
            f"{table.progress}/{writer}/offsets"
        )
        return _build_checkpointed_writer(
            stream_df, table, writer, output_mode
        ).foreachBatch(
            lambda df, batch_id: write_batch(
                df, MicroBatch(batch_id, str(batch_id) in started_batch_ids)
            )
        )

    return Flow(table, build_writer)


def append_rows(stream_df: DataFrame, warehouse: Warehouse, spec: TableSpec) -> Flow:
    """Append every row using the table format's native streaming sink."""
    table = warehouse.define(spec, stream_df.schema)
    has_checkpoint = FileSystem(table.spark, table.progress).exists(
        f"{table.progress}/{_TABLE_SINK}"
    )
    if table.table_format in FILE_FORMATS and not (has_checkpoint or table.is_blank()):
        raise ValueError(
            f"{spec.name} holds rows of another writer, which a file sink would hide"
        )

    def build_writer() -> DataStreamWriter:
        writer = _build_checkpointed_writer(
            stream_df, table, _TABLE_SINK, "append"
        ).format(table.table_format)
        return writer.partitionBy(*spec.partition_by)

    return Flow(table, build_writer, by_name=True)


def append_distinct_rows(
    stream_df: DataFrame, warehouse: Warehouse, spec: TableSpec
) -> Flow:
    """Deduplicate the stream, appending each distinct row in the micro-batch where it first appears.

    A streaming ``distinct`` shuffles every duplicate to the same task. Partial aggregation combines duplicates
    before the shuffle, so this tracks the min and max batch time per row; they are equal only for new rows.
    """
    first_seen_df = (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
    table = warehouse.define(spec, stream_df.schema)
    return foreach_batch(
        first_seen_df, table, lambda df, batch: batch.append(df, table), "update"
    )


def upsert_groups(aggregate: DataFrame, warehouse: Warehouse, spec: TableSpec) -> Flow:
    """Upsert a streaming aggregate into a table, rewriting only the partitions that each micro-batch changes."""
    table = warehouse.define(spec, aggregate.schema)
    return foreach_batch(aggregate, table, lambda df, _: table.upsert(df), "update")


def replace_groups(aggregate: DataFrame, warehouse: Warehouse, spec: TableSpec) -> Flow:
    """Overwrite a table with the complete aggregate after each micro-batch. Cheapest when there are few groups."""
    table = warehouse.define(spec, aggregate.schema)
    return foreach_batch(
        aggregate, table, lambda df, _: table.overwrite(df), "complete"
    )
