"""Build request payloads for a feed. Each request has a ``body`` (a JSON array of records) and a ``row_count``."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    lit,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
)

from mastwatch.operators.sequences import ChunkedWindow, row_number
from mastwatch.schemas import RecordSchema
from mastwatch.serving.feeds import feed_record
from mastwatch.session import materialize

BATCH_ROWS = 10
PACKED_SCHEMA = "sender_no int, payload_no bigint, row_count int, body string"

# Records never contain an unescaped newline, so a packed body can be split back into records without parsing it.
_RECORD_SEPARATOR = ",\n"
# monotonically_increasing_id() stores the row index in this many low bits, below the partition ID.
_ROW_BITS = 33


def build_single_row_requests(
    df: DataFrame, feed: RecordSchema, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one request per row. The ``keep`` columns pass through to the request and its receipt but are not sent."""
    body = concat(lit("["), feed_record(df, feed), lit("]"))
    return df.select(*keep, lit(1).alias("row_count"), body.alias("body"))


def with_request_numbers(df: DataFrame, batch_size: int = BATCH_ROWS) -> DataFrame:
    """Assign rows to requests of ``batch_size`` within each partition, without a shuffle.

    ``sender_no`` is the partition ID and ``payload_no`` numbers that partition's requests from 1, so only the last
    one may be smaller. The numbering depends on row order; materialize the result before reusing it.
    """
    if batch_size < 1:
        raise ValueError("a request holds at least one row")
    payload_no = f"monotonically_increasing_id() % {2**_ROW_BITS} DIV {batch_size} + 1"
    return df.withColumns(
        {"sender_no": spark_partition_id(), "payload_no": expr(payload_no)}
    )


def pack_requests(numbered_df: DataFrame, record: Column) -> DataFrame:
    """Pack the ``record`` values into one request per number assigned by :func:`with_request_numbers`.

    Preserve the input's partitioning and order: each request's rows are then contiguous and need no shuffle or sort.
    """
    return numbered_df.select(
        "sender_no", "payload_no", record.alias("record")
    ).mapInArrow(_pack_partition, PACKED_SCHEMA)


def _pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's records. Each Arrow batch's last request is buffered, as it may continue in the next."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        start_offsets = np.flatnonzero(
            np.diff(buffer["payload_no"].to_numpy(), prepend=0)
        )
        if len(start_offsets) > 1:
            yield _build_request_batch(buffer, start_offsets)
            buffer = buffer[start_offsets[-1] :]
    if buffer is not None:
        yield _build_request_batch(buffer, [0, buffer.num_rows])


def _build_request_batch(
    batch: pa.RecordBatch, offsets: Sequence[int]
) -> pa.RecordBatch:
    records = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), batch["record"])
    bodies = pc.binary_join_element_wise(
        "[", pc.binary_join(records, _RECORD_SEPARATOR), "]", ""
    )
    request_keys = batch.drop_columns("record").take(offsets[:-1])
    return request_keys.append_column(
        "row_count", records.value_lengths()
    ).append_column("body", bodies)


def unpack_records(requests_df: DataFrame) -> DataFrame:
    """Explode requests built by :func:`pack_requests` into one ``record`` string per row."""
    array_contents = expr("substring(body, 2, length(body) - 2)")
    return requests_df.select(
        explode(split(array_contents, _RECORD_SEPARATOR)).alias("record")
    )


def build_ordered_requests(
    readings_df: DataFrame, feed: RecordSchema, batch_size: int = BATCH_ROWS
) -> DataFrame:
    """Deduplicate readings and batch them in arrival order into requests of ``batch_size``, numbered by ``batch_no``.

    Batching is deterministic, so a delivery can be resumed. Each request includes the IDs of its
    first and last readings and the ``received_at`` of the last.
    """
    order_cols = ["received_at", "reading_id"]
    distinct_df = materialize(readings_df.select(*order_cols, *feed.columns).distinct())
    numbered_df = (
        ChunkedWindow.of(distinct_df, [], order_cols)
        .with_columns(place=row_number())
        .rows
    )
    entry = struct("place", *order_cols, feed_record(distinct_df, feed).alias("record"))
    first = element_at("entries", 1)
    last = element_at("entries", -1)
    return (
        numbered_df.groupBy(expr(f"(place - 1) DIV {batch_size} + 1").alias("batch_no"))
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(
            "batch_no",
            size("entries").alias("row_count"),
            first["reading_id"].alias("first_reading_id"),
            last["reading_id"].alias("last_reading_id"),
            concat(lit("["), array_join("entries.record", ","), lit("]")).alias("body"),
            last["received_at"].alias("received_at"),
        )
    )
