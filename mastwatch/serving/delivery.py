"""Send requests from the executors and store a delivery receipt for each.

A push only sends requests without a successful receipt, so it is safe to rerun after any failure. Requests are
sent in batches ("waves") lasting a few seconds, and each wave writes its receipts before the next starts. If the
endpoint slows down mid-wave, the sender tasks pause to write their receipts. Requests are only sent as part of
that write, so reading receipts never triggers a send.

Delivery is at-least-once. If the endpoint's code raises an exception, only the in-flight request is resent. If a
task or the whole application is lost, everything it sent since the last pause or wave is resent.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from http import HTTPStatus
from typing import NamedTuple

import pyarrow as pa
from pyspark import Accumulator, TaskContext
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    current_timestamp,
    lit,
    struct,
    unix_seconds,
)
from pyspark.sql.types import StructType

from mastwatch.schemas import RecordSchema
from mastwatch.serving import payloads
from mastwatch.serving.endpoints import Endpoint, PostFn, Request
from mastwatch.serving.feeds import feed_record
from mastwatch.session import temporarily_stored
from mastwatch.sources.tables import Table, TableSpec
from mastwatch.sources.warehouse import Warehouse

DEFAULT_SENDERS = 8
WAVE_TARGET_SECONDS = 15.0
FIRST_WAVE_REQUESTS = 256
_WAVE_GROWTH_FACTOR = 1024
# A sender pauses once its elapsed time exceeds this multiple of the target wave duration.
_TIME_LIMIT_FACTOR = 2

_OUTCOME_ARROW_TYPE = pa.struct(
    {"attempts": pa.int32(), "http_status": pa.int32(), "error": pa.string()}
)
_OUTCOME_SCHEMA = "attempts int, http_status int, error string"
_NOT_SENT = (0, None, None)
_RECEIPT_SCHEMA = (
    f"{_OUTCOME_SCHEMA}, delivered boolean, sent_at timestamp, push_id string"
)


class PushInterrupted(RuntimeError):
    """Raised when the endpoint's code fails. Receipts for all sent requests have already been stored."""


@dataclass(frozen=True)
class RetryPolicy:
    """Retries rate-limited requests, up to ``attempts`` total attempts. Other failures are not retried."""

    attempts: int = 3
    wait_seconds: float = 2.0

    def send(
        self, post: PostFn, body: str, as_of: int | None
    ) -> tuple[int, int | None, str | None]:
        """Send ``body`` and return the attempt count, last HTTP status and connection error, if any."""
        attempt = 1
        try:
            while (
                status := post(Request(body, attempt, as_of))
            ) == HTTPStatus.TOO_MANY_REQUESTS:
                if attempt >= self.attempts:
                    break
                time.sleep(self.wait_seconds)
                attempt += 1
        except OSError as error:
            return attempt, None, str(error)
        return attempt, status, None


RETRY_ON_RATE_LIMIT = RetryPolicy()
NO_RETRY = RetryPolicy(attempts=1)


def get_receipts_table_name(dashboard_name: str) -> str:
    """Return the name of a dashboard's receipts table. Reset that table to resend everything."""
    return f"{dashboard_name.replace('.', '_').replace('`', '')}_receipts"


@dataclass(frozen=True)
class DashboardSink:
    """Sends requests to an endpoint and stores their receipts in the warehouse table ``<name>_receipts``.

    At most ``senders`` tasks send concurrently, and receipts are written about every ``wave_seconds``. A streaming
    dashboard lists its source tables in ``upstream``, so that it is reset when they are.
    """

    name: str
    endpoint: Endpoint
    warehouse: Warehouse
    retry: RetryPolicy = RETRY_ON_RATE_LIMIT
    senders: int = DEFAULT_SENDERS
    wave_seconds: float = WAVE_TARGET_SECONDS
    upstream: tuple[str, ...] = ()

    def receipt_table(self, request_schema: StructType) -> Table:
        """Return the receipts table. Each receipt holds the request, including its body, and the outcome."""
        spec = TableSpec(
            get_receipts_table_name(self.name),
            None,
            "Requests and their outcomes.",
            upstream=self.upstream,
        )
        return self.warehouse.define(
            spec, StructType([*request_schema, *StructType.fromDDL(_RECEIPT_SCHEMA)])
        )

    def send(self, requests_df: DataFrame) -> DataFrame:
        """Send undelivered requests and return their receipts. Identical requests are not deduplicated."""
        table = self.receipt_table(requests_df.schema)
        if not table.is_blank():
            requests_df = requests_df.exceptAll(
                self._delivered().select(requests_df.columns)
            )
        numbered_df = payloads.with_request_numbers(requests_df, 1)
        return self._send_in_waves(
            numbered_df, table, lambda df: df.select(requests_df.columns)
        )

    def send_rows(
        self, df: DataFrame, feed: RecordSchema, batch_size: int, all_new: bool = False
    ) -> DataFrame:
        """Send undelivered rows, ``batch_size`` per request, and return the receipts.

        Set ``all_new`` to skip the comparison with existing receipts.
        """
        return self.send_records(
            df.select(feed_record(df, feed).alias("record")), batch_size, all_new
        )

    def send_records(
        self, records_df: DataFrame, batch_size: int, all_new: bool = False
    ) -> DataFrame:
        """Like :meth:`send_rows`, for rows whose only column, ``record``, is already a single-line JSON object."""
        table = self.receipt_table(StructType.fromDDL(payloads.PACKED_SCHEMA))
        if not (all_new or table.is_blank()):
            records_df = records_df.exceptAll(
                payloads.unpack_records(self._delivered())
            )
        # Build request bodies across all tasks, so the few sender tasks only have to send them.
        requests_df = payloads.pack_requests(
            payloads.with_request_numbers(records_df, batch_size), col("record")
        )
        return self._send_in_waves(requests_df, table, lambda df: df)

    def resend_failed(self, receipts_df: DataFrame) -> DataFrame:
        """Resend the undelivered requests in ``receipts_df`` and return their new receipts."""
        failed_df = receipts_df.filter("NOT delivered").drop(
            *StructType.fromDDL(_RECEIPT_SCHEMA).names
        )
        numbered_df = payloads.with_request_numbers(
            failed_df.select(struct("*").alias("request")), 1
        )
        return self._send_in_waves(
            numbered_df,
            self.receipt_table(failed_df.schema),
            lambda df: df.select("request.*"),
        )

    def _delivered(self) -> DataFrame:
        return self.warehouse.read(get_receipts_table_name(self.name)).filter(
            "delivered"
        )

    def _send_in_waves(
        self,
        numbered_df: DataFrame,
        table: Table,
        to_requests: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Materialize ``numbered_df`` once, then convert each wave with ``to_requests`` and send it."""
        push_id = uuid.uuid4().hex
        # Files are written in request number order, so their statistics enable data skipping for each wave.
        with temporarily_stored(numbered_df) as outbox_df:
            planner = _WavePlanner(
                sorted(
                    outbox_df.groupBy("sender_no").agg(F.max("payload_no")).collect()
                )
            )
            for wave_filter in planner:
                wave_df = outbox_df.filter(wave_filter).repartition(
                    self.senders, "sender_no", "payload_no"
                )
                elapsed_seconds = self._send_wave(to_requests(wave_df), table, push_id)
                planner.scale(self.wave_seconds / max(elapsed_seconds, 1e-6))
        return table.stored().filter(col("push_id") == push_id)

    def _send_wave(self, requests_df: DataFrame, table: Table, push_id: str) -> float:
        """Send all requests, writing receipts at every pause, and return the time spent sending in seconds."""
        # After a pause, each task gets the same requests in the same order and skips those it has already sent.
        sorted_df = requests_df.sortWithinPartitions(*requests_df.columns)
        task_offsets = {}
        elapsed_seconds = 0.0
        while True:
            progress_acc = table.spark.sparkContext.accumulator(
                [], AddingAccumulatorParam([])
            )
            table.append(
                self._receipts(sorted_df, task_offsets, progress_acc).withColumn(
                    "push_id", lit(push_id)
                )
            )
            reports = [_TaskProgress(*report) for report in progress_acc.value]
            if any(report.has_crashed for report in reports):
                raise PushInterrupted(
                    f"the endpoint raised an error; see the column error of {table.name}"
                )
            elapsed_seconds += max((report.seconds for report in reports), default=0.0)
            if not any(report.has_paused for report in reports):
                return elapsed_seconds
            task_offsets = {report.task: report.handled for report in reports}

    def _receipts(
        self,
        requests_df: DataFrame,
        task_offsets: Mapping[int, int],
        progress_acc: Accumulator,
    ) -> DataFrame:
        endpoint = self.endpoint
        retry = self.retry
        time_limit = _TIME_LIMIT_FACTOR * self.wave_seconds

        @arrow_udf(_OUTCOME_SCHEMA)
        def post_requests(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            partition_id = TaskContext.get().partitionId()
            with endpoint.connect() as post:
                sender = _Sender(
                    post, retry, task_offsets.get(partition_id, 0), time_limit
                )
                for bodies, timestamps in batches:
                    yield pa.array(
                        list(
                            map(sender.send, bodies.to_pylist(), timestamps.to_pylist())
                        ),
                        _OUTCOME_ARROW_TYPE,
                    )
                progress_acc.add(
                    [
                        (
                            partition_id,
                            sender.handled,
                            sender.seconds,
                            sender.has_paused,
                            sender.has_crashed,
                        )
                    ]
                )

        as_of = (
            unix_seconds("received_at")
            if "received_at" in requests_df.columns
            else lit(None).cast("bigint")
        )
        return (
            requests_df.withColumn(
                "outcome", post_requests.asNondeterministic()("body", as_of)
            )
            .select(*requests_df.columns, "outcome.*")
            .filter("attempts > 0")
            .withColumn("delivered", col("http_status").eqNullSafe(HTTPStatus.OK.value))
            .withColumn("sent_at", current_timestamp())
        )


class _TaskProgress(NamedTuple):
    """A task's progress through its partition of a wave, and the reason it stopped."""

    task: int
    handled: int
    seconds: float
    has_paused: bool
    has_crashed: bool


class _Sender:
    """Sends one task's requests over its connection, skipping the first ``start_offset`` requests.

    After ``time_limit`` seconds or an unexpected error, it stops sending but lets the task write its receipts.
    """

    def __init__(
        self, post: PostFn, retry: RetryPolicy, start_offset: int, time_limit: float
    ) -> None:
        self._post = post
        self._retry = retry
        self._sent_before = start_offset
        self._time_limit = time_limit
        self.handled = 0
        self.seconds = 0.0
        self.has_paused = False
        self.has_crashed = False

    def send(self, body: str, as_of: int | None) -> tuple[int, int | None, str | None]:
        self.has_paused = self.seconds > self._time_limit
        if self.has_paused or self.has_crashed:
            return _NOT_SENT
        self.handled += 1
        if self.handled <= self._sent_before:
            return _NOT_SENT
        start_time = time.monotonic()
        try:
            return self._retry.send(self._post, body, as_of)
        except Exception as error:
            self.has_crashed = True
            # Record only the exception type, since the message may contain the endpoint's API key.
            return 1, None, type(error).__name__
        finally:
            self.seconds += time.monotonic() - start_time


class _WavePlanner:
    """Yields filters that select consecutive ranges of requests, given the request count per ``sender_no``."""

    def __init__(self, request_counts: Sequence[tuple[int, int]]) -> None:
        self._sizes = request_counts
        self._wave_size = FIRST_WAVE_REQUESTS

    def scale(self, factor: float) -> None:
        """Scale the size of subsequent waves by ``factor``, which is capped at ``_WAVE_GROWTH_FACTOR``."""
        self._wave_size = max(
            1, int(self._wave_size * min(factor, _WAVE_GROWTH_FACTOR))
        )

    def __iter__(self) -> Iterator[Column]:
        sender_no = col("sender_no")
        payload_no = col("payload_no")
        counts = self._sizes
        idx, offset = 0, 0
        while idx < len(counts):
            start_sender = counts[idx][0]
            start_offset = offset
            offset += self._wave_size
            while idx < len(counts) and offset >= counts[idx][1]:
                idx, offset = idx + 1, offset - counts[idx][1]
            wave_filter = (sender_no >= start_sender) & (
                (sender_no > start_sender) | (payload_no > start_offset)
            )
            if idx < len(counts):
                wave_filter &= (sender_no <= counts[idx][0]) & (
                    (sender_no < counts[idx][0]) | (payload_no <= offset)
                )
            yield wave_filter
