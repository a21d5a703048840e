"""Append, overwrite and upsert operations for tables in Spark's session catalog.

An upsert uses dynamic partition overwrite to rewrite the partitions that contain its keys. Plain SQL queries
therefore see only the current rows for each key, and the table has at most one directory per partition.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, pmod, struct, xxhash64

from mastwatch.session import create_small_df, temporarily_stored
from mastwatch.sources.filesystem import FileSystem

# Prefix of the partition column in a hash-partitioned table. The suffix is the number of buckets.
BUCKET_COLUMN_PREFIX = "bucket_of_"
# Columns that track what has already been merged into a row, making merges idempotent.
LAST_BATCH = "last_batch"
MERGED_LOADS = "merged_loads"
INTERNAL_COLUMN_PATTERN = re.compile(
    rf"{BUCKET_COLUMN_PREFIX}\d+|{LAST_BATCH}|{MERGED_LOADS}"
)
# Spark's built-in file formats. Any other format is handled by its connector.
FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet")


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``tier`` is stored as the table property ``quality``.

    A table with ``keys`` supports upserts. It is partitioned by ``partition_by``, which must then be a subset of
    the keys, or otherwise by a hash of ``bucket_by`` (all keys by default). Resetting any ``upstream`` table also
    resets this one.
    """

    name: str
    tier: str | None
    comment: str
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    upstream: tuple[str, ...] = ()


@dataclass(frozen=True)
class Table:
    """A table with a fully qualified ``name``. ``progress`` is the checkpoint location of the streams writing to it."""

    spark: SparkSession
    spec: TableSpec
    name: str
    table_format: str
    path: str
    progress: str
    buckets: int | None

    @property
    def partitions(self) -> tuple[str, ...]:
        """The partition column names."""
        return (
            (f"{BUCKET_COLUMN_PREFIX}{self.buckets}",)
            if self.buckets
            else self.spec.partition_by
        )

    def refresh(self) -> None:
        """Refresh the cached table metadata so that the session sees newly written files."""
        self.spark.catalog.refreshTable(self.name)

    def stored(self) -> DataFrame:
        """Return all rows, including any internal columns."""
        return self.spark.table(self.name)

    def is_blank(self) -> bool:
        """Return whether the table has no data files yet."""
        return not FileSystem(self.spark, self.path).names(self.path)

    def has_file_sink(self) -> bool:
        """Return whether a streaming file sink writes to the table. If so, readers see only that sink's files."""
        return FileSystem(self.spark, self.path).exists(f"{self.path}/_spark_metadata")

    def append(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by name and filling missing columns with nulls."""
        if self.has_file_sink():
            raise ValueError(
                f"{self.spec.name} belongs to a file sink, whose readers would miss these rows"
            )
        self._insert(self._with_bucket(df), overwrite=False)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        self._insert(self._with_bucket(df), overwrite=True)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose keys match ``keys_df`` (null-safe), scanning only the relevant partitions."""
        matched_df = (
            self.stored() if self.is_blank() else self._join_on_keys(keys_df, "semi")
        )
        return matched_df.drop(f"{BUCKET_COLUMN_PREFIX}{self.buckets}")

    def upsert(self, df: DataFrame) -> None:
        """Insert ``df``, replacing all existing rows with the same keys. This operation is idempotent."""
        if self.is_blank():
            self.overwrite(df)
            return
        with temporarily_stored(df) as updates_df:
            unchanged_df = self._join_on_keys(updates_df, "anti")
            self._insert(
                unchanged_df.unionByName(
                    self._with_bucket(updates_df), allowMissingColumns=True
                ),
                overwrite=True,
            )

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        if not self.buckets:
            return df
        key_hash = xxhash64(*(self.spec.bucket_by or self.spec.keys))
        return df.withColumn(
            self.partitions[0], pmod(key_hash, self.buckets).cast("int")
        )

    def _join_on_keys(self, df: DataFrame, how: str) -> DataFrame:
        """Prune the table to the partitions present in ``df``, then semi- or anti-join it with the keys of ``df``."""
        partition_values = (
            self._with_bucket(df).agg(*map(collect_set, self.partitions)).first()
        )
        existing_df = self.stored()
        for column, values in zip(self.partitions, partition_values, strict=True):
            existing_df = existing_df.filter(
                col(column).isin(values) | col(column).isNull()
            )
        return existing_df.join(
            df.select(self._key().alias("wanted_key")),
            self._key() == col("wanted_key"),
            how,
        )

    def _key(self) -> Column:
        return struct(*self.spec.keys)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        # Micro-batches run in a cloned session. Write through the table's own session so that it sees the result.
        empty_df = create_small_df(self.spark, [], self.stored().schema)
        aligned_df = empty_df.unionByName(df, allowMissingColumns=True)
        if self.spec.keys:
            # Rebalance to limit the files per partition while still splitting large partitions across tasks.
            aligned_df = aligned_df.hint("rebalance", *self.partitions)
        if overwrite and self.table_format not in FILE_FORMATS:
            # With insertInto, a connector would ignore the table's overwrite mode and replace all partitions.
            aligned_df.writeTo(self.name).overwritePartitions()
        else:
            aligned_df.write.insertInto(self.name, overwrite)
