"""A database in the Spark session catalog, whose tables jobs create, evolve, read and reset by name."""

from __future__ import annotations

import json
import logging
import posixpath
import re
import uuid
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mastwatch.session import register_cleanup, new_scratch_dir, create_small_df
from mastwatch.sources.datasets import MAX_BATCH_BYTES, file_stream_options
from mastwatch.sources.filesystem import FileSystem
from mastwatch.sources.tables import (
    INTERNAL_COLUMN_PATTERN,
    BUCKET_COLUMN_PREFIX,
    Table,
    TableSpec,
)

_GENERATION_PATTERN = re.compile(r"generation-(\d+)\.([\w.]+)")
_LIST_VALUED_PROPERTIES = ("keys", "bucket_by", "upstream")

log = logging.getLogger(__name__)


@dataclass
class Warehouse:
    """Manages the tables in ``database``, with data under ``tables_root`` and checkpoints under ``progress_root``.

    New tables use ``table_format``, which can be any format the session can write. Keyed tables get ``key_buckets``
    partitions, one per core by default. If ``database`` is omitted, its name is derived from ``tables_root``.

    A table's data and checkpoint directories are both versioned by its *generation*. Increasing the generation
    resets both together, so they stay consistent. A table missing from the catalog (Spark's default catalog does
    not persist across sessions) is re-registered from its files; its job then restores its metadata.
    """

    spark: SparkSession
    tables_root: str
    progress_root: str
    database: str | None = None
    table_format: str = "parquet"
    key_buckets: int | None = None

    def __post_init__(self) -> None:
        self.tables_root, self.progress_root = self.tables_root.rstrip(
            "/"
        ), self.progress_root.rstrip("/")
        self._files = FileSystem(self.spark, self.tables_root)
        location = self._files.qualified(self.tables_root)
        self.database = (
            self.database
            or f"mastwatch_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex[:12]}"
        )
        # Dropping a database deletes its directory, so table data must be stored outside it.
        db_location = _quote_literal(f"{location}/managed.db")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} LOCATION {db_location}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch space. Both are cleaned up together."""
        root = new_scratch_dir(spark, "warehouse")
        warehouse = cls(spark, f"{root}/tables", f"{root}/progress")
        register_cleanup(
            spark,
            lambda: spark.sql(f"DROP DATABASE IF EXISTS {warehouse.database} CASCADE"),
        )
        return warehouse

    def with_format(self, table_format: str) -> Warehouse:
        """Return a handle to the same warehouse that creates new tables in ``table_format``."""
        return replace(self, table_format=table_format)

    def full_name(self, name: str) -> str:
        """Return the qualified name for ``spark.table`` and SQL. Names with a dot are treated as already qualified."""
        return (
            name
            if "." in name
            else f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"
        )

    def define(self, spec: TableSpec, schema: StructType) -> Table:
        """Create a table, or evolve an existing one by adding any missing columns from ``schema``."""
        schema = schema.toNullable()
        upstream_generation = max(
            (
                _parse_generation_number(self._latest_generation(name))
                for name in spec.upstream
            ),
            default=1,
        )
        if not self.has_table(spec.name):
            return self._create(
                spec, schema, self._latest_generation(spec.name, upstream_generation)
            )
        table = self.table(spec.name)
        for prop in _LIST_VALUED_PROPERTIES:
            if getattr(table.spec, prop) not in ((), getattr(spec, prop)):
                raise ValueError(f"{spec.name} exists with other {prop}")
        if _parse_generation_number(table.path) < upstream_generation:
            # An upstream table was reset while the catalog had no record of this dependency.
            self.reset(spec.name)
            table = self.table(spec.name)
        is_used = not table.is_blank() or self._files.exists(table.progress)
        if is_used and table.spec.partition_by != spec.partition_by:
            raise ValueError(f"{spec.name} exists with other partitions")

        # A table that was only registered from its files has inferred partition types, so recreate it. The exception
        # is streaming file sink output, for which Spark would drop the declared partitions.
        if (
            not (table.spec.comment or table.has_file_sink())
            or table.spec.partition_by != spec.partition_by
        ):
            file_schema = table.stored().drop(*table.partitions).schema
            merged_schema = StructType(
                [*file_schema, *_get_new_columns(spec.name, file_schema, schema)]
            )
            self.spark.sql(f"DROP TABLE {table.name}")
            return self._create(
                spec, merged_schema, posixpath.basename(table.path), table.buckets
            )
        if new_columns := _get_new_columns(spec.name, table.stored().schema, schema):
            self.spark.sql(
                f"ALTER TABLE {table.name} ADD COLUMNS ({new_columns.toDDL()})"
            )
        if table.spec != spec:
            self.spark.sql(
                f"ALTER TABLE {table.name} SET {_build_tblproperties_clause(spec)}"
            )
            self.spark.sql(
                f"COMMENT ON TABLE {table.name} IS {_quote_literal(spec.comment)}"
            )
        return replace(table, spec=spec)

    def has_table(self, name: str) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self.spark.catalog.tableExists(
            self.full_name(name)
        ) or self._register_files(name)

    def table_names(self) -> list[str]:
        """Return all table names, sorted."""
        catalog_tables = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.database)}"
        ).collect()
        registered = {
            table.tableName for table in catalog_tables if not table.isTemporary
        }
        return sorted(
            registered.union(
                filter(
                    self._register_files,
                    set(self._files.names(self.tables_root)) - registered,
                )
            )
        )

    def table(self, name: str) -> Table:
        """Return a writable handle to a table this warehouse created. Tables created elsewhere are read-only."""
        details = self._details(name)
        generation = posixpath.basename(details.get("location", ""))
        if generation not in self._generations(name):
            raise ValueError(
                f"{name} was not created in {self.tables_root}, so it is not written to"
            )
        properties = details.get("table_properties", {})
        partition_cols = tuple(details.get("partition_columns", ()))
        num_buckets = next(
            (
                int(col.removeprefix(BUCKET_COLUMN_PREFIX))
                for col in partition_cols
                if col.startswith(BUCKET_COLUMN_PREFIX)
            ),
            None,
        )
        spec = TableSpec(
            name,
            properties.get("quality"),
            details.get("comment", ""),
            partition_by=() if num_buckets else partition_cols,
            **{
                prop: tuple(properties.get(prop, "").split())
                for prop in _LIST_VALUED_PROPERTIES
            },
        )
        return self._open(spec, generation, num_buckets)

    def progress(self, name: str) -> str:
        """Return the checkpoint directory for a table's streams, even if the table is not defined yet."""
        if self.has_table(name):
            return self.table(name).progress
        return f"{self.progress_root}/{name}/{self._latest_generation(name)}"

    def read(self, name: str) -> DataFrame:
        """Read a table's current data without internal columns. Added columns are null in rows that predate them."""
        self.spark.catalog.refreshTable(self._existing(name))
        df = self.spark.table(self.full_name(name))
        return df.drop(*filter(INTERNAL_COLUMN_PATTERN.fullmatch, df.columns))

    def stream(
        self, name: str, max_batch_bytes: int | None = MAX_BATCH_BYTES
    ) -> DataFrame:
        """Read an append-only table as a stream, starting with its existing rows."""
        if self._details(name).get("table_properties", {}).get("keys"):
            raise ValueError(
                f"{name} revises its rows, so it cannot be read as a stream"
            )
        return self.spark.readStream.options(
            **file_stream_options(max_batch_bytes)
        ).table(self.full_name(name))

    def reset(self, name: str) -> None:
        """Reset the data and checkpoints of a table and all of its downstream tables.

        Downstream tables missing from the catalog are reset when their jobs next run. The previous
        generation's files are left in place for active readers.
        """
        self._reset(
            name,
            1
            + max(
                (
                    _parse_generation_number(self._latest_generation(table_name))
                    for table_name in self.table_names()
                ),
                default=0,
            ),
        )

    def describe(self) -> DataFrame:
        """Return each table's catalog metadata: name, format, tier, comment and location."""
        rows = []
        for name in self.table_names():
            details = self._details(name)
            tier = details.get("table_properties", {}).get("quality")
            rows.append(
                (
                    name,
                    details.get("provider"),
                    tier,
                    details.get("comment"),
                    details.get("location"),
                )
            )
        schema = "name string, table_format string, tier string, comment string, location string"
        return create_small_df(self.spark, rows, schema)

    def _reset(self, name: str, generation_number: int) -> Table:
        table = self.table(name)
        for other_name in self.table_names():
            if (
                name
                in self._details(other_name)
                .get("table_properties", {})
                .get("upstream", "")
                .split()
            ):
                self._reset(other_name, generation_number)
        schema = table.stored().drop(f"{BUCKET_COLUMN_PREFIX}{table.buckets}").schema
        generation = _format_generation_name(generation_number, table.table_format)
        # Create the new directory first so the old files are not re-registered if the reset is interrupted.
        self._files.make_folder(f"{self.tables_root}/{name}/{generation}")
        self.spark.sql(f"DROP TABLE {table.name}")
        log.info("reset table %s; %s is no longer used", name, table.path)
        return self._create(table.spec, schema, generation)

    def _existing(self, name: str) -> str:
        if not self.has_table(name):
            raise LookupError(f"no table {name!r} in the database {self.database}")
        return self.full_name(name)

    def _details(self, name: str) -> dict:
        ((details_json,),) = self.spark.sql(
            f"DESCRIBE EXTENDED {self._existing(name)} AS JSON"
        ).collect()
        return json.loads(details_json)

    def _generations(self, name: str) -> list[str]:
        return list(
            filter(
                _GENERATION_PATTERN.fullmatch,
                self._files.names(f"{self.tables_root}/{name}"),
            )
        )

    def _latest_generation(self, name: str, min_generation: int = 1) -> str:
        candidates = (
            generation
            for generation in self._generations(name)
            if _parse_generation_number(generation) >= min_generation
        )
        return max(
            candidates,
            default=_format_generation_name(min_generation, self.table_format),
        )

    def _open(self, spec: TableSpec, generation: str, num_buckets: int | None) -> Table:
        path, checkpoint_dir = (
            f"{root}/{spec.name}/{generation}"
            for root in (self.tables_root, self.progress_root)
        )
        table_format = _GENERATION_PATTERN.fullmatch(generation)[2]
        return Table(
            self.spark,
            spec,
            self.full_name(spec.name),
            table_format,
            path,
            checkpoint_dir,
            num_buckets,
        )

    def _create(
        self,
        spec: TableSpec,
        schema: StructType,
        generation: str,
        num_buckets: int | None = None,
    ) -> Table:
        partition_cols = spec.partition_by
        if spec.keys and not partition_cols:
            num_buckets = (
                num_buckets
                or self.key_buckets
                or self.spark.sparkContext.defaultParallelism
            )
            partition_cols = (f"{BUCKET_COLUMN_PREFIX}{num_buckets}",)
            schema = StructType(list(schema)).add(partition_cols[0], "integer")
        table = self._open(spec, generation, num_buckets)
        self._files.make_folder(table.path)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_cols))})"
            if partition_cols
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {table.name} ({schema.toDDL()}) {self._storage(table)} {partition_clause}"
            f" COMMENT {_quote_literal(spec.comment)} {_build_tblproperties_clause(spec)}"
        )
        if partition_cols and not table.is_blank():
            self.spark.catalog.recoverPartitions(table.name)
        return table

    def _register_files(self, name: str) -> bool:
        """Register a table from a previous session using schema inference. Return False if it has no files."""
        if not self._generations(name):
            return False
        table = self._open(
            TableSpec(name, None, ""), self._latest_generation(name), None
        )
        try:
            self.spark.sql(f"CREATE TABLE {table.name} {self._storage(table)}")
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return False
        if self._details(name).get("partition_columns"):
            self.spark.catalog.recoverPartitions(table.name)
        return True

    def _storage(self, table: Table) -> str:
        options = "partitionOverwriteMode 'dynamic', mergeSchema 'true'"
        return f"USING {table.table_format} OPTIONS ({options}) LOCATION {_quote_literal(self._files.qualified(table.path))}"


def _format_generation_name(generation_number: int, table_format: str) -> str:
    return f"generation-{generation_number:06d}.{table_format}"


def _parse_generation_number(generation_dir: str) -> int:
    return int(_GENERATION_PATTERN.fullmatch(posixpath.basename(generation_dir))[1])


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_tblproperties_clause(spec: TableSpec) -> str:
    properties = {
        prop: " ".join(getattr(spec, prop)) for prop in _LIST_VALUED_PROPERTIES
    }
    if spec.tier:
        properties["quality"] = spec.tier
    return f"TBLPROPERTIES ({', '.join(f'{_quote_literal(key)} = {_quote_literal(value)}' for key, value in properties.items())})"


def _get_new_columns(
    name: str, existing: StructType, incoming: StructType
) -> StructType:
    """Return the incoming columns missing from the existing schema. Raise ``ValueError`` on a type change."""
    for field in incoming:
        if (
            field.name in existing.names
            and field.dataType != existing[field.name].dataType
        ):
            raise ValueError(
                f"{name}.{field.name} is stored as {existing[field.name].dataType.simpleString()}"
            )
    return StructType([field for field in incoming if field.name not in existing.names])
