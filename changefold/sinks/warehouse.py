"""Versioned tables with atomic multi-table commits, stored as Spark output folders tracked by a manifest.

::

    <root>/<table>/_version=7/_write=<id>/*.parquet    immutable data files
    <root>/_versions/00000007.json                     manifest listing each table's folders

A run writes new folders through a :class:`Transaction` and commits by creating the next manifest. Until
then readers see the previous version, which is unaffected by failed or interrupted runs.
Files are never deleted. Only one writer is supported at a time; a stale transaction cannot commit.

Reading a table is a plain scan of its folders. Tables updated by key are range-partitioned with one
folder per key range, and a run rewrites only the affected ranges (copy-on-write).
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, spark_partition_id, when
from pyspark.sql.types import StructType

from changefold.files import Folder, escape_glob_path
from changefold.operators.lookup import BatchKeyFilter
from changefold.session import (
    ROWS_PER_KEY_RANGE,
    checkpoint,
    create_local_df,
    new_scratch_path,
    get_setting,
)
from changefold.sinks.manifest import Manifest, Part, Table

log = logging.getLogger(__name__)

Plan = Callable[[DataFrame], DataFrame]

_FILES_PER_RANGE = 32
_WRITE_OPTIONS = {
    # Parquet v2 uses delta encoding for IDs, sequence numbers and timestamps.
    "parquet": {
        "compression": "zstd",
        "parquet.writer.version": "v2",
        "parquet.compression.codec.zstd.level": "1",
    },
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}


class ConcurrentCommitError(RuntimeError):
    """Raised when another run has committed since this transaction started."""


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class Warehouse:
    """A versioned table store at ``root``, which defaults to a new folder in shared scratch storage."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self._folder = Folder(spark, root or new_scratch_path(spark, "warehouse"))
        self.root = self._folder.path

    def live(self) -> Version:
        """Return the latest committed version as a snapshot that is unaffected by later commits."""
        return self.version(max(self._latest_numbers(1), default=0))

    def version(self, number: int) -> Version:
        """Return a committed version by number. Version 0 is the empty warehouse before its first commit."""
        manifest = (
            Manifest.from_json(self._folder.read_text(self._manifest_name(number)))
            if number
            else Manifest()
        )
        return Version(self, number, manifest)

    def draft(self) -> Transaction:
        """Begin a transaction based on the latest committed version."""
        return Transaction(self.live())

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest committed version."""
        return self.live().read(name)

    def save(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite one table, commit, and return the table as written."""
        txn = self.draft()
        written_df = txn.replace(name, rows, partition_by)
        txn.commit()
        return written_df

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List folders not referenced by the retained versions. They are safe to delete while no run is writing."""
        versions = [
            self.version(number)
            for number in self._latest_numbers(max(keep_versions, 1))
        ]
        referenced = {
            folder
            for version in versions
            for name in version.names()
            for folder in version.folders(name)
        }
        return sorted(
            {
                f"{self.root}/{name}"
                for name in self._folder.names("*/_version=*/_write=*")
            }
            - referenced
        )

    def add_version(self, number: int, manifest: Manifest) -> None:
        """Publish a version by writing its manifest. Runs should call :meth:`Transaction.commit` instead."""
        try:
            self._folder.create_text(self._manifest_name(number), manifest.to_json())
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"Version {number} of {self.root} was committed by another run."
            ) from exc
        log.info("Committed version %d of %s.", number, self.root)

    def _latest_numbers(self, count: int) -> list[int]:
        names = self._folder.names("_versions/[0-9]*.json", last=count)
        return [
            int(name.removeprefix("_versions/").removesuffix(".json")) for name in names
        ]

    @staticmethod
    def _manifest_name(number: int) -> str:
        return f"_versions/{number:08d}.json"


class Version:
    """A consistent snapshot of all tables and the metadata (``marks``) committed with them."""

    def __init__(self, warehouse: Warehouse, number: int, manifest: Manifest) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.number = number
        self.marks = dict(manifest.marks)
        self._tables = dict(manifest.tables)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        """Return all table names in sorted order."""
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's data folders."""
        return [
            f"{self.warehouse.root}/{part.folder}" for part in self._table(name).parts
        ]

    def row_count(self, name: str) -> int:
        """Return the row count recorded at write time, or 0 if the table does not exist."""
        return self._table(name).row_count if name in self else 0

    def read(self, name: str, only: Plan = _identity) -> DataFrame:
        """Read a table, optionally filtering it with the ``only`` transform."""
        return only(self._scan(name, self._table(name).parts))

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with ``schema`` if the table does not exist."""
        return (
            self.read(name) if name in self else create_local_df(self.spark, [], schema)
        )

    def _table(self, name: str) -> Table:
        if name not in self._tables:
            raise KeyError(f"{self.warehouse.root} has no table {name!r}.")
        return self._tables[name]

    def _scan(self, name: str, parts: Sequence[Part]) -> DataFrame:
        table = self._table(name)
        root = escape_glob_path(self.warehouse.root)
        schema = StructType.fromJson(table.schema)
        paths = [f"{root}/{part.folder}" for part in parts if part.rows]
        if not paths:
            return create_local_df(self.spark, [], schema)
        read_options = (
            {"basePath": f"{self.warehouse.root}/{name}"} if table.partition_by else {}
        )
        return self.spark.read.load(
            paths, table.file_format, schema, **read_options
        ).select(schema.fieldNames())


class Transaction(Version):
    """An uncommitted version built on ``base``. Reads see the transaction's own writes.

    Methods that write a DataFrame return it read back from storage, so later steps avoid recomputing it.
    Different tables may be written from different threads. ``write_options`` are passed to Spark's writer.
    """

    def __init__(self, base: Version) -> None:
        super().__init__(
            base.warehouse, base.number + 1, Manifest(base._tables, base.marks)
        )
        self.base = base
        self.write_options: dict[str, str] = {}
        self.run_id = uuid.uuid4().hex
        self.run_at = datetime.now(UTC).replace(tzinfo=None)

    @property
    def run_time(self) -> Column:
        """The run's UTC start time as a literal column, for timestamping rows."""
        return lit(self.run_at.isoformat()).cast("timestamp_ntz")

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        self._tables.setdefault(name, Table(schema.toNullable().jsonValue()))

    def drop(self, name: str) -> None:
        """Drop a table from this version if it exists. Earlier versions are unaffected."""
        self._tables.pop(name, None)

    def truncate(self, name: str) -> None:
        """Remove all rows from a table but keep its schema."""
        self._tables[name] = replace(self._table(name), parts=())

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite a table with ``rows``."""
        self._tables[name] = Table(
            rows.schema.toNullable().jsonValue(), partition_by, file_format
        )
        return self.append(name, rows)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if it does not exist."""
        self.create(name, rows.schema)
        observation = Observation()
        observed_df = self._conforming(name, rows).observe(
            observation, F.count("*").alias("rows")
        )
        part = Part(
            self._write(name, observed_df, self._table(name).partition_by),
            observation.get["rows"],
        )
        self._tables[name] = self._table(name).with_parts([part])
        return self._scan(name, [part])

    def rewrite(
        self, name: str, key: str, batch_df: DataFrame, transform: Plan
    ) -> tuple[DataFrame, DataFrame]:
        """Rewrite the rows whose integer ``key`` is in ``batch_df`` by applying ``transform``. Matching is null-safe.

        Returns the affected key ranges before and after the rewrite. Rows copied unchanged appear in both.
        """
        key_filter = BatchKeyFilter(batch_df, key)
        parts = self._parts_with(name, key, key_filter)
        existing_df = self._scan(name, parts)
        updated_df = key_filter.other_rows(existing_df).unionByName(
            transform(key_filter.rows_of(existing_df))
        )
        return existing_df, self._exchange(name, parts, updated_df, key_filter.at_most)

    def upsert(
        self, name: str, rows: DataFrame, key: str, among: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``rows`` by integer ``key``, replacing all existing rows with a matching key and keeping the rest.

        If given, ``among`` must include every existing row to be replaced. It avoids searching the table for new keys.
        """
        if not self.row_count(name):
            return self.append(name, rows)
        existing_folders = {part.folder for part in self._table(name).parts}
        updates_df = written_df = self.append(name, rows)
        if among is not None:
            updates_df = checkpoint(
                BatchKeyFilter(among, key).rows_of(written_df.select(key))
            )
            if updates_df.isEmpty():
                return written_df
        key_filter = BatchKeyFilter(updates_df, key)
        if parts := [
            part
            for part in self._parts_with(name, key, key_filter)
            if part.folder in existing_folders
        ]:
            self._exchange(name, parts, key_filter.other_rows(self._scan(name, parts)))
        return written_df

    def consolidate(self, name: str) -> None:
        """Compact a table's appended folders into one to speed up file listing and reads."""
        appended_parts = [
            part for part in self._table(name).parts if part.key_range is None
        ]
        if len(appended_parts) > 1:
            self.append(name, self._scan(name, appended_parts))
            self._tables[name] = self._table(name).with_parts(removed=appended_parts)

    def commit(self, only: Iterable[str] | None = None) -> None:
        """Commit all changes or, if ``only`` is given, just those tables without any changes to ``marks``."""
        if only is None:
            manifest = Manifest(self._tables, self.marks)
        else:
            selected_tables = {
                name: self._tables[name] for name in only if name in self
            }
            manifest = Manifest(self.base._tables | selected_tables, self.base.marks)
        self.warehouse.add_version(self.number, manifest)

    def _parts_with(
        self, name: str, key: str, key_filter: BatchKeyFilter
    ) -> list[Part]:
        """Return the parts whose key range may match ``key_filter``, plus all parts appended since the last rewrite."""
        table = self._table(name)
        if table.key not in (None, key) or table.partition_by:
            raise ValueError(
                f"Table {name!r} is laid out by {table.key or table.partition_by}, not by {key}."
            )
        self._tables[name] = replace(table, key=key)
        return [
            part
            for part in table.parts
            if part.key_range is None or key_filter.may_be_between(*part.key_range)
        ]

    def _exchange(
        self,
        name: str,
        parts: Sequence[Part],
        rows: DataFrame,
        added_row_count: int = 0,
    ) -> DataFrame:
        """Replace ``parts`` with ``rows``, range-partitioned by the table's key."""
        key = self._table(name).key
        estimated_rows = sum(part.rows for part in parts) + added_row_count
        num_files = max(
            math.ceil(
                _FILES_PER_RANGE
                * estimated_rows
                / get_setting(self.spark, ROWS_PER_KEY_RANGE)
            ),
            1,
        )
        partitioned_df = self._conforming(name, rows).repartitionByRange(num_files, key)
        partitioned_df = partitioned_df.withColumn(
            "_range", floor(spark_partition_id() / _FILES_PER_RANGE)
        )
        folder = self._write(name, partitioned_df, ["_range"])

        written_df = self.spark.read.schema(partitioned_df.schema).parquet(
            escape_glob_path(f"{self.warehouse.root}/{folder}")
        )
        min_key = when(F.count(key) == F.count("*"), F.min(key))
        range_stats = sorted(
            written_df.groupBy("_range")
            .agg(F.count("*"), min_key, F.max(key))
            .collect()
        )
        new_parts = [
            Part(f"{folder}/_range={range_id}", count, key_range)
            for range_id, count, *key_range in range_stats
        ]
        self._tables[name] = self._table(name).with_parts(new_parts, removed=parts)
        return self._scan(name, new_parts)

    def _conforming(self, name: str, rows: DataFrame) -> DataFrame:
        schema = StructType.fromJson(self._table(name).schema)
        if dict(rows.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"Table {name!r} is {schema.simpleString()}, not {rows.schema.simpleString()}."
            )
        return rows

    def _write(self, name: str, rows: DataFrame, partition_by: Sequence[str]) -> str:
        folder = f"{name}/_version={self.number}/_write={uuid.uuid4().hex}"
        file_format = self._table(name).file_format
        path = f"{self.warehouse.root}/{folder}"
        options = _WRITE_OPTIONS[file_format] | self.write_options
        rows.write.save(path, file_format, partitionBy=list(partition_by), **options)
        return folder
