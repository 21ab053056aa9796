"""A directory of versioned Parquet tables with atomic commits.

Spark's overwrite mode clears a directory before writing, and its append mode duplicates rows when
a job is rerun. Here each write goes to a new directory, and a small version file then commits that
directory to the table::

    fact_telemetry/data/_write=5f3a.../day=2024-03-12/part-....parquet
    fact_telemetry/versions/0000000003.json

A job that fails mid-write therefore leaves the table unchanged, and concurrent readers are
unaffected. Files are never deleted. Each table assumes a single writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date
from typing import Literal, NamedTuple, get_args
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from orelens.functions.clock import DateLike, day_of
from orelens.functions.numbers import quoted
from orelens.operators.selection import NO_DAY, filter_by_day
from orelens.scratch import scratch_folder
from orelens.sources.files import SharedPath
from orelens.sources.schemas import PLANT_TABLES, TableSpec
from orelens.sources.versions import Version, VersionLog

log = logging.getLogger(__name__)

WriteMode = Literal["replace", "append", "fail", "replace_days"]

_WRITE_COLUMN = "_write"
# Spark's placeholder for a null value in a partition directory name.
_NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableMissingError(LookupError):
    """The requested table does not exist in the store."""


class TableExistsError(FileExistsError):
    """A write in ``fail`` mode targeted an existing table."""


class RowCountError(RuntimeError):
    """The written row count did not match the expected count, so the write was not committed."""


class Batch(NamedTuple):
    """Idempotency key for a write. Batch numbers must increase within each source."""

    source: str
    number: int = 0


class StagedWrite(NamedTuple):
    """Data that is written and readable, but not yet committed to its table."""

    rows: DataFrame
    folders: Sequence[str]


class Table:
    """A snapshot of a stored table, as of when it was opened or last written through this object.

    Data with a ``day`` column is partitioned by it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._data = SharedPath(spark, f"{path}/data")
        self._versions = SharedPath(spark, f"{path}/versions")
        self._log = VersionLog(self._versions)
        self.path = path

    @property
    def version(self) -> Version:
        return self._log.latest

    def exists(self) -> bool:
        return self.version.number > 0

    def has(self, batch: Batch) -> bool:
        return self.version.batches.get(batch.source, -1) >= batch.number

    def days(self) -> list[str]:
        """Return the days that have rows, using only the partition directory names."""
        return sorted(
            {_parse_day_partition(folder) for folder in self.version.folders}
            - {_NULL_DAY_PARTITION, ""}
        )

    def read(self, days: Collection[DateLike | None] | None = None) -> DataFrame:
        """Read all rows or only the given days, pruning other partitions before file listing."""
        if not self.exists():
            raise TableMissingError(f"there is no table at {self.path}")
        folders = self.version.folders
        if days is not None:
            selected_days = _to_partition_values(days)
            folders = [
                folder
                for folder in folders
                if _parse_day_partition(folder) in selected_days
            ]
        return self._scan(folders, self._schema())

    def read_removed(self, version_number: int) -> DataFrame:
        """Read the directories that the given version removed from the table."""
        before, after = (
            VersionLog(self._versions, n).latest
            for n in (version_number - 1, version_number)
        )
        folders = sorted(set(before.folders) - set(after.folders))
        return self._scan(folders, StructType.fromJson(before.schema))

    def create_if_absent(self, schema: StructType) -> None:
        if not self.exists():
            self._publish(schema, [], None)

    def write(
        self,
        df: DataFrame,
        mode: WriteMode = "replace",
        *,
        batch: Batch | None = None,
        sort_by: Sequence[str] = (),
        expect_rows: int | None = None,
        days: Collection[DateLike] = (),
        last_id: int | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Write ``df`` and return a scan of the new files, so a count reads only Parquet footers.

        ``replace_days`` overwrites the partitions present in ``df`` and those listed in ``days``,
        even if they have no new rows. An already committed batch is skipped. New columns are merged
        into the table schema. A writer that assigns sequential IDs can record ``last_id`` for the
        next write. Set ``arranged`` to skip the shuffle when each task already holds few days.
        """
        if mode not in get_args(WriteMode):
            raise ValueError(f"unknown write mode {mode!r}")
        if mode == "replace_days" and "day" not in df.columns:
            raise ValueError("only rows with a day can replace days")
        if batch is not None and self.has(batch):
            return self._scan([], df.schema)
        if mode == "fail" and self.exists():
            raise TableExistsError(self.path)
        schema = df.schema if mode == "replace" else self._widened(df.schema)

        folders = self._write_files(df, sort_by, arranged)
        written_df = self._scan(folders, df.schema)
        if expect_rows is not None and (row_count := written_df.count()) != expect_rows:
            raise RowCountError(
                f"{self.path}: wrote {row_count} rows, expected {expect_rows}"
            )
        replaced_days = (
            [*days, *map(_parse_day_partition, folders)]
            if mode == "replace_days"
            else []
        )
        retained_folders = (
            [] if mode == "replace" else self._folders_outside(replaced_days)
        )
        self._publish(schema, [*retained_folders, *folders], batch, last_id)
        return written_df

    def draft(self, df: DataFrame) -> StagedWrite:
        """Stage ``df`` without shuffling or committing. Each task should hold only a few days."""
        folders = self._write_files(df, (), arranged=True)
        return StagedWrite(self._scan(folders, df.schema), folders)

    def append_draft(self, staged_write: StagedWrite, batch: Batch) -> None:
        """Append a write staged on this table, unless the batch is already committed."""
        if not self.has(batch):
            folders = [*self.version.folders, *staged_write.folders]
            self._publish(self._widened(staged_write.rows.schema), folders, batch)

    def remove_days(self, days: Collection[DateLike], batch: Batch) -> None:
        """Commit a version without these day partitions. Their files remain until cleanup."""
        self._publish(self._schema(), self._folders_outside(days), batch)

    def unused_folders(self) -> list[str]:
        """List the directories this version does not reference, for a retention job to delete."""
        active_folders = set(self.version.folders)
        active_writes = {folder.partition("/")[0] for folder in active_folders}
        unused = []
        for write_dir in self._data.names(_WRITE_COLUMN):
            if write_dir in active_writes:
                partitions = (
                    f"{write_dir}/{name}"
                    for name in (self._data / write_dir).names("day=")
                )
                unused += [
                    partition
                    for partition in partitions
                    if partition not in active_folders
                ]
            else:
                unused.append(write_dir)
        return [f"{self._data}/{folder}" for folder in unused]

    def _write_files(
        self, df: DataFrame, sort_by: Sequence[str], arranged: bool
    ) -> list[str]:
        folder = f"{_WRITE_COLUMN}=w{uuid4().hex}"
        target = self._data / folder
        partition_by = ["day"] if "day" in df.columns else []
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        df = df if arranged else df.hint("rebalance", *partition_by)
        if sort_by:
            df = df.sortWithinPartitions(*partition_by, *sort_by)
        df.write.partitionBy(*partition_by).parquet(str(target))
        return (
            [f"{folder}/{name}" for name in target.names("day=")]
            if partition_by
            else [folder]
        )

    def _folders_outside(self, days: Collection[DateLike]) -> list[str]:
        excluded_days = _to_partition_values(days)
        return [
            folder
            for folder in self.version.folders
            if _parse_day_partition(folder) not in excluded_days
        ]

    def _schema(self) -> StructType:
        return StructType.fromJson(self.version.schema)

    def _widened(self, schema: StructType) -> StructType:
        columns = {field.name.lower(): field for field in self._schema()}
        if columns and ("day" in columns) != ("day" in schema.names):
            raise TypeError(
                f"{self.path}: rows must have a day exactly if the table has one"
            )
        for field in schema:
            stored_type = columns.setdefault(
                field.name.lower(), field
            ).dataType.simpleString()
            if stored_type != field.dataType.simpleString():
                raise TypeError(f"{self.path}: {field.name} is stored as {stored_type}")
        return StructType(list(columns.values()))

    def _publish(
        self,
        schema: StructType,
        folders: Sequence[str],
        batch: Batch | None,
        last_id: int | None = None,
    ) -> None:
        batches = {**self.version.batches, **dict([batch] if batch else [])}
        changes = {"schema": schema.jsonValue(), "folders": folders, "last_id": last_id}
        self._log.publish(replace(self.version, batches=batches, **changes))

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", str(self._data))
        df = reader.parquet(*(f"{self._data}/{folder}" for folder in folders))
        return df.selectExpr(*map(quoted, schema.names))


class Store:
    """A collection of tables under one storage location.

    If a plant table has never been written here, reads fall back to a plain Parquet export such as
    ``telemetry.parquet``, so all reports can also run on a directory of exports.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    @classmethod
    def for_output(
        cls, spark: SparkSession, location: str | None, job_name: str
    ) -> Store:
        """Return a job's output store at ``location``, defaulting to a new scratch directory."""
        store = cls(spark, location or scratch_folder(spark, job_name))
        log.info("%s writes to %s", job_name, store.location)
        return store

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.location}/{name}")

    def revision(self, spec: TableSpec) -> str | None:
        """Return a token that changes on every write, or None if the table does not exist."""
        table = self.table(spec.name)
        export = self._export(spec)
        if table.exists():
            return f"version {table.version.number}"
        return f"export {export.modified_at()}" if export.exists() else None

    def has(self, spec: TableSpec) -> bool:
        return self.revision(spec) is not None

    def read_all_columns(
        self, spec: TableSpec, day: DateLike | None = None
    ) -> DataFrame:
        """Read a plant table, including ``day`` if partitioned and any undeclared columns."""
        table = self.table(spec.name)
        if table.exists() or not (export := self._export(spec)).exists():
            return table.read(None if day is None else [day])
        export_df = self.spark.read.schema(spec.schema).parquet(str(export))
        return filter_by_day(with_day(export_df, spec), day)

    def read(self, spec: TableSpec, day: DateLike | None = None) -> DataFrame:
        """Read a table's declared columns for one day or all days. An invalid day matches no rows."""
        return self.read_all_columns(spec, day).selectExpr(*spec.columns)

    def days(self, spec: TableSpec) -> DataFrame:
        """Return each ``day`` that has rows, from table metadata or by scanning an export."""
        table = self.table(spec.name)
        if table.exists() or not self.has(spec):
            days = F.lit(table.days()).cast("array<date>")
            return self.spark.range(1, numPartitions=1).select(
                F.explode(days).alias("day")
            )
        return self.read_all_columns(spec).select("day").dropna().distinct()

    def latest_day(self, spec: TableSpec) -> DateLike:
        """Return the latest day with rows (the default for reports), or ``NO_DAY`` if none."""
        if (table := self.table(spec.name)).exists():
            return max(map(date.fromisoformat, table.days()[-1:]), default=NO_DAY)
        return self.days(spec).agg(F.max("day")).first()[0] or NO_DAY

    def read_or_empty(self, spec: TableSpec, day: DateLike | None = None) -> DataFrame:
        return (
            self.read(spec, day)
            if self.has(spec)
            else create_empty_df(self.spark, spec.schema)
        )

    def write(
        self,
        spec: TableSpec,
        df: DataFrame,
        mode: WriteMode = "replace",
        *,
        batch: Batch | None = None,
        last_id: int | None = None,
    ) -> DataFrame:
        """Write a plant table and return the written rows. See ``Table.write``."""
        if mode == "fail" and self.has(spec):
            raise TableExistsError(f"{self.location}/{spec.name}")
        table = self.table(spec.name) if mode == "replace" else self.adopt(spec)
        df = with_day(df, spec)
        return table.write(
            df, mode, batch=batch, sort_by=spec.sort_order, last_id=last_id
        )

    def adopt(self, spec: TableSpec) -> Table:
        """Return the table for writing, first importing any export that a new table would shadow."""
        table = self.table(spec.name)
        if not table.exists() and self._export(spec).exists():
            table.write(self.read_all_columns(spec), sort_by=spec.sort_order)
        return table

    def ensure_tables(self, tables: Sequence[TableSpec] = PLANT_TABLES) -> None:
        """Create an empty table for each spec that has no existing table or export."""
        for spec in tables:
            if not self._export(spec).exists():
                schema = (
                    spec.schema.add("day", DateType()) if spec.day_from else spec.schema
                )
                self.table(spec.name).create_if_absent(schema)

    def _export(self, spec: TableSpec) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{spec.export_name}.parquet")


def with_day(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.withColumn("day", day_of(spec.day_from)) if spec.day_from else df


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema.toNullable()).limit(0)


def _parse_day_partition(folder: str) -> str:
    return folder.partition("/day=")[2]


def _to_partition_values(days: Collection[DateLike | None]) -> set[str]:
    return {_NULL_DAY_PARTITION if day is None else str(day) for day in days}
