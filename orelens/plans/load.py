"""Full load: ingest six types of CSV file into the six plant tables and audit the telemetry.

A load overwrites the data tables and appends to the audit log. All records are stored, including
those flagged by the audit.
"""

import logging
from datetime import UTC, datetime
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelens.functions.clock import DateLike
from orelens.operators.audits import audit_readings
from orelens.plans.audit import append_findings
from orelens.plans.concurrently import run_concurrently
from orelens.queries.kpis import daily_kpis
from orelens.sources.csv_input import CsvInbox
from orelens.sources.deliveries import audit_deliveries
from orelens.sources.files import SharedPath
from orelens.sources.schemas import (
    AUDIT_LOG,
    INPUT_TABLES,
    PLANT_TABLES,
    TELEMETRY,
    TableSpec,
)
from orelens.sources.store import Batch, Store

log = logging.getLogger(__name__)


class MissingInputError(FileNotFoundError):
    """Raised when input files required for a full load are missing. The store is unchanged."""


class FullLoad:
    """A resumable full load. The constructor validates the input without modifying the store.

    Writes are idempotent by load ID. Rerunning an interrupted load with the same ID resumes it,
    skipping the writes that have already been committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        location: str,
        *,
        allow_missing: bool = False,
        load_id: str | None = None,
    ):
        self.load_id = (
            load_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"
        )
        self._batch = Batch(f"load {self.load_id}")
        self._store = Store(spark, location)
        self._inbox_folder = str(inbox)
        if not SharedPath(spark, inbox).exists():
            raise MissingInputError(f"{inbox} does not exist")
        self._inbox = CsvInbox.open(spark, inbox)
        if missing_files := self._inbox.missing_files():
            message = f"{inbox} lacks {', '.join(missing_files)}"
            if not allow_missing:
                raise MissingInputError(message)
            log.warning("%s; their tables will be empty", message)

    def run(self) -> None:
        self.begin()
        run_concurrently(
            self._store.spark, (partial(self.load_table, t) for t in INPUT_TABLES)
        )
        self._mark("finished")

    def begin(self) -> None:
        self._mark("started")
        self._store.ensure_tables()

    def load_table(self, spec: TableSpec) -> None:
        if not self._is_done(spec):
            self._store.write(spec, self._inbox.read(spec), batch=self._batch)
        # Audit the stored table, which is cheaper than parsing the CSV files again.
        if spec is TELEMETRY and not self._is_done(AUDIT_LOG):
            append_findings(
                self._store, audit_readings(self._store.read(TELEMETRY)), self._batch
            )

    def _is_done(self, spec: TableSpec) -> bool:
        return self._store.table(spec.name).has(self._batch)

    def _mark(self, stage: str) -> None:
        marker = _journal_path(self._store) / f"{self.load_id}.{stage}"
        if not marker.exists():
            marker.create(self._inbox_folder)


def load_all(
    spark: SparkSession, inbox: str, location: str, *, allow_missing: bool = False
) -> DataFrame:
    """Load the CSV files under ``inbox`` into the store, and return each table's row count.

    If a table's input is missing, the load fails before any write unless ``allow_missing`` is set.
    """
    FullLoad(spark, inbox, location, allow_missing=allow_missing).run()
    return row_counts(spark, location)


def get_unfinished_load_id(spark: SparkSession, location: str) -> str | None:
    """Return the ID of the store's latest load if it is unfinished, otherwise None."""
    journal = _journal_path(Store(spark, location))
    load_id = (journal.last_name("*.started") or "").removesuffix(".started")
    return (
        load_id if load_id and not (journal / f"{load_id}.finished").exists() else None
    )


def resume_load(
    spark: SparkSession, location: str, *, allow_missing: bool = False
) -> DataFrame:
    """Resume the unfinished load, if any, from its original inbox and return the row counts."""
    if load_id := get_unfinished_load_id(spark, location):
        inbox = (
            _journal_path(Store(spark, location)) / f"{load_id}.started"
        ).read_text()
        FullLoad(
            spark, inbox, location, allow_missing=allow_missing, load_id=load_id
        ).run()
    return row_counts(spark, location)


def load_to_daily_kpis(
    spark: SparkSession,
    inbox: str,
    location: str,
    day: DateLike | None = None,
    *,
    allow_missing: bool = False,
) -> DataFrame:
    """Load the CSV files, then compute the daily machine KPIs from the stored tables."""
    FullLoad(spark, inbox, location, allow_missing=allow_missing).run()
    return daily_kpis(spark, location, day)


def misfit_report(spark: SparkSession, inbox: str) -> DataFrame:
    """Count the values in each input column that are missing or cannot be cast to its type."""
    return CsvInbox.open(spark, inbox).misfit_report()


def inbox_audit(spark: SparkSession, inbox: str) -> DataFrame:
    """Report files that are unrecognized, empty, duplicated or truncated, or have header drift."""
    return audit_deliveries(spark, inbox)


def row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return the current row count of each of the seven plant tables."""
    store = Store(spark, location)
    counts = (
        store.read(spec).agg(
            F.lit(spec.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for spec in PLANT_TABLES
    )
    return reduce(DataFrame.unionByName, counts)


def _journal_path(store: Store) -> SharedPath:
    return SharedPath(store.spark, f"{store.location}/_loads")
