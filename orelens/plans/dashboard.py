"""Build the datasets for the operations dashboard. Rendering is handled by the front end."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelens.functions.clock import DateLike
from orelens.functions.numbers import sum_or_zero
from orelens.operators import downtime, kpis, selection, series
from orelens.plans.concurrently import run_concurrently
from orelens.sources.schemas import BENCHMARKS, DOWNTIME, EQUIPMENT, TELEMETRY
from orelens.sources.sql_access import QueryCache
from orelens.sources.store import Store

log = logging.getLogger(__name__)

# Sort columns for each panel. The days panel uses "available_day" because a column named "day"
# would be written as one partition directory per row.
PANEL_ORDER = {
    "days": ("available_day",),
    "equipment": ("equipment_id", "area"),
    "kpis": ("equipment_id", *kpis.THRESHOLDS),
    "header": ("day",),
    "series": series.SERIES_ORDER,
    "downtime": ("equipment_id",),
    "status": ("status",),
}


class Status(StrEnum):
    """Reasons a report can be empty, ordered from most to least fundamental."""

    MISSING_TABLE = "missing_table"
    EMPTY_TABLE = "empty_table"
    NO_EQUIPMENT = "no_equipment"
    NO_ROWS = "no_rows"
    OK = "ok"


class DataAvailability(NamedTuple):
    status: Status
    matching_rows: int = 0


@dataclass(frozen=True)
class Dashboard:
    """All panels for one filter selection. Panels without data are included as empty DataFrames."""

    status: Status
    series_machine: str | None
    unsorted: Mapping[str, DataFrame]

    def panel(self, name: str) -> DataFrame:
        return self.unsorted[name].orderBy(*PANEL_ORDER[name])


class DashboardSession:
    """Serves dashboard views, recomputing only the panels whose inputs have changed.

    Each panel is cached by the filters it depends on and invalidated when one of its source tables
    is written. Selecting another machine for the series therefore reads only that machine's data.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._store = Store(spark, location)
        self._cache = QueryCache(spark, location)

    def view(
        self,
        day: DateLike | None = None,
        machines: Sequence[str] | None = None,
        series_machine: str | None = None,
    ) -> Dashboard:
        """Build the panels. Defaults to the latest day, all machines and the first one's series."""
        store = self._store
        get_or_compute = self._cache.answer
        days_df = get_or_compute("days", [TELEMETRY], self._days)
        if day is None:
            day = days_df.agg(F.max("available_day")).first()[0] or selection.NO_DAY
        day, selected_machines = str(day), (
            None if machines is None else frozenset(machines)
        )
        source_tables = [TELEMETRY, EQUIPMENT, BENCHMARKS]
        kpi_df = get_or_compute(
            ("kpis", day, selected_machines),
            source_tables,
            partial(self._kpis, day, machines),
        )

        first_machine = kpi_df.agg(F.min("equipment_id")).first()[0]
        status = (
            _get_empty_status(store, machines) if first_machine is None else Status.OK
        )
        chart_machine = first_machine if series_machine is None else series_machine
        panels = {
            "days": days_df,
            "equipment": get_or_compute("equipment", [EQUIPMENT], self._equipment),
            "kpis": kpi_df,
            "header": kpis.header_metrics(kpi_df),
            "series": get_or_compute(
                ("series", day, chart_machine),
                [TELEMETRY],
                lambda: self._series(day, chart_machine),
            ),
            "downtime": get_or_compute(
                ("downtime", day), [DOWNTIME], partial(self._downtime, day)
            ),
            "status": store.spark.range(1).select(F.lit(status.value).alias("status")),
        }
        return Dashboard(status, chart_machine, panels)

    def _days(self) -> DataFrame:
        days_df = selection.mark_latest(self._store.days(TELEMETRY))
        return days_df.withColumnRenamed("day", "available_day")

    def _equipment(self) -> DataFrame:
        return self._store.read_or_empty(EQUIPMENT).select("equipment_id", "area")

    def _kpis(self, day: DateLike, machines: Sequence[str] | None) -> DataFrame:
        read = self._store.read_or_empty
        readings = selection.filter_by_machines(read(TELEMETRY, day), machines)
        return kpis.equipment_kpis(readings, read(EQUIPMENT), read(BENCHMARKS))

    def _series(self, day: DateLike, machine: str | None) -> DataFrame:
        readings = self._store.read_or_empty(TELEMETRY, day)
        return series.dashboard_series(
            readings.filter(F.col("equipment_id") == machine)
        )

    def _downtime(self, day: DateLike) -> DataFrame:
        return downtime.dashboard_downtime(self._store.read_or_empty(DOWNTIME, day))


def check_data_availability(
    spark: SparkSession,
    location: str,
    day: DateLike | None = None,
    machines: Sequence[str] | None = None,
) -> DataAvailability:
    """Check for matching readings. Defaults to the latest day and all registered machines."""
    store = Store(spark, location)
    row_count = (
        _count_matching_rows(store, day, machines) if store.has(TELEMETRY) else 0
    )
    return DataAvailability(
        Status.OK if row_count else _get_empty_status(store, machines), row_count
    )


def dashboard_refresh(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    day: DateLike | None = None,
    machines: Sequence[str] | None = None,
    series_machine: str | None = None,
) -> DataFrame:
    """Publish each panel as a ``dashboard_<panel>`` table and return a one-row summary.

    If there is no data, the panels and summary are empty and ``dashboard_status`` gives the reason.
    """
    dashboard = DashboardSession(spark, location).view(day, machines, series_machine)
    if dashboard.status is not Status.OK:
        log.warning("the dashboard of %s is empty: %s", location, dashboard.status)
    target = Store.for_output(spark, output, "dashboard")
    write_jobs = (
        partial(
            target.table(f"dashboard_{name}").write,
            dashboard.unsorted[name],
            sort_by=sort_order,
        )
        for name, sort_order in PANEL_ORDER.items()
    )
    published = dict(zip(PANEL_ORDER, run_concurrently(spark, write_jobs), strict=True))
    return published["header"].select(
        "day",
        "equipment_count",
        *kpis.HEADER_METRICS,
        F.lit(dashboard.series_machine).cast("string").alias("series_equipment_id"),
        published["series"].agg(F.count("*")).scalar().alias("series_rows"),
        published["downtime"]
        .agg(sum_or_zero("events"))
        .scalar()
        .alias("downtime_count"),
    )


def read_panel(spark: SparkSession, output: str, panel: str) -> DataFrame:
    """Read and sort a published panel: days, equipment, kpis, header, series, downtime or status."""
    return (
        Store(spark, output)
        .table(f"dashboard_{panel}")
        .read()
        .orderBy(*PANEL_ORDER[panel])
    )


def _count_matching_rows(
    store: Store, day: DateLike | None, machines: Sequence[str] | None
) -> int:
    if machines is not None and not machines:
        return 0
    readings = store.read(
        TELEMETRY, store.latest_day(TELEMETRY) if day is None else day
    )
    if machines is None:
        return selection.filter_registered(
            readings, store.read_or_empty(EQUIPMENT)
        ).count()
    return selection.filter_by_machines(readings, machines).count()


def _get_empty_status(store: Store, machines: Sequence[str] | None) -> Status:
    if not store.has(TELEMETRY):
        return Status.MISSING_TABLE
    if store.read(TELEMETRY).isEmpty():
        return Status.EMPTY_TABLE
    if machines is None:
        no_equipment = (
            store.read_or_empty(EQUIPMENT).dropna(subset="equipment_id").isEmpty()
        )
    else:
        no_equipment = not machines
    return Status.NO_EQUIPMENT if no_equipment else Status.NO_ROWS
