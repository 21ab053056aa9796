"""Plant table definitions: schemas, and names in the store, exports and the CSV inbox."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()

# Columns whose CSV header differs from their name in tables and results.
_CSV_HEADERS = {"reading_ts": "timestamp", "assay_date": "date", "price_date": "date"}


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table definition. ``day_from`` names the timestamp column used to partition it by day."""

    name: str
    export_name: str
    columns: Mapping[str, DataType]
    csv_name: str | None = None
    day_from: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    @property
    def sort_order(self) -> tuple[str, ...]:
        """Sort columns within a day partition, which enable data skipping by equipment."""
        return ("equipment_id", self.day_from) if self.day_from else ()

    @property
    def csv_headers(self) -> dict[str, str]:
        """Mapping of column name to CSV header. Excludes ``load_ts``, which is set at ingestion."""
        return {
            name: _CSV_HEADERS.get(name, name)
            for name in self.columns
            if name != "load_ts"
        }


EQUIPMENT = TableSpec(
    name="dim_equipment",
    export_name="equipment_metadata",
    csv_name="equipment_metadata.csv",
    columns={
        "equipment_id": TEXT,
        "area": TEXT,
        "commissioned_date": DATE,
        "nameplate_tph": LongType(),
    },
)

TELEMETRY = TableSpec(
    name="fact_telemetry",
    export_name="telemetry",
    csv_name="telemetry.csv",
    day_from="reading_ts",
    columns={
        "reading_ts": TIME,
        "equipment_id": TEXT,
        "area": TEXT,
        "throughput_tph": NUMBER,
        "power_kw": NUMBER,
        "temperature_c": NUMBER,
        "pressure_kpa": NUMBER,
        "status": IntegerType(),
        "load_ts": TIME,
    },
)

RESENDS = TableSpec(
    name="telemetry_resends",
    export_name="telemetry_resends",
    day_from="reading_ts",
    columns=TELEMETRY.columns,
)

DOWNTIME = TableSpec(
    name="fact_downtime",
    export_name="downtime_events",
    csv_name="downtime_events.csv",
    day_from="start_ts",
    columns={
        "equipment_id": TEXT,
        "start_ts": TIME,
        "end_ts": TIME,
        "duration_min": NUMBER,
        "reason": TEXT,
        "load_ts": TIME,
    },
)

ASSAYS = TableSpec(
    name="fact_lab_assays",
    export_name="lab_assays",
    csv_name="lab_assays.csv",
    columns={
        "assay_date": DATE,
        "ore_grade_pct": NUMBER,
        "moisture_pct": NUMBER,
        "bond_work_index_kwhpt": NUMBER,
    },
)

PRICES = TableSpec(
    name="fact_power_price",
    export_name="power_prices",
    csv_name="power_prices.csv",
    columns={"price_date": DATE, "usd_per_mwh": NUMBER},
)

BENCHMARKS = TableSpec(
    name="benchmarks",
    export_name="equipment_benchmarks",
    csv_name="benchmarks.csv",
    columns={
        "equipment_id": TEXT,
        "target_utilization_pct": NUMBER,
        "max_specific_energy_kwhpt": NUMBER,
        "min_throughput_tph": NUMBER,
    },
)

AUDIT_LOG = TableSpec(
    name="data_quality",
    export_name="data_quality",
    columns={
        "dq_id": LongType(),
        "table_name": TEXT,
        "record_key": TEXT,
        "check_name": TEXT,
        "check_result": TEXT,
        "severity": TEXT,
        "created_ts": TIME,
    },
)

INPUT_TABLES = (EQUIPMENT, TELEMETRY, DOWNTIME, ASSAYS, PRICES, BENCHMARKS)
PLANT_TABLES = (*INPUT_TABLES, AUDIT_LOG)
