"""Valid ranges for telemetry readings and the core metrics shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orelens.functions.numbers import ColumnOrName, as_column, finite, percent

READING_MINUTES = 5
READING_HOURS = READING_MINUTES / 60
READING_KEY = ("reading_ts", "equipment_id")
MACHINE_KEY = ("equipment_id",)
MACHINE_DAY_KEY = ("day", "equipment_id")

RATE_SENSORS = ("throughput_tph", "power_kw")
CONDITION_SENSORS = ("temperature_c", "pressure_kpa")
SENSORS = (*RATE_SENSORS, *CONDITION_SENSORS)

# Inclusive (min, max) range of plausible values for each telemetry column.
VALID_RANGES = {
    "throughput_tph": (0, 1000),
    "power_kw": (0, 5000),
    "temperature_c": (-10, 120),
    "pressure_kpa": (0, 500),
    "status": (0, 1),
}


def has_key() -> Column:
    """Check that a reading has both a timestamp and an equipment id."""
    return F.expr("reading_ts IS NOT NULL AND equipment_id IS NOT NULL")


def is_running() -> Column:
    return F.expr("status = 1")


def is_valid(*sensors: str) -> Column:
    """Check that every given sensor has a value within its valid range."""
    checks = (
        "{0} >= {1} AND {0} <= {2}".format(name, *VALID_RANGES[name])
        for name in sensors
    )
    return F.expr(" AND ".join(checks))


def valid_or_null(sensor: str) -> Column:
    """Return the sensor value if it is within its valid range, otherwise null."""
    return F.when(is_valid(sensor), F.col(sensor))


def per_reading(hourly_rate: ColumnOrName) -> Column:
    """Convert an hourly rate to an amount per five-minute reading (t/h to tons, kW to kWh)."""
    return as_column(hourly_rate) * READING_HOURS


def total_tons() -> Column:
    return per_reading(F.sum(finite("throughput_tph")))


def total_kwh() -> Column:
    return per_reading(F.sum(finite("power_kw")))


def utilization_pct() -> Column:
    """Aggregate: running readings as a percentage of all readings, regardless of status."""
    return percent(F.count_if(is_running()), F.count("*"))


def specific_energy(kwh: ColumnOrName, tons: ColumnOrName) -> Column:
    """Return energy per ton, or null when ``tons`` is zero."""
    return F.try_divide(kwh, tons)
