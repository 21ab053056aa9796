"""Condition monitoring queries: machine baselines, anomaly detection and forecasting."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from orelens.functions.clock import DateLike, TimestampLike
from orelens.models import baselines, efficiency, forecast, modes, power, stops
from orelens.operators import anomalies, backtest, sketches
from orelens.sources.schemas import ASSAYS, DOWNTIME, TELEMETRY
from orelens.sources.store import Store

# Backtest defaults: forecast this day and evaluate the stop models on the week ending on it.
BACKTEST_DAY = date(2024, 3, 13)
BACKTEST_WEEK_START = BACKTEST_DAY - timedelta(days=6)


def zscore_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Detect sensor values over three standard deviations from the machine's mean while running."""
    return anomalies.detect_zscore_anomalies(Store(spark, location).read(TELEMETRY))


def zscore_backtest(
    spark: SparkSession, location: str, cutoff: TimestampLike = BACKTEST_WEEK_START
) -> DataFrame:
    """Backtest z-score alarms as stop predictors from ``cutoff`` on, per sensor and threshold."""
    store = Store(spark, location)
    return backtest.zscore_backtest(store.read(TELEMETRY), store.read(DOWNTIME), cutoff)


def rolling_zscore_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Detect temperature anomalies against each machine's trailing 24-hour window."""
    return anomalies.detect_rolling_zscore_anomalies(
        Store(spark, location).read(TELEMETRY)
    )


def multivariate_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Detect anomalous combinations of sensor values, such as high power at low throughput."""
    return anomalies.detect_multivariate_anomalies(
        Store(spark, location).read(TELEMETRY)
    )


def temperature_cusum(spark: SparkSession, location: str) -> DataFrame:
    """Return CUSUM alarms for slight but sustained overheating that per-reading scores miss."""
    return anomalies.detect_temperature_cusum_alarms(
        Store(spark, location).read(TELEMETRY)
    )


def sigma_clipped_baseline(spark: SparkSession, location: str) -> DataFrame:
    """Compute each machine's temperature and pressure baseline, sigma-clipped to exclude spikes."""
    return baselines.sigma_clipped_baseline(Store(spark, location).read(TELEMETRY))


def approx_sensor_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Compute approximate sensor quantiles per machine for tuning range rules and targets."""
    return sketches.approx_sensor_quantiles(Store(spark, location).read(TELEMETRY))


def approx_outlier_fences(spark: SparkSession, location: str) -> DataFrame:
    """Suggest temperature and pressure limits per machine and count the values they would flag."""
    return sketches.approx_outlier_fences(Store(spark, location).read(TELEMETRY))


def power_curve(spark: SparkSession, location: str) -> DataFrame:
    """Fit each machine's energy baseline using least squares."""
    return power.power_curve(Store(spark, location).read(TELEMETRY))


def robust_power_curve(spark: SparkSession, location: str) -> DataFrame:
    """Fit each machine's energy baseline using regression that is robust to outliers."""
    return power.robust_power_curve(Store(spark, location).read(TELEMETRY))


def power_imputation(spark: SparkSession, location: str) -> DataFrame:
    """Impute power where the meter failed, so that energy totals are not understated."""
    return power.power_imputation(Store(spark, location).read(TELEMETRY))


def operating_modes(spark: SparkSession, location: str) -> DataFrame:
    """Label each reading taken while running with one of three fleet-wide load modes."""
    return modes.operating_modes(Store(spark, location).read(TELEMETRY))


def efficiency_change_points(spark: SparkSession, location: str) -> DataFrame:
    """Detect persistent shifts in each machine's power draw caused by damage or repair."""
    store = Store(spark, location)
    return efficiency.efficiency_change_points(
        store.read(TELEMETRY), store.read(ASSAYS), store.read(DOWNTIME)
    )


def throughput_forecast(
    spark: SparkSession, location: str, day: DateLike = BACKTEST_DAY
) -> DataFrame:
    """Forecast each machine's hourly throughput on ``day`` from the preceding days."""
    return forecast.throughput_forecast(Store(spark, location).read(TELEMETRY), day)


def stop_risk_model(
    spark: SparkSession, location: str, cutoff: TimestampLike = BACKTEST_WEEK_START
) -> DataFrame:
    """Predict a running machine's next-hour stop probability, trained on data before ``cutoff``."""
    store = Store(spark, location)
    return stops.stop_risk(store.read(TELEMETRY), store.read(DOWNTIME), cutoff)


def downtime_reason_model(
    spark: SparkSession, location: str, cutoff: TimestampLike = BACKTEST_WEEK_START
) -> DataFrame:
    """Predict a reason for each stop from ``cutoff`` on, to fill in missing reasons in the log."""
    store = Store(spark, location)
    return stops.suggest_reasons(store.read(DOWNTIME), store.read(TELEMETRY), cutoff)
