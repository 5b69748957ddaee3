"""Input monitoring jobs: meter faults, coverage, forecast quality and feature drift."""

from pyspark.sql import DataFrame, SparkSession

from heliomark.operators import (
    forecast_history,
    quality,
    quantiles,
    scaling,
    telemetry,
    temperatures,
)
from heliomark.operators.weather import AGGREGATES
from heliomark.plans import datasets
from heliomark.sources.outputs import OutputFolder
from heliomark.sources.tables import FleetTables


def telemetry_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, corrected, incomplete, implausible and late-arriving readings per site and month."""
    tables = FleetTables(spark, data_dir)
    return quality.build_telemetry_report(tables.telemetry, tables.sites)


def local_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loggers whose local time does not match the site's time zone, which shifts the midday labeling window."""
    tables = FleetTables(spark, data_dir)
    return quality.find_clock_errors(tables.telemetry, tables.sites)


def night_generation_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance_w: float = quality.NIGHT_TOLERANCE_W
) -> DataFrame:
    """Find site-days with nighttime generation, a sign of faulty wiring or an incorrect clock."""
    tables = FleetTables(spark, data_dir)
    return quality.find_night_generation(
        telemetry.clean(tables.telemetry, tables.sites), tolerance_w
    )


def approx_generation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's approximate generation quantiles and exact peak, to help detect outlier peaks."""
    return quantiles.estimate_generation_quantiles(
        telemetry.filter_complete_readings(FleetTables(spark, data_dir).telemetry)
    )


def approx_fleet_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of sites and five-minute slots with usable readings, by region and month and overall.

    Writes one sketch per region and month to `coverage_sketches` and rolls them up to compute all totals.
    """
    tables = FleetTables(spark, data_dir)
    sketches = quantiles.build_coverage_sketches(
        telemetry.filter_complete_readings(tables.telemetry), tables.sites
    )
    return quantiles.rollup_coverage_sketches(
        OutputFolder(spark, output_dir, "coverage").write("coverage_sketches", sketches)
    )


def approx_forecast_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the monthly distribution of each forecast measure to detect changes in the provider's data."""
    return quantiles.estimate_forecast_distribution(
        FleetTables(spark, data_dir).forecasts
    )


def temperature_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare day-ahead and observed maximum temperatures per site and month."""
    tables = FleetTables(spark, data_dir)
    observed = temperatures.daily_max_temperatures(tables.observations)
    return forecast_history.temperature_errors(
        datasets.build_day_ahead_weather(tables), observed
    )


def forecast_revision_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report irradiance revisions by lead time, and how often the prediction interval covered the final forecast."""
    return forecast_history.revisions_by_lead(FleetTables(spark, data_dir).forecasts)


def monthly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each month's weather feature drift against all earlier months, to indicate when to retrain."""
    return scaling.compute_monthly_drift(
        datasets.build_day_ahead_weather(FleetTables(spark, data_dir)), AGGREGATES
    )
