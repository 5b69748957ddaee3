"""Jobs that analyze fleet generation and its relationship to the weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomark.operators import (
    capacity,
    correlation,
    generation,
    labels,
    telemetry,
    training,
)
from heliomark.operators.training import TARGET
from heliomark.operators.weather import LOCAL_MID_HOURS, WEATHER_FEATURES
from heliomark.plans import datasets
from heliomark.sources.tables import FleetTables


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide pairwise correlations of the same-day training columns to find redundant features."""
    training_df = datasets.build_same_day_training(FleetTables(spark, data_dir))
    return correlation.matrix(
        training_df, [*training.feature_names(training_df), TARGET]
    )


def top_correlations(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """List the same-day training columns with the highest signed correlation to the label, including the label."""
    training_df = datasets.build_same_day_training(FleetTables(spark, data_dir))
    return correlation.top_positive_correlations(
        training_df, [*training.feature_names(training_df), TARGET], top
    )


def site_top_correlations(
    spark: SparkSession, data_dir: str, *, top: int = 3
) -> DataFrame:
    """For each site, find the day-ahead weather features most strongly correlated with its labels."""
    training_df = datasets.build_day_ahead_training(FleetTables(spark, data_dir))
    return correlation.top_correlations_per_site(training_df, WEATHER_FEATURES, top)


def site_irradiance_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of midday generation on forecast irradiance per site, to find sites with a poor fit."""
    tables = FleetTables(spark, data_dir)
    return generation.fit_irradiance_response(
        labels.by_peak_fraction(tables.telemetry),
        datasets.build_day_ahead_weather(tables),
    )


def daily_energy_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily energy, peak power and yield per rated watt from irregularly spaced readings."""
    tables = FleetTables(spark, data_dir)
    return generation.daily_energy(tables.telemetry, tables.sites)


def hourly_profile_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's typical generation and load by local hour on weekdays, weekends and holidays."""
    tables = FleetTables(spark, data_dir)
    return generation.hourly_profile(tables.telemetry, tables.sites, tables.holidays)


def capacity_change_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    hold_days: int = capacity.MIN_SEGMENT_DAYS,
    min_shift: float = capacity.MIN_SHIFT
) -> DataFrame:
    """Detect the dates of sustained level shifts in a site's output for a given forecast, such as a PV string failure.

    Each change point includes the peak that the site's label threshold should use from that date on.
    """
    tables = FleetTables(spark, data_dir)
    readings = telemetry.filter_complete_readings(tables.telemetry).filter(
        F.col("dates").isNotNull()
    )
    daily_totals = labels.aggregate_daily_totals(readings, LOCAL_MID_HOURS)
    return capacity.detect_level_shifts(
        daily_totals, datasets.build_day_ahead_weather(tables), hold_days, min_shift
    )
