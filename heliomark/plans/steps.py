"""Individual steps of the main jobs, each run standalone over a full table.

Use these to inspect intermediate results when debugging a label or feature. They call the
same operators as the main jobs.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomark.functions import calendar, times
from heliomark.functions.numeric import nan_to_null_columns
from heliomark.operators import (
    exports,
    forecasts,
    labels,
    sites,
    telemetry,
    temperatures,
    training,
    weather,
)
from heliomark.operators.forecasts import LEAD_COLUMN
from heliomark.operators.telemetry import READING_KEY
from heliomark.operators.training import TARGET
from heliomark.plans import datasets
from heliomark.schemas import MEASURES, SITE_DAY_KEY, SUN_ANGLES
from heliomark.session import checkpoint_table
from heliomark.sources.csv_files import read_site_csv, write_site_csv
from heliomark.sources.outputs import OutputFolder
from heliomark.sources.tables import FleetTables

FORECAST_KEY = ["site_id", "issue_time", LEAD_COLUMN]


def _select_key_and_channels(readings: DataFrame) -> DataFrame:
    return readings.select(
        *READING_KEY, "dates", *nan_to_null_columns(telemetry.all_channels(readings))
    )


def _select_key_and_measures(df: DataFrame, *others: str) -> DataFrame:
    return df.select(*FORECAST_KEY, *others, *nan_to_null_columns(MEASURES))


def _load_forecasts_with_valid_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.with_valid_time(FleetTables(spark, data_dir).forecasts)


# Readings


def telemetry_range_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    site_ids: Sequence[int] | None = None,
    start: datetime = telemetry.HISTORY_START,
    end: datetime | None = None,
) -> DataFrame:
    """Return readings from `start` until `end` (default: now), optionally filtered to `site_ids`."""
    readings = sites.filter_sites(FleetTables(spark, data_dir).telemetry, site_ids)
    return _select_key_and_channels(telemetry.filter_time_range(readings, start, end))


def resample_telemetry(
    spark: SparkSession,
    data_dir: str,
    *,
    interval_minutes: int = telemetry.INTERVAL_MINUTES,
) -> DataFrame:
    """Return the mean of each channel per site and interval."""
    return telemetry.resample(FleetTables(spark, data_dir).telemetry, interval_minutes)


def site_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time zone, region, location and capacity used for each reporting site, including unlisted ones."""
    tables = FleetTables(spark, data_dir)
    reading_counts = tables.telemetry.groupBy("site_id").agg(
        F.count("*").alias("n_readings")
    )
    attributes = (
        "listed",
        "time_zone",
        "region_code",
        "postcode",
        "latitude",
        "longitude",
        "capacity_w",
    )
    return sites.with_site_attributes(reading_counts, tables.sites, *attributes)


def select_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the reading key and the PV channels included in total generation."""
    readings = FleetTables(spark, data_dir).telemetry
    return readings.select(
        *READING_KEY, *nan_to_null_columns(telemetry.pv_channels(readings.columns))
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings with a missing value in any PV channel included in total generation."""
    readings = FleetTables(spark, data_dir).telemetry
    return _select_key_and_channels(readings.filter(telemetry.is_complete(readings)))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete readings with missing values in the remaining channels filled with 0."""
    return telemetry.fill_null_channels(drop_incomplete(spark, data_dir))


def sum_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total generation of each complete reading."""
    return telemetry.filter_complete_readings(
        FleetTables(spark, data_dir).telemetry
    ).select(*READING_KEY, "dates", "pv_all")


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union total generation from the telemetry table and the CSV exports, tagging each row with its `source`."""
    lines = exports.parse_exports(
        FleetTables(spark, data_dir).telemetry_files, exports.GENERATION_LAYOUT
    )
    export_readings = exports.generation_readings(lines).withColumn(
        "source", F.lit("export")
    )
    return (
        sum_channels(spark, data_dir)
        .withColumn("source", F.lit("table"))
        .unionByName(export_readings)
    )


def date_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete readings whose local date is within the labeling date range."""
    return labels.filter_to_date_range(sum_channels(spark, data_dir))


def hour_window_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `date_range_filter` readings used for the midday mean: 11:00 to 16:59 local time."""
    return date_range_filter(spark, data_dir).filter(
        labels.DEFAULT_RULE.midday.contains("dates")
    )


# Timestamps


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the UTC and local timestamps from each line of the valid telemetry exports; null if unparseable."""
    lines = exports.parse_exports(
        FleetTables(spark, data_dir).telemetry_files, exports.TELEMETRY_LAYOUT
    )
    is_usable = F.col("file_problem").isNull() & F.col("line_no").isNotNull()
    return lines.filter(is_usable).select("file_id", "line_no", "utc_time", "dates")


def to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading's local time to UTC using its site's time zone, alongside the recorded UTC time."""
    tables = FleetTables(spark, data_dir)
    readings = sites.with_site_attributes(
        tables.telemetry.filter(F.col("dates").isNotNull()), tables.sites, "time_zone"
    )
    return readings.select(
        *READING_KEY,
        "dates",
        times.to_utc("dates", "time_zone").alias("implied_utc_time"),
    )


def format_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each reading's local date as a short key, and its UTC time as ISO and microsecond-precision strings."""
    return FleetTables(spark, data_dir).telemetry.select(
        *READING_KEY,
        times.format_short_day("dates").alias("day_key"),
        times.format_iso(F.col("utc_time")).alias("iso_time"),
        times.format_microseconds(F.col("utc_time")).alias("exact_time"),
    )


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's UTC and local weekday (Monday = 0). The two differ on Australian mornings."""
    return FleetTables(spark, data_dir).telemetry.select(
        *READING_KEY,
        F.weekday("utc_time").alias("week_day"),
        F.weekday("dates").alias("local_week_day"),
    )


def daylight_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each reading was taken in daylight, including incomplete readings."""
    tables = FleetTables(spark, data_dir)
    return telemetry.with_daylight_flag(
        tables.telemetry.select(*READING_KEY), tables.sites
    )


def valid_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast's valid time in UTC and in the site's local time."""
    localized_df = sites.with_local_time(
        _load_forecasts_with_valid_time(spark, data_dir),
        FleetTables(spark, data_dir).sites,
        "valid_time",
    )
    return localized_df.select(*FORECAST_KEY, "valid_time", "local_time")


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the UTC hour, month and day of year from each forecast's valid time."""
    date_parts = {
        "hour": F.hour("valid_time"),
        "month": F.month("valid_time"),
        "doy": F.dayofyear("valid_time"),
    }
    return (
        _load_forecasts_with_valid_time(spark, data_dir)
        .select("site_id", "valid_time")
        .withColumns(date_parts)
    )


def cyclic_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the day of year of each forecast's valid time as sine and cosine features."""
    valid_times = _load_forecasts_with_valid_time(spark, data_dir).select(
        "site_id", "valid_time"
    )
    return valid_times.withColumns(calendar.season_features("valid_time"))


def cyclic_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the UTC time of day of each forecast's valid time as sine and cosine features."""
    valid_times = _load_forecasts_with_valid_time(spark, data_dir).select(
        "site_id", "valid_time"
    )
    return valid_times.withColumns(calendar.time_of_day_features("valid_time"))


# Forecasts


def forecast_issue_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    anchor_hour: int = forecasts.DAILY_ANCHOR_HOUR,
) -> DataFrame:
    """Return forecasts issued 10 to 15 minutes before `anchor_hour` UTC on any day, regardless of lead time."""
    return _select_key_and_measures(
        forecasts.daily_issues(FleetTables(spark, data_dir).forecasts, anchor_hour),
        "anchor_date",
    )


def horizon_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon_hours: int = forecasts.DEFAULT_HORIZON_HOURS,
) -> DataFrame:
    """Return forecasts whose lead time is within the horizon, regardless of issue time."""
    return _select_key_and_measures(
        FleetTables(spark, data_dir).forecasts.filter(
            forecasts.within_horizon(horizon_hours)
        )
    )


def wrapped_hour_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily forecasts used for the same-day `_mid` features: those valid from 11:00 to 01:59 UTC."""
    daily_forecasts = forecasts.daily_forecasts(FleetTables(spark, data_dir).forecasts)
    return _select_key_and_measures(
        daily_forecasts.filter(weather.UTC_MID_HOURS.contains("valid_time")),
        "valid_time",
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast archive without the sun angles and provider tags, which no feature uses."""
    return _select_key_and_measures(FleetTables(spark, data_dir).forecasts)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast's valid time and weather columns, renamed to the CSV export headers."""
    df = _load_forecasts_with_valid_time(spark, data_dir).select(
        "site_id", "valid_time", *nan_to_null_columns([*MEASURES, *SUN_ANGLES])
    )
    return df.withColumnsRenamed(exports.FORECAST_HEADERS)


# Daily weather. Column pruning means Spark computes only the selected statistic.


def _select_daily_statistic(
    spark: SparkSession, data_dir: str, statistic: str, *others: str
) -> DataFrame:
    columns = [f"{measure}_{statistic}" for measure in MEASURES]
    return datasets.build_same_day_weather(FleetTables(spark, data_dir)).select(
        *SITE_DAY_KEY, *columns, *others
    )


def daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's mean over the daily 16-hour forecast, plus the calendar features."""
    return _select_daily_statistic(
        spark, data_dir, "mean", "month", "hour", "doy", *weather.SEASON_FEATURES
    )


def daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's maximum over the daily 16-hour forecast."""
    return _select_daily_statistic(spark, data_dir, "max")


def daily_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's minimum over the daily 16-hour forecast."""
    return _select_daily_statistic(spark, data_dir, "min")


def window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's mean over the `_mid` window of the daily 16-hour forecast; null if it is empty."""
    return _select_daily_statistic(spark, data_dir, "mean_mid")


def window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's maximum over the `_mid` window of the daily 16-hour forecast; null if it is empty."""
    return _select_daily_statistic(spark, data_dir, "max_mid")


def window_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's minimum over the `_mid` window of the daily 16-hour forecast; null if it is empty."""
    return _select_daily_statistic(spark, data_dir, "min_mid")


def outer_join_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the daily tables on site and date, to diagnose why a day is excluded from training."""
    tables = FleetTables(spark, data_dir)
    daily_tables = [
        labels.by_peak_fraction(tables.telemetry),
        datasets.build_same_day_weather(tables).select(
            *SITE_DAY_KEY, "ghi_mean", "ghi_mean_mid"
        ),
        datasets.build_day_ahead_weather(tables).select(
            *SITE_DAY_KEY, F.col("ghi_mean_mid").alias("day_ahead_ghi_mean_mid")
        ),
        temperatures.daily_max_temperatures(tables.observations).drop("source"),
    ]
    return reduce(
        lambda left, right: left.join(right, SITE_DAY_KEY, "full"), daily_tables
    )


# Labels


def _load_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.daily_totals_from_telemetry(FleetTables(spark, data_dir).telemetry)


def midday_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labeled day's mean midday generation and midday reading count."""
    days = _load_daily_totals(spark, data_dir).filter(F.col("n_mid") > 0)
    return days.select(
        *SITE_DAY_KEY, "n_mid", labels.mean_mid_day().alias("mean_mid_day")
    )


def daily_peak_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site-day's peak generation across all hours."""
    return _load_daily_totals(spark, data_dir).select(
        *SITE_DAY_KEY, "n_readings", "peak_w"
    )


def site_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's peak in the labeling date range and the resulting midday-mean threshold for a high day."""
    peaks = (
        date_range_filter(spark, data_dir)
        .groupBy("site_id")
        .agg(F.max("pv_all").alias("site_peak"))
    )
    return peaks.withColumn(
        "threshold", labels.DEFAULT_RULE.peak_fraction * F.col("site_peak")
    )


def distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct labeled site-days, which are the ones the backfill covers."""
    return labels.get_labeled_site_days(FleetTables(spark, data_dir).telemetry)


def day_anchor(
    spark: SparkSession,
    data_dir: str,
    *,
    anchor_hour: int = forecasts.DAILY_ANCHOR_HOUR,
) -> DataFrame:
    """Return the UTC anchor time for which the backfill fetches each labeled day's forecast."""
    return distinct_days(spark, data_dir).withColumn(
        "anchor_time", times.timestamp_at_hour(F.col("date"), anchor_hour)
    )


def holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each labeled day is a holiday in its site's region."""
    tables = FleetTables(spark, data_dir)
    days = sites.with_site_attributes(
        labels.get_labeled_site_days(tables.telemetry), tables.sites, "holiday_region"
    )
    return sites.with_holiday_flag(days, tables.holidays, F.col("date"))


def slice_days(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = 0,
    stop: int = labels.WINTER_DAYS,
) -> DataFrame:
    """Return the `start:stop` slice of each site's days in date order; by default, the temperature-labeled days."""
    return labels.slice_days(_load_daily_totals(spark, data_dir), start, stop).select(
        *SITE_DAY_KEY, "day_no", "peak_w"
    )


def unpivot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the manually entered monthly temperature lists to one row per entry."""
    return temperatures.unpivot_month_lists(
        FleetTables(spark, data_dir).temperature_lists
    )


def positional_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join each site's first 92 days to its concatenated winter temperatures by position."""
    winter_temperatures = temperatures.concat_month_lists(
        FleetTables(spark, data_dir).temperature_lists
    )
    return (
        slice_days(spark, data_dir)
        .drop("peak_w")
        .join(winter_temperatures, ["site_id", "day_no"], "full")
    )


def site_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean observed temperature of each site's first 92 days, the inclusive threshold for a high label."""
    observed = temperatures.daily_max_temperatures(
        FleetTables(spark, data_dir).observations
    )
    return (
        labels.label_by_mean_temperature(_load_daily_totals(spark, data_dir), observed)
        .groupBy("site_id")
        .agg(
            F.count("winter_weather").alias("n_observed"),
            F.avg("winter_weather").alias("mean_temperature"),
        )
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day labels with the string label encoded as the numeric training target."""
    return training.with_target(
        labels.by_peak_fraction(FleetTables(spark, data_dir).telemetry)
    )


def csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the day labels to `labels/site_id=<site>/*.csv`, then read them back and return them."""
    labels_dir = OutputFolder(spark, output_dir, "label-export").path("labels")
    day_labels = labels.by_peak_fraction(FleetTables(spark, data_dir).telemetry)
    write_site_csv(day_labels, labels_dir, order="date")
    return read_site_csv(spark, labels_dir, day_labels.schema)


# Weather-only model input


def _load_day_ahead_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.filter_complete_days(
        datasets.build_day_ahead_training(FleetTables(spark, data_dir))
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather-only model's features in long format: one row per complete day and feature."""
    days = _load_day_ahead_days(spark, data_dir)
    return training.unpivot_features(
        days, training.feature_names(days), *SITE_DAY_KEY, TARGET
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, *, n_folds: int = training.N_FOLDS
) -> DataFrame:
    """Assign each complete day-ahead training day to a cross-validation fold, stratified by site and class."""
    return _load_day_ahead_days(spark, data_dir).select(
        *SITE_DAY_KEY, TARGET, training.stratified_fold(n_folds).alias("fold")
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each complete day-ahead training day so that both classes have the same total weight."""
    return training.with_balanced_weight(
        checkpoint_table(
            _load_day_ahead_days(spark, data_dir).select(*SITE_DAY_KEY, TARGET)
        )
    )
