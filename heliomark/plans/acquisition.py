"""Jobs that fetch readings and forecasts from the stored tables and export them as CSV.

Both exports use the layout and headers that `classify.classify_csv_folders` expects.
"""

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliomark.functions.numeric import quoted
from heliomark.functions.times import (
    format_utc,
    format_zoned,
    parse_trusted_utc,
    timestamp_literal,
)
from heliomark.operators import forecast_history, forecasts, labels, telemetry
from heliomark.operators.exports import FORECAST_HEADERS
from heliomark.operators.sites import filter_sites, with_local_time
from heliomark.operators.skew import lookup
from heliomark.schemas import MEASURES, SITE_DAY_KEY, SUN_ANGLES, SiteId
from heliomark.session import checkpoint_table
from heliomark.sources.csv_files import read_site_csv, write_site_csv
from heliomark.sources.outputs import LoadLog, OutputFolder
from heliomark.sources.tables import FleetTables

log = logging.getLogger(__name__)


def export_site_telemetry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site_ids: Sequence[SiteId] | None = None,
    start: datetime = telemetry.HISTORY_START,
    end: datetime | None = None,
    interval_minutes: int = telemetry.INTERVAL_MINUTES,
) -> DataFrame:
    """Export the given sites' readings from `start` to `end` (or now), as five-minute means by default.

    Writes `readings/site_id=<site>/*.csv`, with the local time as `dates` and the UTC time as
    `time`, and each site's configuration to `sites`. A rerun overwrites both. Returns the rows
    read back from the files.
    """
    tables = FleetTables(spark, data_dir)
    output = OutputFolder(spark, output_dir, "telemetry-export")
    sites = filter_sites(tables.sites, site_ids)
    filtered_df = telemetry.filter_time_range(
        filter_sites(tables.telemetry, site_ids), start, end
    )
    readings = lookup(filtered_df, sites.select("site_id"), ["site_id"], "left_semi")
    channels = [quoted(name) for name in telemetry.all_channels(readings)]
    resampled_df = telemetry.resample(readings, interval_minutes, in_ranges=True)
    # Sorting before the timestamps are formatted as strings nearly halves memory use.
    sorted_df = with_local_time(resampled_df, sites, "utc_time").sortWithinPartitions(
        "site_id", "utc_time"
    )
    csv_df = sorted_df.select(
        "site_id",
        format_zoned(F.col("local_time"), F.col("utc_time")).alias("dates"),
        *channels,
        format_utc(F.col("utc_time")).alias("time"),
    )
    write_site_csv(csv_df, output.path("readings"), order="time", in_ranges=True)
    output.write("sites", sites)
    exported_df = read_site_csv(spark, output.path("readings"), csv_df.schema)
    return exported_df.select(
        "site_id",
        parse_trusted_utc(F.col("time")).alias("utc_time"),
        "dates",
        *channels,
    )


def forecast_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    anchor_hour: int = forecasts.DAILY_ANCHOR_HOUR,
    horizon_hours: int = forecasts.DAILY_HORIZON_HOURS,
    days_per_load: int = 366,
) -> DataFrame:
    """Export the formatted forecast that was available at `anchor_hour` UTC for every labeled day.

    Dates are processed in loads of `days_per_load` days and written to
    `forecasts/load=<n>/site_id=<site>/*.csv`. A rerun fetches only the days not covered by a
    completed load, so it resumes an interrupted run and also picks up newly labeled days. Returns
    the rows read back from the files.
    """
    if days_per_load < 1:
        raise ValueError(f"a load must cover at least one day, not {days_per_load}")
    tables = FleetTables(spark, data_dir)
    output = OutputFolder(spark, output_dir, "forecast-backfill")
    output.pin_settings(
        "backfill", anchor_hour=anchor_hour, horizon_hours=horizon_hours
    )
    loads = LoadLog(output)
    labeled_days = labels.get_labeled_site_days(tables.telemetry)
    pending_days = checkpoint_table(
        labeled_days.join(
            loads.read("days", like=labeled_days), SITE_DAY_KEY, "left_anti"
        )
    )
    # Build the lazy plan up front: sites and holidays are sized once, and each load's filters are still pushed down.
    forecast_df = forecasts.daily_forecasts(
        tables.forecasts, anchor_hour, horizon_hours
    )
    forecast_df = forecast_df.withColumnRenamed("anchor_date", "date")
    forecast_df = forecasts.format_for_model(
        forecast_df, tables.sites, tables.holidays, keys=[*SITE_DAY_KEY, "issue_time"]
    )

    for first_day, last_day in _chunk_date_ranges(pending_days, days_per_load):
        log.info("backfilling forecasts from %s to %s", first_day, last_day)
        days = pending_days.filter(F.col("date").between(first_day, last_day))
        # The join implies this range, but only an explicit filter is pushed down to the scan.
        issue_time_filter = F.col("issue_time").between(
            timestamp_literal(first_day - timedelta(days=1)),
            timestamp_literal(last_day + timedelta(days=1)),
        )
        load_df = lookup(
            forecast_df.filter(issue_time_filter), days, SITE_DAY_KEY, "left_semi"
        ).drop("issue_time")
        csv_df = load_df.withColumn(
            "valid_time", format_utc(F.col("valid_time"))
        ).withColumnsRenamed(FORECAST_HEADERS)
        write_site_csv(
            checkpoint_table(csv_df),
            loads.open_path("forecasts"),
            order="time",
            split_sites=True,
        )
        loads.write("days", days)
        loads.finish()
    return _read_backfill(loads, dict(labeled_days.dtypes)["site_id"])


def _chunk_date_ranges(days: DataFrame, length: int) -> list[tuple[date, date]]:
    """Group the dates in `days` into inclusive (first, last) ranges that span at most `length` days."""
    date_ranges: list[tuple[date, date]] = []
    for (day,) in sorted(days.select("date").distinct().collect()):
        if date_ranges and (day - date_ranges[-1][0]).days < length:
            date_ranges[-1] = date_ranges[-1][0], day
        else:
            date_ranges.append((day, day))
    return date_ranges


def _read_backfill(loads: LoadLog, site_id_type: str) -> DataFrame:
    numeric_fields_ddl = ", ".join(
        f"{FORECAST_HEADERS.get(name, name)} double"
        for name in (*MEASURES, *SUN_ANGLES, "day_sin", "day_cos", "is_holiday")
    )
    schema = StructType.fromDDL(
        f"site_id {site_id_type}, date date, time string, {numeric_fields_ddl}"
    )
    csv_df = read_site_csv(
        loads.folder.spark,
        loads.folder.path("forecasts"),
        schema,
        loads.finished_paths("forecasts"),
    )
    header_to_column = {header: name for name, header in FORECAST_HEADERS.items()}
    return csv_df.withColumn(
        "time", parse_trusted_utc(F.col("time"))
    ).withColumnsRenamed(header_to_column)


def telemetry_range_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the readings for all stored site and time range requests in one run."""
    tables = FleetTables(spark, data_dir)
    return telemetry.fetch_ranges(tables.telemetry_requests, tables.telemetry)


def forecast_for_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored request, return the formatted forecast issued 10 to 15 minutes before its anchor time."""
    tables = FleetTables(spark, data_dir)
    forecast_df = forecasts.get_forecasts_for_anchors(
        tables.forecast_requests, tables.forecasts
    )
    return forecasts.format_for_model(
        forecast_df, tables.sites, tables.holidays, keys=["request_id", "site_id"]
    )


def backfill_gap_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labeled days for which the backfill finds no forecast, with an earlier forecast issue as a fallback."""
    tables = FleetTables(spark, data_dir)
    return forecast_history.gaps_with_fallback(
        labels.by_peak_fraction(tables.telemetry), tables.forecasts
    )


def readings_with_known_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each complete reading to the latest forecast for its timestamp that had been received by then."""
    tables = FleetTables(spark, data_dir)
    readings = telemetry.filter_complete_readings(tables.telemetry).select(
        "site_id", "utc_time", "pv_all"
    )
    return forecast_history.join_forecasts_as_of(readings, tables.forecasts)
