"""Meter reading operators: PV channel detection, cleaning, deduplication, resampling and time range queries."""

import operator
from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from heliomark.functions.numeric import (
    nan_to_null_columns,
    is_present,
    measured,
    quoted,
)
from heliomark.functions.solar import daylight_flag
from heliomark.functions.times import bucket_start, timestamp_literal, utc_now
from heliomark.operators.sites import with_site_attributes
from heliomark.operators.skew import (
    RANGE_COLUMN,
    group_by_keys,
    lookup,
    aggregate_range_partitioned,
)
from heliomark.schemas import SchemaError
from heliomark.session import checkpoint_table

# A channel counts as PV generation if its name contains the first marker but not the second ("not counted").
PV_CHANNEL_MARKER = "pv"
EXCLUDED_CHANNEL_MARKER = "_nc"

# Default start time and resampling interval for fetching readings.
HISTORY_START = datetime(2022, 2, 12)
INTERVAL_MINUTES = 5

READING_KEY = ["site_id", "utc_time"]


def pv_channels(columns: Iterable[str]) -> list[str]:
    """Return the PV channel names, matched case-sensitively. Raises `SchemaError` if there are none."""
    channels = [
        name
        for name in columns
        if PV_CHANNEL_MARKER in name and EXCLUDED_CHANNEL_MARKER not in name
    ]
    if not channels:
        raise SchemaError(
            f"telemetry has no PV channel: no name has '{PV_CHANNEL_MARKER}' without '{EXCLUDED_CHANNEL_MARKER}'"
        )
    return channels


def is_pv_channel(name: Column) -> Column:
    """Apply the `pv_channels` rule to a column of channel names, such as the headers of CSV exports."""
    return name.contains(PV_CHANNEL_MARKER) & ~name.contains(EXCLUDED_CHANNEL_MARKER)


def all_channels(telemetry: DataFrame) -> list[str]:
    """Return all channel names, PV or not: every numeric column except `site_id`."""
    return [
        f.name
        for f in telemetry.schema
        if isinstance(f.dataType, NumericType) and f.name != "site_id"
    ]


def is_complete(telemetry: DataFrame) -> Column:
    """Return whether a reading has a value in every PV channel."""
    return reduce(operator.and_, map(is_present, pv_channels(telemetry.columns)))


def pv_total(telemetry: DataFrame) -> Column:
    """Return the sum of the PV channels, or null for an incomplete reading."""
    return reduce(operator.add, map(measured, pv_channels(telemetry.columns)))


def filter_complete_readings(telemetry: DataFrame) -> DataFrame:
    """Keep complete readings and add their total as `pv_all`. A partial total would look like low generation."""
    return telemetry.filter(is_complete(telemetry)).withColumn(
        "pv_all", pv_total(telemetry)
    )


def fill_null_channels(readings: DataFrame) -> DataFrame:
    """Replace missing values in every channel with 0."""
    return readings.withColumns(
        {
            name: F.coalesce(measured(name), F.lit(0.0))
            for name in all_channels(readings)
        }
    )


def with_daylight_flag(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Add `day_flag`: 1 if the sun was up at the site, 0 if not, and null if the site's location is unknown."""
    flag = daylight_flag(F.col("utc_time"), F.col("latitude"), F.col("longitude"))
    enriched_df = with_site_attributes(readings, sites, "latitude", "longitude")
    return enriched_df.withColumn("day_flag", flag).drop("latitude", "longitude")


def clean(telemetry: DataFrame, sites: DataFrame) -> DataFrame:
    """Return total generation for each complete reading, with the UTC weekday (Monday is 0) and a daylight flag."""
    return with_daylight_flag(filter_complete_readings(telemetry), sites).select(
        *READING_KEY,
        "dates",
        "pv_all",
        F.weekday("utc_time").alias("week_day"),
        "day_flag",
    )


def latest_versions(deliveries: DataFrame, **other_aggregates: Column) -> DataFrame:
    """Deduplicate by site and `utc_time`, keeping the entire row that was received last.

    Corrections replace earlier versions. Using an aggregation removes duplicates before the
    shuffle. It can also run incrementally: applying it to a previous result plus new deliveries
    is equivalent to applying it to all deliveries. `other_aggregates` are computed over all
    versions instead of being taken from the latest.
    """
    value_cols = [
        name for name in deliveries.columns if name not in (*READING_KEY, RANGE_COLUMN)
    ]
    latest_values = {name: F.max_by(quoted(name), "received_at") for name in value_cols}
    # Use `max` for `received_at`, since `max_by` would buffer the timestamp twice per reading.
    aggregates = (
        latest_values | {"received_at": F.max("received_at")} | other_aggregates
    )
    return group_by_keys(deliveries, READING_KEY).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )


def filter_time_range(
    telemetry: DataFrame, start: datetime = HISTORY_START, end: datetime | None = None
) -> DataFrame:
    """Keep readings from `start` (inclusive) to `end` (exclusive), which defaults to now."""
    reading_time = F.col("utc_time")
    return telemetry.filter(
        (reading_time >= timestamp_literal(start))
        & (reading_time < timestamp_literal(end or utc_now()))
    )


def resample(
    telemetry: DataFrame,
    interval_minutes: int = INTERVAL_MINUTES,
    *,
    in_ranges: bool = False,
) -> DataFrame:
    """Average each channel per site and interval, with the interval start as `utc_time`.

    With `in_ranges`, partitions are bounded in size and split few sites, so writing them needs no further shuffle.
    """
    channels = all_channels(telemetry)

    def average_channels(readings: DataFrame) -> DataFrame:
        return group_by_keys(readings, READING_KEY).agg(
            *(F.avg(quoted(name)).alias(name) for name in channels)
        )

    start = bucket_start("utc_time", interval_minutes).alias("utc_time")
    bucketed_df = telemetry.select("site_id", start, *nan_to_null_columns(channels))
    return (
        aggregate_range_partitioned(
            bucketed_df, READING_KEY, average_channels, F.xxhash64("site_id")
        )
        if in_ranges
        else average_channels(bucketed_df)
    )


def fetch_ranges(
    requests: DataFrame, telemetry: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Return each request's site readings from `start_time` (inclusive) to `end_time` (exclusive).

    A null start defaults to `HISTORY_START` and a null end to now. Each request is clipped to the
    dates for which its site has data, which bounds open-ended ranges. It is then exploded into
    days, so the range join compares a reading only with the requests that overlap its day.
    """
    ranges = requests.select(
        "request_id",
        "site_id",
        F.coalesce("start_time", timestamp_literal(HISTORY_START)).alias("start_time"),
        F.coalesce("end_time", timestamp_literal(now or utc_now())).alias("end_time"),
    ).distinct()
    readings = telemetry.withColumn("day", F.to_date("utc_time"))
    site_date_bounds = readings.groupBy("site_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    first_day = F.greatest(F.to_date("start_time"), "first_day")
    last_day = F.least(F.to_date("end_time"), "last_day")
    range_days = (
        ranges.join(site_date_bounds, "site_id")
        .filter((F.col("start_time") < F.col("end_time")) & (first_day <= last_day))
        .select(
            *ranges.columns, F.explode(F.sequence(first_day, last_day)).alias("day")
        )
    )
    return (
        lookup(readings, checkpoint_table(range_days), ["site_id", "day"], "inner")
        .filter(
            (F.col("utc_time") >= F.col("start_time"))
            & (F.col("utc_time") < F.col("end_time"))
        )
        .select(
            "request_id",
            *READING_KEY,
            "dates",
            *nan_to_null_columns(all_channels(telemetry)),
        )
    )
