"""Clean site attributes and holidays and join them to any DataFrame that has a `site_id`."""

import zoneinfo
from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomark.functions.numeric import measured
from heliomark.functions.times import to_local
from heliomark.operators.skew import lookup
from heliomark.schemas import SiteId
from heliomark.session import create_local_dataframe

# Fallback for sites that are unlisted or have no valid time zone.
DEFAULT_TIME_ZONE = "Australia/Melbourne"
UNKNOWN_REGION = "UNKNOWN"

# First and last Monday in the UTC offset lookup table. Timestamps outside these weeks are converted row by row.
OFFSET_TABLE_WEEK_RANGE = (date(2020, 1, 6), date(2034, 12, 25))

_ATTRIBUTE_DEFAULTS = {
    "time_zone": DEFAULT_TIME_ZONE,
    "region_code": UNKNOWN_REGION,
    "listed": False,
}


@cache
def _iana_names() -> str:
    if not (names := zoneinfo.available_timezones()):
        raise RuntimeError(
            "Python finds no time-zone database; install tzdata where the job is submitted"
        )
    return ",".join(sorted(names))


def _zones_in_use(sites: DataFrame) -> list[str]:
    """Collect the sites' time zones that exactly match an IANA name (about 600 at most), plus the default zone."""
    zone = F.col("time_zone")
    # Python recognizes a few zone names that the JVM does not, so validate against both.
    is_valid = (F.find_in_set(zone, F.lit(_iana_names())) > 0) & F.expr(
        "try_make_timestamp(2000, 1, 1, 0, 0, 0, time_zone) IS NOT NULL"
    )
    return sorted(
        {
            DEFAULT_TIME_ZONE,
            *(
                name
                for (name,) in sites.select(zone).filter(is_valid).distinct().collect()
            ),
        }
    )


def _region_key() -> Column:
    return F.upper(F.trim("region_code"))


def _join_site_attributes(
    df: DataFrame,
    sites: DataFrame,
    attributes: Sequence[str],
    valid_zones: Sequence[str],
) -> DataFrame:
    cleaners = {
        "listed": lambda: F.lit(True),
        "time_zone": lambda: F.when(
            F.col("time_zone").isin(*valid_zones), F.col("time_zone")
        ),
        "latitude": lambda: measured("latitude"),
        "longitude": lambda: measured("longitude"),
        "capacity_w": lambda: F.when(measured("capacity_w") > 0, F.col("capacity_w")),
        "region_code": lambda: F.nullif(_region_key(), F.lit("")),
        "holiday_region": _region_key,
        "postcode": lambda: F.nullif(F.trim("postcode"), F.lit("")),
    }
    cleaned_sites = sites.select(
        "site_id", *(cleaners[name]().alias(name) for name in attributes)
    )
    fallbacks = {
        name: F.coalesce(name, F.lit(_ATTRIBUTE_DEFAULTS[name]))
        for name in attributes
        if name in _ATTRIBUTE_DEFAULTS
    }
    return lookup(df, cleaned_sites, ["site_id"]).withColumns(fallbacks)


def with_site_attributes(
    df: DataFrame, sites: DataFrame, *attributes: str
) -> DataFrame:
    """Left-join the requested site attributes onto `df` without dropping or duplicating rows.

    * `listed`: whether the site is present in `sites`.
    * `time_zone`: an exact IANA name, falling back to the default zone.
    * `region_code`: trimmed and uppercased, falling back to `UNKNOWN`.
    * `holiday_region`: the same without the fallback, used as a join key for the holiday calendar.
    * `latitude`, `longitude`, `postcode`: null when missing.
    * `capacity_w`: null unless it is a positive number.
    """
    return _join_site_attributes(
        df, sites, attributes, _zones_in_use(sites) if "time_zone" in attributes else []
    )


def _build_weekly_utc_offsets(
    spark: SparkSession, zone_names: Sequence[str]
) -> DataFrame:
    """Build a UTC offset lookup table for weeks without an offset change (at most 600 zones by 800 weeks)."""
    zones = create_local_dataframe(
        spark, ({"time_zone": name} for name in zone_names), "time_zone string"
    )
    mondays = F.sequence(
        *map(F.lit, OFFSET_TABLE_WEEK_RANGE), F.expr("INTERVAL 7 DAYS")
    )
    week_start, week_end = (
        F.date_add("week", days).cast("timestamp_ntz") for days in (0, 7)
    )
    return (
        zones.withColumn("week", F.explode(mondays))
        .withColumn("utc_offset", to_local(week_start, "time_zone") - week_start)
        .filter(F.col("utc_offset") == to_local(week_end, "time_zone") - week_end)
    )


def with_local_time(
    df: DataFrame, sites: DataFrame, utc_col: str, *attributes: str
) -> DataFrame:
    """Add `local_time` (`utc_col` in the site's time zone) and any attributes supported by `with_site_attributes`.

    Spark re-parses the zone name for every value it converts, which costs several times as much as
    reading the row. Offsets therefore come from a broadcast lookup table, and only rows it does not
    cover, such as those in the week of a DST transition, are converted directly.
    """
    valid_zones = _zones_in_use(sites)
    return (
        _join_site_attributes(df, sites, ["time_zone", *attributes], valid_zones)
        .withColumn("week", F.trunc(F.to_date(utc_col), "week"))
        .join(
            F.broadcast(_build_weekly_utc_offsets(df.sparkSession, valid_zones)),
            ["time_zone", "week"],
            "left",
        )
        .withColumn(
            "local_time",
            F.coalesce(
                F.col(utc_col) + F.col("utc_offset"), to_local(utc_col, "time_zone")
            ),
        )
        .drop("time_zone", "week", "utc_offset")
    )


def with_holiday_flag(
    df: DataFrame, holidays: DataFrame, local_date: Column
) -> DataFrame:
    """Add a boolean `is_holiday` column by joining on `holiday_region` and `local_date`, then drop `holiday_region`."""
    # The calendar does not grow with the number of sites, so coalesce to one partition to deduplicate without a shuffle.
    calendar = (
        holidays.coalesce(1)
        .select(_region_key().alias("holiday_region"), "holiday_date")
        .distinct()
    )
    join_keys = ["holiday_region", "holiday_date"]
    flagged = lookup(
        df.withColumn("holiday_date", local_date),
        calendar.withColumn("is_holiday", F.lit(True)),
        join_keys,
    )
    return flagged.withColumn("is_holiday", F.col("is_holiday").isNotNull()).drop(
        *join_keys
    )


def filter_sites(df: DataFrame, site_ids: Sequence[SiteId] | None) -> DataFrame:
    """Keep the rows for the given sites, or all rows if `site_ids` is `None`."""
    return df if site_ids is None else df.filter(F.col("site_id").isin(list(site_ids)))
