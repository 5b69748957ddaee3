"""Data quality checks on the raw tables: faulty readings, clock errors, night generation and invalid forecasts."""

import operator
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliomark.functions.numeric import measured
from heliomark.functions.times import hours, month_start, interval_to_seconds
from heliomark.operators.forecasts import LEAD_COLUMN
from heliomark.operators.sites import with_local_time, with_site_attributes
from heliomark.operators.telemetry import READING_KEY, pv_total
from heliomark.schemas import MEASURES

LATE_AFTER_HOURS = 1

# Idle meters report a few watts; night-time readings above this threshold indicate a fault.
NIGHT_TOLERANCE_W = 50.0

IRRADIANCE_COLUMNS = ("dhi", "dni", "dni10", "dni90", "ebh", "ghi", "ghi10", "ghi90")
# (lower quantile, forecast, upper quantile) columns, whose values must be non-decreasing.
QUANTILE_BANDS = (("ghi10", "ghi", "ghi90"), ("dni10", "dni", "dni90"))


def build_telemetry_report(telemetry: DataFrame, sites: DataFrame) -> DataFrame:
    """Count duplicate, corrected, incomplete, out-of-range and late readings per site and month.

    Exact duplicates are aggregated first, so any number of them adds no shuffle or memory cost.
    """
    deduplicated = telemetry.groupBy(*READING_KEY, "received_at").agg(
        F.count("*").alias("n_copies"),
        F.max(pv_total(telemetry)).alias("pv_all"),
        F.max("dates").alias("dates"),
    )
    total_pv = F.col("pv_all")
    fault_conditions = {
        "n_incomplete": total_pv.isNull(),
        "n_negative": total_pv < 0,
        "n_over_capacity": total_pv > F.col("capacity_w"),
        "n_no_local_time": F.col("dates").isNull(),
        "n_late": F.col("received_at") > F.col("utc_time") + hours(LATE_AFTER_HOURS),
    }
    n_rows = F.sum("n_copies")
    n_distinct_rows = F.count("*")
    return (
        with_site_attributes(deduplicated, sites, "listed", "capacity_w")
        .groupBy("site_id", month_start("utc_time").alias("month_start"), "listed")
        .agg(
            n_rows.alias("n_rows"),
            (n_rows - n_distinct_rows).alias("n_repeats"),
            (n_distinct_rows - F.count_distinct("utc_time")).alias("n_corrections"),
            *(
                F.sum(F.when(condition, F.col("n_copies")).otherwise(0)).alias(name)
                for name, condition in fault_conditions.items()
            ),
        )
    )


def find_clock_errors(telemetry: DataFrame, sites: DataFrame) -> DataFrame:
    """Count readings whose local timestamp disagrees with the site's time zone, per site and error in whole seconds."""
    localized = with_local_time(
        telemetry.filter(F.col("dates").isNotNull()), sites, "utc_time"
    )
    return (
        localized.withColumn(
            "error_seconds", interval_to_seconds(F.col("dates") - F.col("local_time"))
        )
        .filter(F.col("error_seconds") != 0)
        .groupBy("site_id", "error_seconds")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(F.to_date("dates") != F.to_date("local_time")).alias(
                "n_wrong_date"
            ),
            F.min("utc_time").alias("first_time"),
            F.max("utc_time").alias("last_time"),
        )
    )


def find_night_generation(
    clean_readings: DataFrame, tolerance_w: float = NIGHT_TOLERANCE_W
) -> DataFrame:
    """Find the UTC days on which a site generated while `day_flag` was 0, with the peak output and time range."""
    is_night = F.col("day_flag") == 0
    is_night_generation = is_night & (F.col("pv_all") > tolerance_w)
    return (
        clean_readings.groupBy("site_id", F.to_date("utc_time").alias("date"))
        .agg(
            F.count_if(is_night).alias("n_night"),
            F.count_if(is_night_generation).alias("n_generating"),
            F.max(F.when(is_night_generation, F.col("pv_all"))).alias("max_pv"),
            F.min(F.when(is_night_generation, F.col("utc_time"))).alias("first_time"),
            F.max(F.when(is_night_generation, F.col("utc_time"))).alias("last_time"),
        )
        .filter(F.col("n_generating") > 0)
    )


def forecast_rule_violations() -> Column:
    """Return the comma-separated names of the rules a raw forecast violates, or an empty string if it is valid."""
    rules = {
        "bad_lead": [F.col(LEAD_COLUMN).isNull(), F.col(LEAD_COLUMN) < 0],
        "missing_measure": [measured(name).isNull() for name in MEASURES],
        "cloud_range": [~measured("cloud_opacity").between(0, 100)],
        "negative_irradiance": [measured(name) < 0 for name in IRRADIANCE_COLUMNS],
        "band_order": [
            measured(lower) > measured(upper)
            for band in QUANTILE_BANDS
            for lower, upper in pairwise(band)
        ],
    }
    return F.concat_ws(
        ",",
        *(
            F.when(reduce(operator.or_, conditions), name)
            for name, conditions in rules.items()
        ),
    )
