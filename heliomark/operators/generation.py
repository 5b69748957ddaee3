"""Site generation metrics: daily energy, hourly profiles, and the response to forecast irradiance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliomark.functions.calendar import is_weekend
from heliomark.functions.numeric import pearson, varies, snap_to_zero
from heliomark.functions.times import bucket_start, hours, interval_to_microseconds
from heliomark.operators.sites import with_holiday_flag, with_site_attributes
from heliomark.operators.telemetry import (
    READING_KEY,
    filter_complete_readings,
    latest_versions,
    pv_total,
    fill_null_channels,
)
from heliomark.schemas import SITE_DAY_KEY

# Each reading is forward-filled until the next one, up to this limit, which caps the energy credited during an outage.
MAX_FORWARD_FILL_HOURS = 1

MICROSECONDS_PER_HOUR = 3_600_000_000


def daily_energy(telemetry: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the hours covered, energy, peak power and full-load hours per site and local day.

    Readings are deduplicated to their latest version. Each is then forward-filled until the site's
    next reading and attributed to its own local day. The window is partitioned by site and clock
    hour, and each hour's last reading is resolved from hourly aggregates, so no task has to sort
    all readings of a high-volume site.
    """
    versions = telemetry.select(
        *READING_KEY,
        "received_at",
        F.to_date("dates").alias("date"),
        pv_total(telemetry).alias("pv_all"),
    )
    readings = (
        latest_versions(versions)
        .dropna()
        .withColumn("hour", bucket_start("utc_time", 60))
    )

    time_to_next = F.col("next_time") - F.col("utc_time")
    duration_us = F.when(
        time_to_next.isNotNull(),
        interval_to_microseconds(F.least(time_to_next, hours(MAX_FORWARD_FILL_HOURS))),
    ).otherwise(0)
    is_last_in_hour = F.col("next_time").isNull()
    hour_window = Window.partitionBy("site_id", "hour").orderBy("utc_time")
    hourly = (
        readings.withColumn("next_time", F.lead("utc_time").over(hour_window))
        .groupBy(*SITE_DAY_KEY, "hour")
        .agg(
            F.sum(duration_us).alias("inner_time"),
            F.sum(duration_us * F.col("pv_all")).alias("inner_energy"),
            F.max("pv_all").alias("peak_w"),
            F.min("utc_time").alias("first_time"),
            F.max(F.when(is_last_in_hour, F.col("utc_time"))).alias("utc_time"),
            F.sum(F.when(is_last_in_hour, F.col("pv_all")).otherwise(0.0)).alias(
                "pv_all"
            ),
        )
    )
    next_reading_time = F.expr(
        "min(first_time) OVER (PARTITION BY site_id ORDER BY hour DESC"
        " RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING)"
    )
    daily = (
        hourly.withColumn("next_time", next_reading_time)
        .groupBy(*SITE_DAY_KEY)
        .agg(
            (F.sum(F.col("inner_time") + duration_us) / MICROSECONDS_PER_HOUR).alias(
                "covered_hours"
            ),
            (
                F.sum(F.col("inner_energy") + duration_us * F.col("pv_all"))
                / MICROSECONDS_PER_HOUR
            ).alias("energy_wh"),
            F.max("peak_w").alias("peak_w"),
        )
    )
    enriched = with_site_attributes(daily, sites, "capacity_w").withColumn(
        "full_load_hours", F.col("energy_wh") / F.col("capacity_w")
    )
    metric_columns = ("covered_hours", "energy_wh", "peak_w", "full_load_hours")
    return enriched.select(
        *SITE_DAY_KEY,
        *(snap_to_zero(F.col(name)).alias(name) for name in metric_columns),
    )


def hourly_profile(
    telemetry: DataFrame, sites: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return the mean generation and load per site, day type and local hour. A null load is treated as 0."""
    readings = fill_null_channels(
        filter_complete_readings(telemetry).filter(F.col("dates").isNotNull())
    )
    flagged = with_holiday_flag(
        with_site_attributes(readings, sites, "holiday_region"),
        holidays,
        F.to_date("dates"),
    )
    day_type = (
        F.when(F.col("is_holiday"), "holiday")
        .when(is_weekend("dates"), "weekend")
        .otherwise("weekday")
    )
    return flagged.groupBy(
        "site_id", day_type.alias("day_type"), F.hour("dates").alias("local_hour")
    ).agg(
        F.count("*").alias("n_readings"),
        F.avg("pv_all").alias("mean_pv"),
        F.avg("load_1").alias("mean_load"),
    )


def fit_irradiance_response(
    labels: DataFrame, weather: DataFrame, min_days: int = 3
) -> DataFrame:
    """Fit a per-site least-squares regression of midday generation on forecast midday irradiance, with R-squared."""
    irradiance_col = "ghi_mean_mid"
    generation_col = "mean_mid_day"
    days = labels.join(
        weather.select(*SITE_DAY_KEY, irradiance_col).filter(
            F.col(irradiance_col).isNotNull()
        ),
        SITE_DAY_KEY,
    )
    slope = F.when(
        varies(generation_col), F.regr_slope(generation_col, irradiance_col)
    ).otherwise(0.0)
    regression_stats = {
        "slope": slope,
        "intercept": F.avg(generation_col) - slope * F.avg(irradiance_col),
        "r_squared": F.pow(pearson(irradiance_col, generation_col), 2),
    }
    can_fit = (F.count("*") >= min_days) & varies(irradiance_col)
    return days.groupBy("site_id").agg(
        F.count("*").alias("n_days"),
        *(
            F.when(can_fit, snap_to_zero(value)).alias(name)
            for name, value in regression_stats.items()
        ),
    )
