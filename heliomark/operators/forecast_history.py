"""Forecast archive queries: point-in-time joins, coverage gaps, and accuracy metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliomark.functions.numeric import nan_to_null_columns, measured, snap_to_zero
from heliomark.functions.times import (
    bucket_start,
    timestamp_at_hour,
    hours,
    minutes,
    month_start,
)
from heliomark.operators.forecasts import (
    DAILY_ANCHOR_HOUR,
    DAILY_HORIZON_HOURS,
    FIRST_LEAD_MINUTES,
    LEAD_COLUMN,
    SLOT_START_OFFSET_MINUTES,
    daily_forecasts,
    max_lead_minutes,
    with_valid_time,
)
from heliomark.operators.skew import (
    SALT_COLUMN,
    lookup,
    salt_hot_keys,
    compute_task_count,
)
from heliomark.schemas import SITE_DAY_KEY
from heliomark.session import checkpoint_table, useful_tasks

# A forecast applies from its valid time and expires this many hours later.
FORECAST_TTL_HOURS = 3


def join_forecasts_as_of(
    readings: DataFrame,
    forecasts: DataFrame,
    measures: Sequence[str] = ("ghi", "cloud_opacity", "air_temp"),
    ttl_hours: int = FORECAST_TTL_HOURS,
) -> DataFrame:
    """As-of join each reading to the applicable forecast that was available at the reading's timestamp.

    Candidates are the site's forecasts that had arrived, were valid and had not expired. The
    latest valid time is selected, with ties broken by latest issue, then latest delivery.
    Readings and forecasts are unioned per site and time bucket, and a running maximum
    forward-fills the best match, which avoids joining each reading to all of its candidates.
    Buckets are one TTL long, so a forecast falls in at most two, and skewed buckets are salted.
    Rows are counted up front and sorted only after a shuffle, so task size does not grow with the tables.
    """
    spark = readings.sparkSession
    n_candidates = 2 * forecasts.count()
    n_candidate_partitions, n_timeline_partitions = (
        max(compute_task_count(spark, n_rows), useful_tasks(spark))
        for n_rows in (n_candidates, n_candidates + readings.count())
    )
    ttl = hours(ttl_hours)
    keys = ["site_id", "bucket"]
    effective_from = F.greatest("valid_time", "received_at")
    candidates = (
        with_valid_time(forecasts)
        .withColumn("bucket", bucket_start(effective_from, 60 * ttl_hours))
        .withColumn("bucket", F.explode(F.array("bucket", F.col("bucket") + ttl)))
        .withColumn("utc_time", F.greatest(effective_from, "bucket"))
        .filter(F.col("utc_time") < F.col("valid_time") + ttl)
        # Salt with the source partition ID to spread duplicates of one forecast across tasks.
        .withColumn("source", F.spark_partition_id())
        .repartition(n_candidate_partitions, *keys, "source")
        .groupBy(*keys, "source", "utc_time")
        .agg(
            F.max(
                F.struct(
                    "valid_time",
                    "issue_time",
                    "received_at",
                    *nan_to_null_columns(measures)
                )
            ).alias("offer")
        )
        .drop("source")
    )
    bucketed = readings.withColumn("bucket", bucket_start("utc_time", 60 * ttl_hours))
    bucketed, candidates = salt_hot_keys(bucketed, candidates, keys)

    is_reading = F.col("offer").isNull()
    running_window = (
        Window.partitionBy(*keys, SALT_COLUMN)
        .orderBy("utc_time", is_reading)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    best_match = F.col("best")
    return (
        bucketed.unionByName(candidates, allowMissingColumns=True)
        .repartition(n_timeline_partitions, *keys, SALT_COLUMN)
        .withColumn("best", F.max("offer").over(running_window))
        .filter(is_reading)
        .withColumn(
            "best",
            F.when(F.col("utc_time") < best_match["valid_time"] + ttl, best_match),
        )
        .select(
            *readings.columns,
            *(
                best_match[name].alias(name)
                for name in ("valid_time", "issue_time", *measures)
            )
        )
    )


def gaps_with_fallback(labels: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return labeled days that have no daily forecast, with the site's latest earlier issue as a fallback.

    `n_usable` counts the fallback issue's distinct valid times within the missing forecast's horizon.
    """
    slot_offset_from_midnight = hours(DAILY_ANCHOR_HOUR) - minutes(
        SLOT_START_OFFSET_MINUTES
    )
    forecast_days = (
        daily_forecasts(forecasts)
        .select("site_id", F.col("anchor_date").alias("date"))
        .distinct()
    )
    gaps = labels.select(*SITE_DAY_KEY, "pv_labeled").join(
        forecast_days, SITE_DAY_KEY, "left_anti"
    )

    # One issue per site and day is enough to forward-fill the latest issue across gaps of any length.
    next_anchor_date = F.date_add(
        F.to_date(F.col("issue_time") - slot_offset_from_midnight), 1
    ).alias("date")
    latest_issues = forecasts.groupBy("site_id", next_anchor_date).agg(
        F.max("issue_time").alias("issue_time")
    )
    fallbacks = checkpoint_table(
        gaps.unionByName(latest_issues, allowMissingColumns=True)
        .withColumn(
            "issue_time",
            F.max("issue_time").over(Window.partitionBy("site_id").orderBy("date")),
        )
        .filter(F.col("pv_labeled").isNotNull())
    )

    slot_start = timestamp_at_hour(F.col("date"), 0) + slot_offset_from_midnight
    in_horizon = F.col("valid_time").between(
        slot_start + minutes(FIRST_LEAD_MINUTES),
        slot_start + minutes(max_lead_minutes(DAILY_HORIZON_HOURS)),
    )
    candidates = (
        with_valid_time(forecasts)
        .withColumn("date", F.to_date("valid_time"))
        .filter(in_horizon)
    )
    issue_key = [*SITE_DAY_KEY, "issue_time"]
    usable_counts = (
        lookup(candidates, fallbacks.select(*issue_key), issue_key, "left_semi")
        .groupBy(*SITE_DAY_KEY)
        .agg(F.count_distinct("valid_time").alias("n_usable"))
    )
    return (
        fallbacks.join(usable_counts, SITE_DAY_KEY, "left")
        .withColumnRenamed("issue_time", "fallback_issue_time")
        .fillna(0, "n_usable")
    )


def revisions_by_lead(forecasts: DataFrame) -> DataFrame:
    """Compare daytime irradiance forecasts with the final forecast for the same valid time, per lead hour.

    `band_share` is the fraction of forecasts whose `ghi10` to `ghi90` interval contains the final
    value. After deduplication, a site and valid time has at most one row per minute of lead time.
    """
    ghi_columns = ("ghi10", "ghi", "ghi90")
    deduplicated = (
        forecasts.filter(F.col(LEAD_COLUMN) >= 0)
        .groupBy("site_id", "issue_time", LEAD_COLUMN)
        .agg(
            *(
                F.max_by(measured(name), "received_at").alias(name)
                for name in ghi_columns
            )
        )
    )
    latest_first = (
        Window.partitionBy("site_id", "valid_time")
        .orderBy(LEAD_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    final_ghi = F.col("final_ghi")
    return (
        with_valid_time(deduplicated)
        .withColumns(
            {
                "final_ghi": F.first("ghi").over(latest_first),
                "place": F.row_number().over(latest_first),
            }
        )
        .filter((F.col("place") > 1) & (final_ghi > 0))
        .dropna(subset=ghi_columns)
        .groupBy(F.floor(F.col(LEAD_COLUMN) / 60).cast("int").alias("lead_hour"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(F.abs(F.col("ghi") - final_ghi)).alias("mean_abs_revision"),
            F.avg(
                final_ghi.between(F.col("ghi10"), F.col("ghi90")).cast("double")
            ).alias("band_share"),
        )
    )


def temperature_errors(
    weather: DataFrame, observed_temperatures: DataFrame
) -> DataFrame:
    """Return the bias, MAE and RMSE of the forecast daily maximum temperature per site and month."""
    error = F.col("air_temp_max") - F.col("temperature")
    metrics = {
        "bias": F.avg(error),
        "mae": F.avg(F.abs(error)),
        "rmse": F.sqrt(F.avg(error * error)),
    }
    return (
        weather.join(observed_temperatures, SITE_DAY_KEY)
        .filter(error.isNotNull())
        .groupBy("site_id", month_start("date").alias("month_start"))
        .agg(
            F.count("*").alias("n_days"),
            *(snap_to_zero(metric).alias(name) for name, metric in metrics.items())
        )
    )
