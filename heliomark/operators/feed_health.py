"""Meter feed health metrics: outages, late-arriving data, and zero generation despite a sunny forecast.

All aggregates here can be merged incrementally, so streaming jobs use them as state.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliomark.functions.numeric import is_present
from heliomark.functions.times import bucket_start, hours, interval_to_seconds
from heliomark.operators.forecasts import valid_time, within_horizon
from heliomark.operators.skew import lookup
from heliomark.operators.telemetry import filter_complete_readings
from heliomark.session import checkpoint_table

# A gap between readings longer than this counts as an outage.
OUTAGE_HOURS = 1

# A site is expected to generate power when the forecast irradiance is at least this, in W/m².
SUNNY_IRRADIANCE = 200.0

ARRIVAL_DAY_KEY = ["site_id", "received_date"]


def reporting_spans(readings: DataFrame) -> DataFrame:
    """Sessionize each site's readings into outage-free spans from `first_time` to `last_time`.

    An outage cannot fit inside one clock hour, so readings are pre-aggregated to the first and
    last timestamp of each hour before the per-site sort.
    """
    by_hour = readings.groupBy(
        "site_id", bucket_start("utc_time", 60 * OUTAGE_HOURS).alias("hour")
    )
    return merge_spans(
        by_hour.agg(
            F.min("utc_time").alias("first_time"), F.max("utc_time").alias("last_time")
        )
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge a site's spans that overlap or have no outage between them."""
    site_window = Window.partitionBy("site_id").orderBy("first_time")
    prior_max_end = F.max("last_time").over(
        site_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_outage", F.col("first_time") > prior_max_end + hours(OUTAGE_HOURS)
        )
        .withColumn("span_no", F.count_if("after_outage").over(site_window))
        .groupBy("site_id", "span_no")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
        .drop("span_no")
    )


def find_outages(spans: DataFrame) -> DataFrame:
    """Return the gaps between each site's `reporting_spans`."""
    next_start = F.lead("first_time").over(
        Window.partitionBy("site_id").orderBy("first_time")
    )
    return (
        spans.select(
            "site_id",
            F.col("last_time").alias("gap_start"),
            next_start.alias("gap_end"),
        )
        .filter(F.col("gap_end").isNotNull())
        .withColumn(
            "gap_seconds", interval_to_seconds(F.col("gap_end") - F.col("gap_start"))
        )
    )


def arrival_marks(deliveries: DataFrame) -> DataFrame:
    """Return the per-site watermarks that `arrival_lags` needs to process later deliveries.

    Each site has up to two rows: the maximum event time at its latest arrival time, and the
    maximum across all earlier arrivals. They are kept separate because more rows may still come
    with that latest arrival time, and rows that arrive together are not late relative to each other.
    """
    last_arrivals = deliveries.groupBy("site_id").agg(
        F.max("received_at").alias("last_arrival")
    )
    return (
        lookup(deliveries, last_arrivals, ["site_id"], "inner")
        .groupBy(
            "site_id", (F.col("received_at") == F.col("last_arrival")).alias("is_last")
        )
        .agg(
            F.max("received_at").alias("received_at"),
            F.max("utc_time").alias("utc_time"),
        )
        .drop("is_last")
    )


def aggregate_by_arrival_time(deliveries: DataFrame) -> DataFrame:
    """Aggregate deliveries into one batch row per site and arrival time, so a whole backlog becomes one row.

    Each batch covers `n_rows` deliveries, with event times from `oldest_time` to `utc_time`.
    """
    return deliveries.groupBy("site_id", "received_at").agg(
        F.max("utc_time").alias("utc_time"),
        F.min("utc_time").alias("oldest_time"),
        F.count("*").alias("n_rows"),
    )


def _with_prior_watermark(
    arrival_batches: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Add `received_date` and `newest_before`, the maximum event time of the site's earlier arrivals, to each batch.

    The running maximum is computed within each arrival date and carried across dates using daily
    aggregates. Rows with a null `n_rows` only advance the watermark and are not returned.
    """
    received_date = F.to_date("received_at").alias("received_date")

    def max_prior_event_time(partition_keys: list[str], *order: Column | str) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(*order)
        return F.max("utc_time").over(window.rowsBetween(Window.unboundedPreceding, -1))

    daily_max = (
        deliveries.groupBy("site_id", received_date)
        .agg(F.max("utc_time").alias("utc_time"))
        .dropna(subset=ARRIVAL_DAY_KEY)
    )
    day_start_watermarks = daily_max.withColumn(
        "utc_time", max_prior_event_time(["site_id"], "received_date")
    )
    # Day-start watermarks have a null `received_at` and sort first. Prior watermarks sort after a batch with the same arrival time.
    watermark = max_prior_event_time(
        ARRIVAL_DAY_KEY, F.asc_nulls_first("received_at"), F.asc_nulls_last("n_rows")
    )
    has_arrival_key = F.col("site_id").isNotNull() & F.col("received_at").isNotNull()
    return (
        arrival_batches.select("*", received_date)
        .unionByName(day_start_watermarks, allowMissingColumns=True)
        .withColumn("newest_before", F.when(has_arrival_key, watermark))
        .filter(F.col("n_rows").isNotNull())
    )


def _lag_behind_watermark(event_time_col: str) -> Column:
    return F.greatest(event_time_col, "newest_before") - F.col(event_time_col)


def arrival_lags(
    deliveries: DataFrame,
    arrival_batches: DataFrame,
    prior_watermarks: DataFrame | None = None,
) -> DataFrame:
    """Return the late-row counts and maximum lag per site and arrival date.

    A row's lag is the maximum `utc_time` of its site's strictly earlier arrivals minus its own.
    Only `arrival_batches`, the output of `aggregate_by_arrival_time(deliveries)`, is sorted. That
    resolves batches with a single row or no late rows; the rest are joined back to the deliveries.
    `prior_watermarks` are the `arrival_marks` of everything that arrived before `deliveries`.
    """
    arrivals = deliveries.select("site_id", "received_at", "utc_time")
    if prior_watermarks is not None:
        arrival_batches = arrival_batches.unionByName(
            prior_watermarks, allowMissingColumns=True
        )
        arrivals = arrivals.unionByName(prior_watermarks)
    late_conditions = {
        "n_behind": _lag_behind_watermark("utc_time") > hours(0),
        "n_over_day": _lag_behind_watermark("utc_time") > hours(24),
    }
    is_unresolved = (F.col("n_rows") > 1) & (
        _lag_behind_watermark("oldest_time") > hours(0)
    )
    # Aggregate resolved batches to one row per site and day, and keep one row per unresolved batch.
    totals = checkpoint_table(
        _with_prior_watermark(arrival_batches, arrivals)
        .groupBy(
            *ARRIVAL_DAY_KEY,
            *(
                F.when(is_unresolved, F.col(name)).alias(name)
                for name in ("received_at", "newest_before")
            ),
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.sum(F.when(is_unresolved, 0).otherwise(is_late.cast("int"))).alias(
                    name
                )
                for name, is_late in late_conditions.items()
            ),
            F.max(interval_to_seconds(_lag_behind_watermark("oldest_time"))).alias(
                "max_lag_seconds"
            ),
        )
    )
    unresolved_batches = totals.select(
        "site_id", "received_at", "newest_before"
    ).dropna()
    late_flags = lookup(
        deliveries, unresolved_batches, ["site_id", "received_at"], "inner"
    ).select(
        "site_id",
        F.to_date("received_at").alias("received_date"),
        *(
            is_late.cast("long").alias(name)
            for name, is_late in late_conditions.items()
        ),
    )
    return add_up_lags(totals.unionByName(late_flags, allowMissingColumns=True))


def add_up_lags(lags: DataFrame) -> DataFrame:
    """Merge partial `arrival_lags` results into one row per site and arrival date."""
    return lags.groupBy("site_id", "received_date").agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "n_behind", "n_over_day")),
        F.max("max_lag_seconds").alias("max_lag_seconds"),
    )


def hourly_contributions(telemetry: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Map each complete reading and 24-hour forecast to a partial count and sum for its site and UTC hour."""

    def to_contributions(
        df: DataFrame, timestamp: Column, count_name: str, value: Column
    ) -> DataFrame:
        hour = bucket_start(timestamp, 60).alias("hour_start")
        return df.select(
            "site_id", hour, F.lit(1).cast("long").alias(count_name), value
        )

    readings = to_contributions(
        filter_complete_readings(telemetry),
        F.col("utc_time"),
        "n_readings",
        F.col("pv_all").alias("sum_pv"),
    )
    usable_forecasts = forecasts.filter(within_horizon() & is_present("ghi"))
    irradiance = to_contributions(
        usable_forecasts, valid_time(), "n_forecasts", F.col("ghi").alias("sum_ghi")
    )
    return readings.unionByName(irradiance, allowMissingColumns=True)


def add_up_hours(contributions: DataFrame) -> DataFrame:
    """Aggregate generation and irradiance per site and hour, setting `alert` for sunny hours with no generation.

    Metrics are null for a source that has not arrived. The result can be re-aggregated with new contributions.
    """
    return (
        contributions.groupBy("site_id", "hour_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_readings", "sum_pv", "n_forecasts", "sum_ghi")
            )
        )
        .withColumn("mean_pv", F.col("sum_pv") / F.col("n_readings"))
        .withColumn("mean_ghi", F.col("sum_ghi") / F.col("n_forecasts"))
        .withColumn(
            "alert", (F.col("mean_ghi") >= SUNNY_IRRADIANCE) & (F.col("mean_pv") <= 0)
        )
    )
