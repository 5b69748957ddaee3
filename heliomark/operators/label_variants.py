"""Alternative high/low labeling methods for sites where the all-time peak is an unreliable baseline."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliomark.functions.numeric import EPSILON, snap_to_zero
from heliomark.operators import labels
from heliomark.operators.labels import DEFAULT_RULE, LabelRule
from heliomark.operators.quantiles import exact_percentile
from heliomark.operators.telemetry import filter_complete_readings
from heliomark.schemas import SITE_DAY_KEY
from heliomark.session import register_module_by_value

register_module_by_value(__name__)


def label_by_robust_peak(
    telemetry: DataFrame, percentile: int = 99, rule: LabelRule = DEFAULT_RULE
) -> DataFrame:
    """Label days against a high percentile of the site's readings, which is robust to isolated spikes.

    `changed` flags days whose label differs from the one based on the site's maximum reading.
    """
    readings = labels.filter_to_date_range(filter_complete_readings(telemetry), rule)
    peaks = exact_percentile(
        readings, "site_id", "pv_all", percentile
    ).withColumnRenamed("pv_all", "robust_peak")
    label = rule.label(F.col("mean_mid_day"), F.col("robust_peak"))
    return (
        labels.label_readings(readings, rule)
        .join(peaks, "site_id")
        .select(
            *SITE_DAY_KEY,
            "mean_mid_day",
            "robust_peak",
            label.alias("pv_labeled"),
            (label != F.col("pv_labeled")).alias("changed"),
        )
    )


def label_by_rolling_peak(
    telemetry: DataFrame, window_days: int = 30, rule: LabelRule = DEFAULT_RULE
) -> DataFrame:
    """Label each day against the peak over the trailing `window_days` calendar days, including that day."""
    trailing_window = (
        Window.partitionBy("site_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        labels.daily_totals_from_telemetry(telemetry, rule)
        .withColumn("recent_peak", F.max("peak_w").over(trailing_window))
        .select(
            *SITE_DAY_KEY, labels.mean_mid_day().alias("mean_mid_day"), "recent_peak"
        )
        .filter(F.col("mean_mid_day").isNotNull())
        .withColumn(
            "pv_labeled", rule.label(F.col("mean_mid_day"), F.col("recent_peak"))
        )
    )


def sweep_label_rules(
    telemetry: DataFrame,
    last_hours: Sequence[int] = (13, 16),
    peak_percents: Sequence[int] = (30, 50),
    rule: LabelRule = DEFAULT_RULE,
) -> DataFrame:
    """Evaluate a grid of midday end hours and peak percentages in a single pass over the readings.

    For each site and variant, count the labeled days, the high days, and the days whose label differs from `rule`'s.
    """
    midday_means = [
        F.avg(
            F.when(replace(rule.midday, last=hour).contains("dates"), F.col("pv_all"))
        ).alias(f"mean_to_{hour}")
        for hour in sorted({*last_hours, rule.midday.last})
    ]
    daily_stats = (
        labels.filter_to_date_range(filter_complete_readings(telemetry), rule)
        .groupBy("site_id", F.to_date("dates"))
        .agg(F.max("pv_all").alias("peak_w"), *midday_means)
        .withColumn("site_peak", F.max("peak_w").over(Window.partitionBy("site_id")))
    )
    variants = [
        F.expr(
            f"struct({hour:d} AS last_hour, {percent:d} AS peak_percent, mean_to_{hour} AS mean)"
        )
        for hour in last_hours
        for percent in peak_percents
    ]
    variant_label = labels.label_high_when(
        F.col("mean") >= F.col("peak_percent") / 100 * F.col("site_peak")
    )
    baseline_label = rule.label(
        F.col(f"mean_to_{rule.midday.last}"), F.col("site_peak")
    )
    return (
        daily_stats.select("*", F.inline(F.array(*variants)))
        .filter(F.col("mean").isNotNull())
        .groupBy("site_id", "last_hour", "peak_percent")
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(variant_label == labels.HIGH).alias("n_high"),
            F.count_if(variant_label != baseline_label).alias("n_changed"),
        )
    )


def _cluster_site_days(days: pa.Table) -> pa.Table:
    """Run k-means (Lloyd's algorithm, k=2) on one site's days, initialized at the minimum and maximum values."""
    days = days.sort_by("date")
    values = days["mean_mid_day"].to_numpy()
    low_center = values.min()
    high_center = values.max()
    is_high = None
    while not np.array_equal(
        is_high, assignments := values >= (low_center + high_center) / 2 - EPSILON
    ):
        is_high = assignments
        high_center = values[is_high].mean() if is_high.any() else high_center
        low_center = low_center if is_high.all() else values[~is_high].mean()
    results = {
        "low_center": np.full(len(values), low_center),
        "high_center": np.full(len(values), high_center),
        "is_high": is_high,
    }
    return pa.table({name: days[name] for name in days.column_names} | results)


def label_by_two_means(days: DataFrame) -> DataFrame:
    """Relabel days by clustering each site's `mean_mid_day` values with k-means (k=2).

    Each task holds one site in memory at a time, with one value per calendar day.
    """
    daily_means = days.select(*SITE_DAY_KEY, "mean_mid_day")
    schema = f"{daily_means.schema.toNullable().toDDL()}, low_center double, high_center double, is_high boolean"
    return (
        daily_means.groupBy("site_id")
        .applyInArrow(_cluster_site_days, schema)
        .select(
            *SITE_DAY_KEY,
            *(
                snap_to_zero(F.col(name)).alias(name)
                for name in ("mean_mid_day", "low_center", "high_center")
            ),
            labels.label_high_when(F.col("is_high")).alias("pv_labeled"),
        )
    )
