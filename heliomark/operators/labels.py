"""Label site-days as high or low based on generation or temperature.

Readings are first aggregated to one row per site and day, so the size of each window partition
is bounded by the number of calendar days, regardless of how often a site reports.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliomark.functions.calendar import HourWindow
from heliomark.functions.numeric import EPSILON
from heliomark.functions.times import timestamp_literal
from heliomark.operators.telemetry import filter_complete_readings
from heliomark.schemas import SITE_DAY_KEY

HIGH, LOW = "1", "0"
LABEL_COLUMNS = [*SITE_DAY_KEY, "mean_mid_day", "pv_labeled"]

# Number of days the temperature labeler covers: the length of June through August.
WINTER_DAYS = 92


@dataclass(frozen=True)
class LabelRule:
    """The local date range to label and the threshold for a high day.

    A day in [`first_day`, `end_day`) is high if its mean generation during the `midday` hours
    is at least `peak_fraction` of the site's maximum reading in that date range.
    """

    first_day: date = date(2022, 6, 1)
    end_day: date = date(2023, 8, 30)
    midday: HourWindow = HourWindow(11, 16)
    peak_fraction: float = 0.3

    def label(self, mean_mid_day: Column, peak: Column) -> Column:
        return label_high_when(mean_mid_day >= self.peak_fraction * peak)


DEFAULT_RULE = LabelRule()


def label_high_when(condition: Column) -> Column:
    """Return `HIGH` where `condition` is true and `LOW` where it is false or null."""
    return F.when(condition, HIGH).otherwise(LOW)


def is_high(label_col: str = "pv_labeled") -> Column:
    return F.col(label_col) == HIGH


def filter_to_date_range(
    readings: DataFrame, rule: LabelRule = DEFAULT_RULE
) -> DataFrame:
    """Keep the readings whose local timestamp falls within the rule's date range."""
    local_time = F.col("dates")
    return readings.filter(
        (local_time >= timestamp_literal(rule.first_day))
        & (local_time < timestamp_literal(rule.end_day))
    )


def aggregate_daily_totals(
    readings: DataFrame,
    midday: HourWindow = DEFAULT_RULE.midday,
    also_by: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate `pv_all` per site and local date: reading count, peak, and midday count and sum."""
    midday_pv = F.when(midday.contains("dates"), F.col("pv_all"))
    return readings.groupBy("site_id", F.to_date("dates").alias("date"), *also_by).agg(
        F.count("*").alias("n_readings"),
        F.max("pv_all").alias("peak_w"),
        F.count(midday_pv).alias("n_mid"),
        F.sum(midday_pv).alias("sum_mid"),
    )


def add_up(totals: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Merge partial aggregates from `aggregate_daily_totals` for the same site and day."""
    return totals.groupBy(*SITE_DAY_KEY, *also_by).agg(
        F.sum("n_readings").alias("n_readings"),
        F.max("peak_w").alias("peak_w"),
        F.sum("n_mid").alias("n_mid"),
        F.sum("sum_mid").alias("sum_mid"),
    )


def mean_mid_day() -> Column:
    """Return the mean midday generation of an `aggregate_daily_totals` row, or null if it has no midday readings."""
    return F.try_divide("sum_mid", "n_mid")


def daily_totals_from_telemetry(
    telemetry: DataFrame, rule: LabelRule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate the complete readings in the rule's date range into daily totals."""
    return aggregate_daily_totals(
        filter_to_date_range(filter_complete_readings(telemetry), rule), rule.midday
    )


def with_peak_labels(
    daily_totals: DataFrame, rule: LabelRule = DEFAULT_RULE
) -> DataFrame:
    """Add `site_peak`, `mean_mid_day` and `pv_labeled` to the daily totals that have midday readings.

    Days without midday readings are dropped, but still count toward the site's peak.
    """
    return (
        daily_totals.withColumn(
            "site_peak", F.max("peak_w").over(Window.partitionBy("site_id"))
        )
        .filter(F.col("n_mid") > 0)
        .withColumn("mean_mid_day", mean_mid_day())
        .withColumn("pv_labeled", rule.label(F.col("mean_mid_day"), F.col("site_peak")))
    )


def label_readings(readings: DataFrame, rule: LabelRule = DEFAULT_RULE) -> DataFrame:
    """Label site-days from readings that already have the `pv_all` total."""
    return with_peak_labels(
        aggregate_daily_totals(filter_to_date_range(readings, rule), rule.midday), rule
    ).select(*LABEL_COLUMNS)


def by_peak_fraction(telemetry: DataFrame, rule: LabelRule = DEFAULT_RULE) -> DataFrame:
    """Label each site-day of raw telemetry by comparing its midday generation to the site's peak."""
    return label_readings(filter_complete_readings(telemetry), rule)


def get_labeled_site_days(
    telemetry: DataFrame, rule: LabelRule = DEFAULT_RULE
) -> DataFrame:
    """Return the site-days that `by_peak_fraction` would label, without computing the labels."""
    midday_readings = filter_to_date_range(
        filter_complete_readings(telemetry), rule
    ).filter(rule.midday.contains("dates"))
    return midday_readings.select(
        "site_id", F.to_date("dates").alias("date")
    ).distinct()


def with_day_no(site_days: DataFrame) -> DataFrame:
    """Add `day_no`, the 1-based row number per site in date order. Missing dates are not counted."""
    return site_days.withColumn(
        "day_no", F.row_number().over(Window.partitionBy("site_id").orderBy("date"))
    )


def slice_days(
    site_days: DataFrame, start: int = 0, stop: int = WINTER_DAYS
) -> DataFrame:
    """Return the `start:stop` slice of each site's days in date order, with `day_no` added."""
    return with_day_no(site_days).filter(
        (F.col("day_no") > start) & (F.col("day_no") <= stop)
    )


def label_by_mean_temperature(
    daily_totals: DataFrame, temperatures: DataFrame, n_days: int = WINTER_DAYS
) -> DataFrame:
    """Label each site's first `n_days` days, as high if the temperature is at or above the mean of those days.

    `temperatures` has one `temperature` per `site_id` and either `date` or `day_no`; whichever is
    present is used in the join key. Days without a temperature are labeled low. The daily peak
    generation is passed through as `pv_all` and does not affect the label.
    """
    join_keys = (
        ["site_id", "day_no"] if "day_no" in temperatures.columns else SITE_DAY_KEY
    )
    site_mean = F.avg("temperature").over(Window.partitionBy("site_id"))
    return (
        slice_days(daily_totals, stop=n_days)
        .join(temperatures.select(*join_keys, "temperature"), join_keys, "left")
        .select(
            *SITE_DAY_KEY,
            F.col("peak_w").alias("pv_all"),
            F.col("temperature").alias("winter_weather"),
            label_high_when(F.col("temperature") >= site_mean - EPSILON).alias(
                "pv_labeled"
            ),
        )
    )
