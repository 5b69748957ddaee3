"""Jobs that label site-days as high or low and report on the labels."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomark.functions.calendar import HourWindow
from heliomark.operators import label_reports, label_variants, labels, temperatures
from heliomark.operators.labels import DEFAULT_RULE, LabelRule
from heliomark.plans import datasets
from heliomark.session import checkpoint_table
from heliomark.sources.tables import FleetTables


def label_by_peak_fraction(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = DEFAULT_RULE.first_day,
    end_day: date = DEFAULT_RULE.end_day,
    first_hour: int = DEFAULT_RULE.midday.first,
    last_hour: int = DEFAULT_RULE.midday.last,
    peak_fraction: float = DEFAULT_RULE.peak_fraction,
) -> DataFrame:
    """Label a day high if its mean midday generation is at least `peak_fraction` of its site's peak reading."""
    rule = LabelRule(
        first_day, end_day, HourWindow(first_hour, last_hour), peak_fraction
    )
    return labels.by_peak_fraction(FleetTables(spark, data_dir).telemetry, rule)


def label_by_temperature_position(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Sequence[str] = temperatures.WINTER_MONTHS,
    first_day: date = DEFAULT_RULE.first_day,
) -> DataFrame:
    """Label each site's first 92 days by its manually entered winter temperatures, matching day k to value k.

    For summer, pass the summer `months` and set `first_day` to the start of the first month.
    """
    tables = FleetTables(spark, data_dir)
    daily_totals = labels.daily_totals_from_telemetry(
        tables.telemetry, LabelRule(first_day)
    )
    return labels.label_by_mean_temperature(
        daily_totals, temperatures.concat_month_lists(tables.temperature_lists, months)
    )


def label_by_temperature_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each site's first 92 days by the temperature observed on each date."""
    return datasets.build_day_labels(FleetTables(spark, data_dir), "date")


def label_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the output of both temperature labelers, tagged by `alignment`, scanning the readings once."""
    tables = FleetTables(spark, data_dir)
    daily_totals = checkpoint_table(
        labels.daily_totals_from_telemetry(tables.telemetry)
    )

    def label_with_alignment(alignment: str, day_temperatures: DataFrame) -> DataFrame:
        return labels.label_by_mean_temperature(
            daily_totals, day_temperatures
        ).withColumn("alignment", F.lit(alignment))

    return label_with_alignment(
        "position", temperatures.concat_month_lists(tables.temperature_lists)
    ).unionByName(
        label_with_alignment(
            "date", temperatures.daily_max_temperatures(tables.observations)
        )
    )


def robust_peak_labels(
    spark: SparkSession, data_dir: str, *, percent: int = 99
) -> DataFrame:
    """Label days against an exact high percentile of the site's readings, so one outlier cannot flip them to low."""
    return label_variants.label_by_robust_peak(
        FleetTables(spark, data_dir).telemetry, percent
    )


def rolling_peak_labels(
    spark: SparkSession, data_dir: str, *, window_days: int = 30
) -> DataFrame:
    """Label days against the site's trailing-window peak, so labels track seasonality without look-ahead bias."""
    return label_variants.label_by_rolling_peak(
        FleetTables(spark, data_dir).telemetry, window_days
    )


def two_means_day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label days using a per-site threshold learned by k-means (k=2) on midday generation."""
    return label_variants.label_by_two_means(label_by_peak_fraction(spark, data_dir))


def label_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each site's labels change with a shorter midday window or a higher peak fraction."""
    return label_variants.sweep_label_rules(FleetTables(spark, data_dir).telemetry)


def labeler_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-site agreement between the generation labels and the observed-temperature labels."""
    tables = FleetTables(spark, data_dir)
    daily_totals = checkpoint_table(
        labels.daily_totals_from_telemetry(tables.telemetry)
    )
    temperature_labels = labels.label_by_mean_temperature(
        daily_totals, temperatures.daily_max_temperatures(tables.observations)
    )
    return label_reports.compute_labeler_agreement(
        labels.with_peak_labels(daily_totals), temperature_labels
    )


def label_balance_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of high days by region and month, to check for class imbalance before training."""
    tables = FleetTables(spark, data_dir)
    return label_reports.balance_by_region_month(
        labels.by_peak_fraction(tables.telemetry), tables.sites
    )


def low_generation_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's streaks of consecutive low days, and flag whether each ended with a high day."""
    return label_reports.find_low_streaks(label_by_peak_fraction(spark, data_dir))


def low_days_against_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag low days when most sites in the same postcode were high, to separate likely faults from bad weather."""
    tables = FleetTables(spark, data_dir)
    return label_reports.compare_low_days_to_peers(
        labels.by_peak_fraction(tables.telemetry), tables.sites
    )
