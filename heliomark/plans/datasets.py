"""Builders for the wide tables (one row per site and day) used by the feature, model and analysis jobs.

Weather features can be joined to labels in two ways.

* Same-day: the forecast anchored on the labeled date, grouped by UTC day. In Australia it mostly
  covers the night after the labeled midday. The table also includes `mean_mid_day`, from which the
  label is derived, so target leakage makes it a poor measure of the forecast's predictive value.
* Day-ahead: the previous day's forecast, grouped by local day, with no meter data other than the
  label. Use this one to evaluate forecasts.
"""

from collections.abc import Callable
from dataclasses import replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from heliomark.operators import (
    exports,
    forecasts,
    labels,
    temperatures,
    training,
    weather,
)
from heliomark.operators.labels import DEFAULT_RULE, LabelRule
from heliomark.operators.telemetry import filter_complete_readings
from heliomark.schemas import SITE_DAY_KEY
from heliomark.session import cached, checkpoint_table
from heliomark.sources.csv_files import (
    ExportFolder,
    assign_site_ids,
    has_text_ids,
    store_exports,
)
from heliomark.sources.outputs import OutputFolder
from heliomark.sources.tables import FleetTables

# Labeling strategies: generation relative to the site's `peak`, manually entered temperatures
# matched to days by `position`, or observed temperatures matched by `date`.
Labeler = Literal["peak", "position", "date"]


def make_labeler(
    labeler: Labeler, tables: FleetTables | None, rule: LabelRule = DEFAULT_RULE
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that maps complete readings to day labels. Temperature labelers read from `tables`."""
    if labeler == "peak":
        return lambda readings: labels.label_readings(readings, rule)
    if tables is None:
        raise ValueError(
            f"the labeler {labeler} needs a folder with the temperature tables"
        )
    if labeler == "position":
        day_temperatures = temperatures.concat_month_lists(tables.temperature_lists)
    elif labeler == "date":
        day_temperatures = temperatures.daily_max_temperatures(tables.observations)
    else:
        raise ValueError(f"unknown labeler: {labeler}")

    def label_by_temperature(readings: DataFrame) -> DataFrame:
        site_id = day_temperatures["site_id"].try_cast(
            readings.schema["site_id"].dataType
        )
        daily_totals = labels.aggregate_daily_totals(
            labels.filter_to_date_range(readings, rule), rule.midday
        )
        return labels.label_by_mean_temperature(
            daily_totals, day_temperatures.withColumn("site_id", site_id)
        )

    return label_by_temperature


def build_day_labels(
    tables: FleetTables, labeler: Labeler = "peak", rule: LabelRule = DEFAULT_RULE
) -> DataFrame:
    """Return each site-day's label and the columns it is derived from."""
    return make_labeler(labeler, tables, rule)(
        filter_complete_readings(tables.telemetry)
    )


def build_same_day_weather(tables: FleetTables) -> DataFrame:
    """Build 65 features from each day's 16-hour forecast."""
    return weather.features_by_valid_day(forecasts.daily_forecasts(tables.forecasts))


def build_day_ahead_weather(tables: FleetTables) -> DataFrame:
    """Build 62 features for each local day from the previous day's forecast."""
    return weather.day_ahead(tables.forecasts, tables.sites)


def build_same_day_training(
    tables: FleetTables, labeler: Labeler = "peak"
) -> DataFrame:
    """Build a training table with 62 same-day weather features, the label's source columns and the target."""
    return training.join_labels(
        build_same_day_weather(tables), build_day_labels(tables, labeler)
    )


def build_day_ahead_training(
    tables: FleetTables, labeler: Labeler = "peak", rule: LabelRule = DEFAULT_RULE
) -> DataFrame:
    """Build a training table with 62 day-ahead weather features and the target."""
    day_labels = build_day_labels(tables, labeler, rule).select(
        *SITE_DAY_KEY, "pv_labeled"
    )
    return training.join_labels(build_day_ahead_weather(tables), day_labels)


def unpack_exports(tables: FleetTables, output: OutputFolder) -> tuple[str, str]:
    """Write the archived exports as CSV files, and return the telemetry and forecast folder paths."""
    return (
        store_exports(tables.telemetry_files, output.path("telemetry_csv")),
        store_exports(tables.forecast_files, output.path("forecast_csv")),
    )


def read_site_exports(spark: SparkSession, *csv_dirs: str) -> list[DataFrame]:
    """Read each folder's exports with their content. If any site id is not an integer, all folders use string ids."""
    folders = [ExportFolder(spark, csv_dir) for csv_dir in csv_dirs]
    listings = [folder.files() for folder in folders]
    text_ids = any(map(has_text_ids, listings))
    return [
        folder.read(assign_site_ids(files, text_ids))
        for folder, files in zip(folders, listings, strict=True)
    ]


def build_training_from_csv(
    telemetry_exports: DataFrame,
    forecast_exports: DataFrame,
    output: OutputFolder,
    label_fn: Callable[[DataFrame], DataFrame] = labels.label_readings,
    *,
    fractions: bool = False,
) -> DataFrame:
    """Build and checkpoint the same-day training table from telemetry and forecast CSV exports, parsing each once.

    Rejected records are written to `telemetry_quarantine` and `forecast_quarantine`.
    """
    with (
        cached(
            exports.parse_exports(
                telemetry_exports,
                replace(exports.GENERATION_LAYOUT, fractions=fractions),
            )
        ) as telemetry_lines,
        cached(
            exports.parse_exports(
                forecast_exports, replace(exports.FORECAST_LAYOUT, fractions=fractions)
            )
        ) as forecast_lines,
    ):
        day_labels = label_fn(exports.generation_readings(telemetry_lines))
        weather_features = weather.features_by_valid_day(
            exports.forecast_rows(forecast_lines)
        )
        table = checkpoint_table(training.join_labels(weather_features, day_labels))
        output.write(
            "telemetry_quarantine",
            exports.get_rejected_records(telemetry_lines).hint("rebalance"),
        )
        output.write(
            "forecast_quarantine",
            exports.get_rejected_records(forecast_lines).hint("rebalance"),
        )
    return table
