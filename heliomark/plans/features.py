"""Feature engineering jobs: cleaning, daily weather aggregation, scaling, splits and cross-validation folds.

Tables with the 60 weather aggregates are stored and processed in wide format. For readability, the
jobs return them in long format (one row per measure) unless `wide` is set.
"""

from pyspark.sql import DataFrame, SparkSession

from heliomark.functions.numeric import snap_to_zero
from heliomark.operators import forecasts, labels, telemetry, training, weather
from heliomark.operators.scaling import fit_scaling
from heliomark.operators.training import TARGET
from heliomark.plans import datasets
from heliomark.schemas import SITE_DAY_KEY
from heliomark.session import checkpoint_table
from heliomark.sources.outputs import OutputFolder
from heliomark.sources.tables import FleetTables


def _to_wide_or_long(table: DataFrame, wide: bool) -> DataFrame:
    return table if wide else weather.unpivot_measures(table)


def clean_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete readings, sum the solar channels, and add the weekday and a daylight flag."""
    tables = FleetTables(spark, data_dir)
    return telemetry.clean(tables.telemetry, tables.sites)


def format_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the valid time, time-of-day and holiday features to each forecast, and drop the provider's tags."""
    tables = FleetTables(spark, data_dir)
    return forecasts.format_for_model(tables.forecasts, tables.sites, tables.holidays)


def daily_weather_features(
    spark: SparkSession, data_dir: str, *, wide: bool = False
) -> DataFrame:
    """Aggregate each day's 16-hour forecast into 65 weather and calendar features per site and UTC day."""
    return _to_wide_or_long(
        datasets.build_same_day_weather(FleetTables(spark, data_dir)), wide
    )


def daily_weather_features_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all raw forecasts into a wide table of 65 features per site and issue date, ignoring lead times."""
    return weather.features_by_issue_day(FleetTables(spark, data_dir).forecasts)


def daily_weather_by_issue_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `daily_weather_features_raw` unpivoted to one row per measure."""
    return weather.unpivot_measures(daily_weather_features_raw(spark, data_dir))


def day_ahead_weather_features(
    spark: SparkSession, data_dir: str, *, wide: bool = False
) -> DataFrame:
    """Build features for each site's local day and local midday from the previous day's forecast."""
    return _to_wide_or_long(
        datasets.build_day_ahead_weather(FleetTables(spark, data_dir)), wide
    )


def training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    wide: bool = False,
) -> DataFrame:
    """Write `training_table`: each site-day's same-day weather features joined to its midday generation and label."""
    table = datasets.build_same_day_training(FleetTables(spark, data_dir))
    return _to_wide_or_long(
        OutputFolder(spark, output_dir, "training-table").write(
            "training_table", table
        ),
        wide,
    )


def training_table_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    wide: bool = False,
) -> DataFrame:
    """Write `training_table` from the archived CSV exports, along with quarantine tables of rejected records."""
    output = OutputFolder(spark, output_dir, "csv-training-table")
    csv_dirs = datasets.unpack_exports(FleetTables(spark, data_dir), output)
    table = datasets.build_training_from_csv(
        *datasets.read_site_exports(spark, *csv_dirs), output
    )
    return _to_wide_or_long(output.write("training_table", table), wide)


def day_ahead_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    wide: bool = False,
) -> DataFrame:
    """Write `day_ahead_training_table`: each local day's label with only the features available the day before."""
    table = datasets.build_day_ahead_training(FleetTables(spark, data_dir))
    return _to_wide_or_long(
        OutputFolder(spark, output_dir, "training-table").write(
            "day_ahead_training_table", table
        ),
        wide,
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the wide same-day training table's features to fleet-wide mean 0 and population standard deviation 1."""
    table = checkpoint_table(
        datasets.build_same_day_training(FleetTables(spark, data_dir))
    )
    return fit_scaling(table, training.feature_names(table)).apply(table)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `standardize` unpivoted to one row per measure, with near-zero values set to exactly 0."""
    long_df = weather.unpivot_measures(standardize(spark, data_dir))
    return long_df.withColumns(
        {
            name: snap_to_zero(long_df[name])
            for name, dtype in long_df.dtypes
            if dtype == "double"
        }
    )


def chronological_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_fraction: float = training.CHRONOLOGICAL_TEST_FRACTION,
    training_days: int = training.FIXED_TRAINING_DAYS,
) -> DataFrame:
    """Split each site's days chronologically into train and test sets, both by fraction and by a fixed day count."""
    return labels.with_day_no(
        datasets.build_same_day_training(FleetTables(spark, data_dir))
    ).select(
        *SITE_DAY_KEY,
        "day_no",
        training.split_by_date(test_fraction).alias("by_fraction"),
        training.split_after(training_days).alias("by_count"),
        TARGET,
    )


def random_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_fraction: float = training.RANDOM_TEST_FRACTION,
    seed: int = training.RANDOM_SEED,
) -> DataFrame:
    """Sample an exact fraction of each site's days as the test set, deterministically for a given seed."""
    table = datasets.build_same_day_training(FleetTables(spark, data_dir))
    return table.select(
        *SITE_DAY_KEY, training.random_split(test_fraction, seed).alias("split"), TARGET
    )


def balanced_stratified_folds(
    spark: SparkSession, data_dir: str, *, n_folds: int = training.N_FOLDS
) -> DataFrame:
    """Assign each complete training day a stratified cross-validation fold and a balanced class weight."""
    complete_days = training.filter_complete_days(
        datasets.build_same_day_training(FleetTables(spark, data_dir))
    )
    fold_assignments = complete_days.select(
        *SITE_DAY_KEY, TARGET, training.stratified_fold(n_folds).alias("fold")
    )
    return training.with_balanced_weight(checkpoint_table(fold_assignments))
