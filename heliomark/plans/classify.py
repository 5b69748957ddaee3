"""Main classification jobs: label days, join weather features, train a classifier, predict and evaluate.

The jobs differ in their input source, and all write the same outputs:

    predictions   site, date, split, actual label, probability and predicted class of every day used
    report        precision, recall, F1 and support on the test set
    model         scaling parameters and weights, as one row in the `saved_models` schema
    summary       total number of days, and the number dropped because of null features

Only `classify_days_weather_only` measures how well weather predicts the label. The others have
target leakage: their features include the value the label is derived from; see `datasets`.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomark.functions.calendar import HourWindow
from heliomark.models import linear, per_site
from heliomark.models.linear import MODEL_SCHEMA
from heliomark.models.logistic import Trainer
from heliomark.operators import forecasts, labels, metrics, training, weather
from heliomark.operators.labels import DEFAULT_RULE, LabelRule
from heliomark.operators.sites import filter_sites
from heliomark.operators.training import DROPPED, TARGET, TEST, TRAIN
from heliomark.plans import datasets
from heliomark.schemas import MEASURES, SITE_DAY_KEY, SiteId
from heliomark.session import checkpoint_table, create_local_dataframe
from heliomark.sources.csv_files import ExportFolder, assign_location_ids
from heliomark.sources.object_store import ObjectStore, bucket_and_key
from heliomark.sources.outputs import OutputFolder
from heliomark.sources.tables import FleetTables

log = logging.getLogger(__name__)

PREDICTION_COLUMNS = [*SITE_DAY_KEY, "split", "actual", "probability", "predicted"]

# New locations use a shorter midday window and a higher peak-fraction threshold.
NEW_LOCATION_RULE = LabelRule(midday=HourWindow(11, 13), peak_fraction=0.5)


def predict_with_saved(
    days: DataFrame, model: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Score train and test days with a one-row model table, and rename the target to `actual`.

    Predictions are null if the model table is empty.
    """
    model_per_split = model.withColumn("split", F.explode(F.lit([TRAIN, TEST])))
    scored = linear.predict(
        days.join(F.broadcast(model_per_split), "split", "left"), features
    )
    return scored.withColumnRenamed(TARGET, "actual")


def write_predictions(
    predictions: DataFrame, output: OutputFolder, report_per: Sequence[str] = ()
) -> DataFrame:
    """Write `predictions` and the test-set classification `report`, and return the saved predictions."""
    saved_predictions = output.write("predictions", predictions)
    output.write(
        "report",
        metrics.build_classification_report(
            saved_predictions.filter(~training.is_training()), report_per
        ),
    )
    return saved_predictions


def train_and_report(
    table: DataFrame,
    split: Callable[..., Column],
    output: OutputFolder,
    *,
    scale_on: Sequence[str],
) -> DataFrame:
    """Fit a logistic regression on a training table, which is evaluated only once, and write all outputs.

    `split` assigns complete rows to train or test, and the scaler is fitted on the splits named in
    `scale_on`. If the training set is missing a class, no model is fitted and predictions are null.
    Returns the saved predictions, which are computed with the model reloaded from storage.
    """
    days = checkpoint_table(training.with_split(table, split))
    trainer = Trainer(days, training.feature_names(table), "split")
    model = trainer.fit_one([TRAIN], trainer.scaling(scale_on))

    counts = {f"n_{name}": trainer.count([name]) for name in (DROPPED, TRAIN, TEST)}
    counts = {"n_days": sum(counts.values())} | counts
    log.info(
        "dropped %(n_dropped)d of %(n_days)d days for null features; %(n_train)d train, %(n_test)d test",
        counts,
    )
    output.write(
        "summary",
        create_local_dataframe(
            output.spark, [counts], ", ".join(f"{name} long" for name in counts)
        ),
    )

    if model is None:
        log.warning(
            "the training days do not hold both classes, so no model was fitted"
        )
    model_rows = (
        [{"model_id": 1, "model_name": "logistic regression", **model.as_row()}]
        if model
        else []
    )
    saved_model = output.write(
        "model",
        create_local_dataframe(
            output.spark,
            model_rows,
            f"model_id long, model_name string, {MODEL_SCHEMA}",
        ),
    )
    scored = predict_with_saved(
        days.filter(F.col("split") != DROPPED), saved_model, trainer.features
    )
    return write_predictions(scored.select(*PREDICTION_COLUMNS), output)


def _train_with_random_split(table: DataFrame, output: OutputFolder) -> DataFrame:
    return train_and_report(
        table, training.random_split, output, scale_on=[TRAIN, TEST]
    )


def classify_csv_folders(
    spark: SparkSession,
    telemetry_dir: str,
    forecast_dir: str,
    output_dir: str | None = None,
    *,
    labeler: datasets.Labeler = "peak",
    temperature_dir: str | None = None,
    first_day: date = DEFAULT_RULE.first_day,
    end_day: date = DEFAULT_RULE.end_day,
    first_hour: int = DEFAULT_RULE.midday.first,
    last_hour: int = DEFAULT_RULE.midday.last,
    peak_fraction: float = DEFAULT_RULE.peak_fraction,
    whole_seconds: bool = False,
) -> DataFrame:
    """Classify days from a folder of telemetry exports, using weather features from a folder of forecast exports.

    Site ids may be numeric or strings. The `position` and `date` labelers read `temperature_lists` and
    `observations` from `temperature_dir`. Invalid files and lines are written to two quarantine tables
    in the output folder. With `whole_seconds`, lines with fractional-second timestamps are quarantined too.
    """
    output = OutputFolder(spark, output_dir, "classify")
    rule = LabelRule(
        first_day, end_day, HourWindow(first_hour, last_hour), peak_fraction
    )
    label_fn = datasets.make_labeler(
        labeler, temperature_dir and FleetTables(spark, temperature_dir), rule
    )
    export_dfs = datasets.read_site_exports(spark, telemetry_dir, forecast_dir)
    return _train_with_random_split(
        datasets.build_training_from_csv(
            *export_dfs, output, label_fn, fractions=not whole_seconds
        ),
        output,
    )


def classify_days_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the archived exports into CSV files and classify their days with `classify_csv_folders`."""
    output = OutputFolder(spark, output_dir, "classify")
    telemetry_dir, forecast_dir = datasets.unpack_exports(
        FleetTables(spark, data_dir), output
    )
    return classify_csv_folders(
        spark, telemetry_dir, forecast_dir, output.location, whole_seconds=True
    )


def classify_location_folders(
    spark: SparkSession,
    telemetry_dir: str,
    forecast_dir: str,
    output_dir: str | None = None,
    *,
    labeler: datasets.Labeler = "peak",
    temperature_dir: str | None = None,
    first_day: date = NEW_LOCATION_RULE.first_day,
    end_day: date = NEW_LOCATION_RULE.end_day,
    first_hour: int = NEW_LOCATION_RULE.midday.first,
    last_hour: int = NEW_LOCATION_RULE.midday.last,
    peak_fraction: float = NEW_LOCATION_RULE.peak_fraction,
    min_depth: int = 1,
    whole_seconds: bool = False,
) -> DataFrame:
    """Run the `classify_csv_folders` steps (label, scale, split, fit, report) independently for each location.

    A file's location is the name of its parent folder, which must be at least `min_depth` levels deep;
    other files are quarantined. `summary` records, per location, how many days were dropped for null
    features and whether it has a row in `models`, which requires both classes in its training set.
    """
    output = OutputFolder(spark, output_dir, "locations")
    rule = LabelRule(
        first_day, end_day, HourWindow(first_hour, last_hour), peak_fraction
    )
    label_fn = datasets.make_labeler(
        labeler, temperature_dir and FleetTables(spark, temperature_dir), rule
    )
    folders = [
        ExportFolder(spark, csv_dir) for csv_dir in (telemetry_dir, forecast_dir)
    ]
    listings = [assign_location_ids(folder.files(), min_depth) for folder in folders]
    export_dfs = map(ExportFolder.read, folders, listings)
    table = datasets.build_training_from_csv(
        *export_dfs, output, label_fn, fractions=not whole_seconds
    )

    features = training.feature_names(table)
    days = checkpoint_table(training.with_split(table, training.random_split))
    complete_days = days.filter(F.col("split") != DROPPED)
    models = checkpoint_table(
        per_site.fit_site_models(complete_days, features, scale_on_all=True).dropna(
            subset="intercept"
        )
    )
    output.write("models", _rename_site_to_location(models))
    output.write(
        "summary",
        _rename_site_to_location(
            _location_summary(listings[0].union(listings[1]), days, models)
        ),
    )
    scored = linear.predict(
        complete_days.join(models, "site_id", "left"), features
    ).withColumnRenamed(TARGET, "actual")
    label_source_columns = [
        name for name in features if name not in weather.WEATHER_FEATURES
    ]
    predictions = scored.select(
        *SITE_DAY_KEY,
        *label_source_columns,
        "split",
        "actual",
        "probability",
        "predicted",
    )
    return write_predictions(
        _rename_site_to_location(predictions), output, report_per=["location_id"]
    )


def _rename_site_to_location(table: DataFrame) -> DataFrame:
    return table.withColumnRenamed("site_id", "location_id")


def _location_summary(
    files: DataFrame, days: DataFrame, models: DataFrame
) -> DataFrame:
    split_counts = (
        F.count_if(F.col("split") == name).alias(f"n_{name}")
        for name in (DROPPED, TRAIN, TEST)
    )
    return (
        files.select("site_id")
        .dropna()
        .distinct()
        .join(
            days.groupBy("site_id").agg(F.count("*").alias("n_days"), *split_counts),
            "site_id",
            "left",
        )
        .join(
            models.select("site_id", F.lit(True).alias("has_model")), "site_id", "left"
        )
        .fillna(0)
        .fillna(False)
    )


def classify_new_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archived exports to `<bucket>/<prefix>/<location>/<name>` and run `classify_location_folders`."""
    tables = FleetTables(spark, data_dir)
    output = OutputFolder(spark, output_dir, "locations")
    files_by_store_dir = {
        output.path("telemetry_csv"): tables.telemetry_files,
        output.path("forecast_csv"): tables.forecast_files,
    }
    for store_dir, files in files_by_store_dir.items():
        ObjectStore(spark, store_dir).put(
            files, bucket_and_key(), F.coalesce("csv_text", F.lit(""))
        )
    return classify_location_folders(
        spark, *files_by_store_dir, output.location, min_depth=3, whole_seconds=True
    )


def classify_days_from_stores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site_ids: Sequence[SiteId] | None = None,
    first_day: date = DEFAULT_RULE.first_day,
    end_day: date = DEFAULT_RULE.end_day,
    first_hour: int = DEFAULT_RULE.midday.first,
    last_hour: int = DEFAULT_RULE.midday.last,
    peak_fraction: float = DEFAULT_RULE.peak_fraction,
) -> DataFrame:
    """Label the stored telemetry, fetch each labeled day's forecast, and classify the days.

    The two stages that scan the large tables are saved as `labels` and `forecasts`. A rerun with
    the same output folder resumes after the last completed stage.
    """
    tables = FleetTables(spark, data_dir)
    output = OutputFolder(spark, output_dir, "classify")
    rule = LabelRule(
        first_day, end_day, HourWindow(first_hour, last_hour), peak_fraction
    )
    output.pin_settings(
        "stages",
        data_dir=tables.data_dir,
        site_ids=site_ids and sorted(site_ids),
        rule=rule,
    )

    def compute_labels() -> DataFrame:
        return labels.by_peak_fraction(filter_sites(tables.telemetry, site_ids), rule)

    day_labels = output.stage("labels", compute_labels)

    def fetch_forecasts() -> DataFrame:
        day_forecasts = forecasts.get_forecasts_for_days(
            day_labels, filter_sites(tables.forecasts, site_ids)
        )
        return day_forecasts.select(*SITE_DAY_KEY, "valid_time", *MEASURES)

    table = training.join_labels(
        weather.features_by_valid_day(output.stage("forecasts", fetch_forecasts)),
        day_labels,
    )
    return _train_with_random_split(table, output)


def classify_days_by_temperature(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    labeler: datasets.Labeler = "position",
) -> DataFrame:
    """Classify days labeled by temperature: manual entries matched by `position`, or observations matched by `date`.

    The `peak` labeler uses generation instead, for comparison.
    """
    table = datasets.build_same_day_training(FleetTables(spark, data_dir), labeler)
    return _train_with_random_split(table, OutputFolder(spark, output_dir, "classify"))


def classify_days_weather_only(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_fraction: float = training.CHRONOLOGICAL_TEST_FRACTION,
    labeler: datasets.Labeler = "peak",
    first_hour: int = DEFAULT_RULE.midday.first,
    last_hour: int = DEFAULT_RULE.midday.last,
    peak_fraction: float = DEFAULT_RULE.peak_fraction,
) -> DataFrame:
    """Predict high and low days using only the previous day's forecast, and test on each site's latest days.

    The test set is held out from fitting both the scaler and the model.
    """
    rule = LabelRule(
        midday=HourWindow(first_hour, last_hour), peak_fraction=peak_fraction
    )
    table = datasets.build_day_ahead_training(
        FleetTables(spark, data_dir), labeler, rule
    )
    output = OutputFolder(spark, output_dir, "classify")
    return train_and_report(
        table, partial(training.split_by_date, test_fraction), output, scale_on=[TRAIN]
    )


def classify_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the `same_day` and `weather_only` setups in separate output folders, and return both test reports."""
    output = OutputFolder(spark, output_dir, "classify")
    reports = []
    for setup, job in {
        "same_day": classify_days_from_stores,
        "weather_only": classify_days_weather_only,
    }.items():
        job(spark, data_dir, output.path(setup))
        reports.append(
            spark.read.parquet(output.path(f"{setup}/report")).select(
                F.lit(setup).alias("setup"), "*"
            )
        )
    same_day_report, weather_only_report = reports
    return same_day_report.unionByName(weather_only_report)
