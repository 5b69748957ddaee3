"""Day-ahead scoring with saved linear models, and evaluation of those models against the labels.

Models are loaded from the `saved_models` table or from `models_dir`, such as the `model` directory
written by `classify_days_weather_only`.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from heliomark.models import calibration, linear
from heliomark.operators import labels, metrics, training
from heliomark.operators.weather import WEATHER_FEATURES
from heliomark.plans import datasets
from heliomark.schemas import SITE_DAY_KEY
from heliomark.session import checkpoint_table
from heliomark.sources.outputs import OutputFolder
from heliomark.sources.tables import FleetTables
from heliomark.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

MODEL_KEY = ["model_id"]


def _load_models(tables: FleetTables, models_dir: str | None) -> DataFrame:
    return tables.spark.read.parquet(models_dir) if models_dir else tables.saved_models


def _score_labeled_days(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> DataFrame:
    tables = FleetTables(spark, data_dir)
    scores = linear.predict_all(
        datasets.build_day_ahead_weather(tables),
        _load_models(tables, models_dir),
        WEATHER_FEATURES,
    )
    return metrics.with_actuals(scores, labels.by_peak_fraction(tables.telemetry))


def score_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
) -> DataFrame:
    """Score each site-day that has a day-ahead forecast with every model, and upsert the results into `scores`.

    A rerun overwrites rows with the same model, site and date and preserves the rest. Model terms
    that match no known feature are written to `unknown_terms`. Returns the stored scores.
    """
    tables = FleetTables(spark, data_dir)
    output = OutputFolder(spark, output_dir, "scores")
    models = _load_models(tables, models_dir)
    if n_unknown := output.write(
        "unknown_terms", linear.unknown_terms(models, WEATHER_FEATURES)
    ).count():
        log.info(
            "%d model terms name no known feature; see %s",
            n_unknown,
            output.path("unknown_terms"),
        )
    scores = linear.predict_all(
        datasets.build_day_ahead_weather(tables), models, WEATHER_FEATURES
    )
    scores_table = VersionedTable(
        output, "scores", "date", key=[*MODEL_KEY, *SITE_DAY_KEY]
    )
    scores_table.upsert(scores)
    return scores_table.read()


def actual_vs_predicted(
    spark: SparkSession, data_dir: str, *, models_dir: str | None = None
) -> DataFrame:
    """Return the actual class, prediction and confusion-matrix outcome for each model and labeled day."""
    days = _score_labeled_days(spark, data_dir, models_dir)
    return days.select(
        *MODEL_KEY, *SITE_DAY_KEY, "actual", "probability", "predicted", "outcome"
    )


def classification_report(
    spark: SparkSession, data_dir: str, *, models_dir: str | None = None
) -> DataFrame:
    """Report each model's per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    return metrics.build_classification_report(
        _score_labeled_days(spark, data_dir, models_dir), MODEL_KEY
    )


def decision_threshold_sweep(
    spark: SparkSession, data_dir: str, *, models_dir: str | None = None
) -> DataFrame:
    """Evaluate each model across decision thresholds and flag the threshold with the best F1."""
    return metrics.sweep_thresholds(
        _score_labeled_days(spark, data_dir, models_dir), MODEL_KEY
    )


def model_scorecard(
    spark: SparkSession, data_dir: str, *, models_dir: str | None = None
) -> DataFrame:
    """Report each model's ROC AUC and Brier score, and compare it with a previous-day persistence baseline."""
    return metrics.build_scorecard(
        _score_labeled_days(spark, data_dir, models_dir), MODEL_KEY
    )


def calibrate_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
    test_fraction: float = training.CHRONOLOGICAL_TEST_FRACTION,
) -> DataFrame:
    """Calibrate each model's probabilities against the observed frequency of high days.

    Fits one isotonic step function per model on each site's earlier days and writes it to `curves`.
    Returns all days, including the test split, with the calibrated probability from the saved curve.
    """
    days = actual_vs_predicted(spark, data_dir, models_dir=models_dir)
    split = training.split_by_date(test_fraction, per=[*MODEL_KEY, "site_id"])
    days = checkpoint_table(
        days.select(
            *MODEL_KEY, *SITE_DAY_KEY, split.alias("split"), "actual", "probability"
        )
    )
    curves = calibration.fit_calibration_curves(days.filter(training.is_training()))
    return calibration.apply_calibration(
        days, OutputFolder(spark, output_dir, "calibration").write("curves", curves)
    )
