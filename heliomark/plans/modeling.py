"""Classifier inspection, tuning and validation jobs, plus other models of site-day data."""

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomark.models import (
    components,
    linear,
    neural,
    per_site,
    regression,
    shapes,
    validation,
)
from heliomark.models.logistic import Model, Trainer
from heliomark.operators import labels, metrics, telemetry, training
from heliomark.operators.training import TARGET, TRAIN
from heliomark.operators.weather import WEATHER_FEATURES
from heliomark.plans import datasets
from heliomark.plans.classify import (
    PREDICTION_COLUMNS,
    predict_with_saved,
    write_predictions,
)
from heliomark.schemas import SITE_DAY_KEY
from heliomark.session import checkpoint_table, create_local_dataframe
from heliomark.sources.outputs import OutputFolder
from heliomark.sources.tables import FleetTables

log = logging.getLogger(__name__)

# Inclusive date range of the winter-only configuration.
WINTER_DATE_RANGE = (date(2022, 6, 1), date(2022, 8, 30))


def _fit_to_all_days(
    spark: SparkSession, data_dir: str
) -> tuple[Trainer, Model | None]:
    training_df = datasets.build_same_day_training(FleetTables(spark, data_dir))
    days = checkpoint_table(
        training.filter_complete_days(training_df).withColumn("split", F.lit(TRAIN))
    )
    trainer = Trainer(days, training.feature_names(training_df), "split")
    return trainer, trainer.fit_one([TRAIN])


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on all complete same-day training rows and return its scaling, weights and intercept."""
    _, model = _fit_to_all_days(spark, data_dir)
    return linear.coefficient_table(
        create_local_dataframe(
            spark, [model.as_row()] if model else [], linear.MODEL_SCHEMA
        )
    )


def logistic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-sample probability and predicted class per day for the `logistic_coefficients` model."""
    trainer, model = _fit_to_all_days(spark, data_dir)
    return trainer.predict({TRAIN: model} if model else {}).select(
        *SITE_DAY_KEY, "actual", "probability", "predicted"
    )


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-site in-sample accuracy and Brier score for the fleet-wide `logistic_coefficients` model."""
    return (
        logistic_predict(spark, data_dir)
        .groupBy("site_id")
        .agg(
            F.count("*").alias("n_days"),
            metrics.accuracy().alias("accuracy"),
            metrics.brier_score().alias("brier"),
        )
    )


def _publish_best_model(
    search: validation.GridSearch, output: OutputFolder
) -> DataFrame:
    """Write the best model and its hyperparameters in the `saved_models` format and return the stored table."""
    id_columns = F.lit(1).cast("long").alias("model_id"), F.lit(
        "tuned elastic net"
    ).alias("model_name")
    return output.write("model", search.model.select(*id_columns, "*"))


def _search_and_save(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    output = OutputFolder(spark, output_dir, "elastic-net")
    search = validation.search_elastic_net(
        datasets.build_same_day_training(FleetTables(spark, data_dir))
    )
    coefficients = linear.coefficient_table(
        _publish_best_model(search, output), "l1_percent", "c"
    )
    return search.scores, output.write("coefficients", coefficients)


def elastic_net_cv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run four-fold cross-validation on 30 class-balanced elastic-net configurations and return their accuracies.

    The best is refitted on all days and written to `model`, with its weights in `coefficients`.
    It requires same-day generation as a feature; use `tune_and_publish_model` for day-ahead scoring.
    """
    scores, _ = _search_and_save(spark, data_dir, output_dir)
    return scores


def model_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `elastic_net_cv` and return the best model's coefficients, which show the features it eliminates."""
    _, coefficients = _search_and_save(spark, data_dir, output_dir)
    return coefficients


def tune_and_publish_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    training_days: int = training.FIXED_TRAINING_DAYS,
) -> DataFrame:
    """Tune a weather-only elastic net on each site's first `training_days`, publish it, and predict all days.

    Writes each configuration's accuracy to `settings`, the refitted best model to `model` (loadable
    by `score_saved_models`), the `predictions`, and a `report` on the held-out later days. If a fold
    is missing a class, no model is fitted and the hyperparameters and predictions are null.
    """
    output = OutputFolder(spark, output_dir, "tuning")
    training_df = datasets.build_day_ahead_training(FleetTables(spark, data_dir))
    days = checkpoint_table(
        training.filter_complete_days(training_df).withColumn(
            "split", training.split_after(training_days)
        )
    )
    search = validation.search_elastic_net(
        days.filter(training.is_training()).drop("split")
    )
    output.write("settings", search.scores)
    scored = predict_with_saved(
        days, _publish_best_model(search, output), WEATHER_FEATURES
    )
    columns = [
        *SITE_DAY_KEY,
        "split",
        "actual",
        "l1_percent",
        "c_step",
        "probability",
        "predicted",
    ]
    return write_predictions(scored.select(*columns), output)


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining: score each month with a weather-only model trained on the preceding months."""
    return validation.backtest_by_month(
        datasets.build_day_ahead_training(FleetTables(spark, data_dir))
    )


def new_site_holdout(
    spark: SparkSession, data_dir: str, *, n_folds: int = training.N_FOLDS
) -> DataFrame:
    """Estimate classifier performance on unseen sites using cross-validation grouped by site."""
    return validation.cross_validate_by_site(
        datasets.build_day_ahead_training(FleetTables(spark, data_dir)), n_folds
    )


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the generation feature, a winter-only date range and weather alignment affect accuracy."""
    tables = FleetTables(spark, data_dir)
    day_labels = checkpoint_table(labels.by_peak_fraction(tables.telemetry))
    same_day = checkpoint_table(
        training.join_labels(datasets.build_same_day_weather(tables), day_labels)
    )
    return validation.compare_training_tables(
        {
            "with_generation": same_day,
            "weather_only": same_day.drop("mean_mid_day"),
            "winter_only": same_day.filter(F.col("date").between(*WINTER_DATE_RANGE)),
            "day_ahead": training.join_labels(
                datasets.build_day_ahead_weather(tables),
                day_labels.drop("mean_mid_day"),
            ),
        }
    )


def _split_day_ahead_days(
    spark: SparkSession, data_dir: str, test_fraction: float
) -> DataFrame:
    days = training.filter_complete_days(
        datasets.build_day_ahead_training(FleetTables(spark, data_dir))
    )
    return checkpoint_table(
        days.withColumn("split", training.split_by_date(test_fraction))
    )


def per_site_classifiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_fraction: float = training.CHRONOLOGICAL_TEST_FRACTION,
) -> DataFrame:
    """Train one weather-only classifier per site using a chronological split, and predict all days.

    Writes each site's scaling and weights to `models`. Sites whose training split is missing a
    class are listed in `sites_without_model`, and their predictions are null.
    """
    output = OutputFolder(spark, output_dir, "site-models")
    days = _split_day_ahead_days(spark, data_dir, test_fraction)
    fit_results = checkpoint_table(per_site.fit_site_models(days, WEATHER_FEATURES))
    has_model = F.col("intercept").isNotNull()
    models = output.write("models", fit_results.filter(has_model))
    skipped_sites = output.write(
        "sites_without_model",
        fit_results.filter(~has_model).select("site_id", "n_train"),
    )
    log.info(
        "%d sites got no model because their training days lack a class",
        skipped_sites.count(),
    )
    scored = linear.predict(days.join(models, "site_id", "left"), WEATHER_FEATURES)
    return scored.withColumnRenamed(TARGET, "actual").select(*PREDICTION_COLUMNS)


def weather_neural_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_fraction: float = training.CHRONOLOGICAL_TEST_FRACTION,
) -> DataFrame:
    """Train a small weather-only neural network using a per-site chronological split, and predict all days.

    The network and its scaling are saved to `model`, then reloaded to make the predictions.
    """
    days = _split_day_ahead_days(spark, data_dir, test_fraction)
    trainer = Trainer(days, WEATHER_FEATURES, "split")
    model = None
    if trainer.has_both_classes([TRAIN]):
        model_dir = OutputFolder(spark, output_dir, "neural-model").path("model")
        neural.fit(
            days.filter(training.is_training()), trainer.scaling([TRAIN])
        ).write().overwrite().save(model_dir)
        model = PipelineModel.load(model_dir)
    return (
        neural.predict(days, model)
        .withColumnRenamed(TARGET, "actual")
        .select(*PREDICTION_COLUMNS)
    )


def midday_generation_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    test_fraction: float = training.CHRONOLOGICAL_TEST_FRACTION,
) -> DataFrame:
    """Predict midday generation as a percentage of site capacity from the day-ahead forecast."""
    tables = FleetTables(spark, data_dir)
    targets = regression.capacity_percent(
        labels.by_peak_fraction(tables.telemetry), tables.sites
    )
    days = training.filter_complete_days(datasets.build_day_ahead_weather(tables)).join(
        targets, SITE_DAY_KEY
    )
    days = checkpoint_table(
        days.withColumn("split", training.split_by_date(test_fraction))
    )
    return regression.with_predicted_percent(days, WEATHER_FEATURES).select(
        *SITE_DAY_KEY, "split", "actual", "predicted"
    )


def daily_shape_clusters(
    spark: SparkSession, data_dir: str, *, n_clusters: int = shapes.N_CLUSTERS
) -> DataFrame:
    """Cluster site-days by the shape of their generation curve, giving a finer-grained label than high or low."""
    tables = FleetTables(spark, data_dir)
    return shapes.cluster(
        shapes.compute_day_shapes(
            telemetry.filter_complete_readings(tables.telemetry), tables.sites
        ),
        n_clusters,
    )


def _component_scores(days: DataFrame, projection: DataFrame) -> DataFrame:
    keys = ["component", "variance_share"]
    return linear.compute_linear_scores(
        days, projection, WEATHER_FEATURES, keys
    ).select(*SITE_DAY_KEY, *keys, "score")


def weather_principal_components(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    variance_kept: float = components.EXPLAINED_VARIANCE_THRESHOLD,
) -> DataFrame:
    """Reduce each complete day's 62 day-ahead features to a few uncorrelated components using PCA.

    The scaling and weights are written to `projection`, which `project_weather` applies to new days.
    """
    days = checkpoint_table(
        training.filter_complete_days(
            datasets.build_day_ahead_weather(FleetTables(spark, data_dir))
        )
    )
    projection = components.fit_pca(days, WEATHER_FEATURES, variance_kept)
    return _component_scores(
        days,
        OutputFolder(spark, output_dir, "components").write("projection", projection),
    )


def project_weather(
    spark: SparkSession, data_dir: str, projection_dir: str
) -> DataFrame:
    """Project each complete day onto the principal components saved by `weather_principal_components`."""
    days = training.filter_complete_days(
        datasets.build_day_ahead_weather(FleetTables(spark, data_dir))
    )
    return _component_scores(days, spark.read.parquet(str(projection_dir)))
