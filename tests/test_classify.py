"""Test the main classification jobs against an independent reference solver."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from heliomark.operators import training
from heliomark.operators.training import TARGET
from heliomark.plans import classify, datasets, features, labeling, scoring
from heliomark.schemas import SITE_DAY_KEY
from heliomark.sources.csv_files import assign_site_ids
from heliomark.sources.outputs import OutputFolder, SettingsMismatch
from heliomark.sources.tables import FleetTables
from tests.checks import (
    assert_same_rows,
    compute_reference_probabilities,
    collect_sorted_rows,
)
from tests.fleets import BUSY, DEAD


def validate_run_outputs(
    spark, output_dir, predictions, training_df, training_percent, scaled_on_training
):
    """Validate a run's predictions, summary and report, and return the training rows joined with their predictions."""
    feature_cols = training.feature_names(training_df)
    all_days = training_df.toPandas()
    days = all_days.dropna().merge(
        predictions.toPandas(), on=SITE_DAY_KEY, how="outer", validate="one_to_one"
    )
    is_train = (days.split == "train").to_numpy()
    assert list(days.actual) == list(days[TARGET])
    for _, site_days in days.groupby("site_id"):
        assert (
            sum(site_days.split == "train") == training_percent * len(site_days) // 100
        )
    expected = compute_reference_probabilities(
        days,
        feature_cols,
        is_train,
        scale_by=is_train if scaled_on_training else slice(None),
    )
    assert list(days.probability) == pytest.approx(expected, abs=1e-4)
    assert list(days.predicted) == list(days.probability > 0.5)

    summary = spark.read.parquet(f"{output_dir}/summary").first()
    assert tuple(summary) == (
        len(all_days),
        len(all_days) - len(days),
        is_train.sum(),
        (~is_train).sum(),
    )
    accuracy = (
        spark.read.parquet(f"{output_dir}/report").where("entry = 'accuracy'").first()
    )
    is_correct = (days.predicted == days.actual)[~is_train]
    assert (accuracy.f1, accuracy.support) == pytest.approx(
        (is_correct.mean(), len(is_correct))
    )
    return days


def test_classify_from_csv_matches_reference(spark, sample_dir, output_dir):
    predictions = classify.classify_days_from_csv(spark, sample_dir, output_dir)
    training_df = features.training_table_from_csv(spark, sample_dir, wide=True)
    assert len(training_df.columns) == 66
    validate_run_outputs(
        spark, output_dir, predictions, training_df, 75, scaled_on_training=False
    )


def test_classify_by_temperature_matches_reference(spark, awkward_dir, output_dir):
    predictions = classify.classify_days_by_temperature(spark, awkward_dir, output_dir)
    weather_df = datasets.build_same_day_weather(FleetTables(spark, awkward_dir))
    training_df = training.join_labels(
        weather_df, labeling.label_by_temperature_position(spark, awkward_dir)
    )
    assert len(training.feature_names(training_df)) == 64
    validate_run_outputs(
        spark, output_dir, predictions, training_df, 75, scaled_on_training=False
    )


@pytest.fixture(scope="module")
def both_setups(spark, awkward_dir, tmp_path_factory):
    setups_dir = tmp_path_factory.mktemp("setups")
    reports = classify.classify_days(spark, awkward_dir, setups_dir)
    assert collect_sorted_rows(reports.where("entry = 'accuracy'"), "setup") == [
        "same_day",
        "weather_only",
    ]
    return setups_dir


def test_classify_from_stores_reuses_saved_stages(spark, awkward_dir, both_setups):
    output_dir = both_setups / "same_day"
    initial_predictions = spark.read.parquet(f"{output_dir}/predictions").toArrow()
    stage_files = {
        file
        for stage in ("labels", "forecasts")
        for file in Path(output_dir, stage).iterdir()
    }
    rerun_predictions = classify.classify_days_from_stores(
        spark, awkward_dir, output_dir
    )
    assert all(file.exists() for file in stage_files)
    assert_same_rows(rerun_predictions, initial_predictions)
    training_df = datasets.build_same_day_training(FleetTables(spark, awkward_dir))
    validate_run_outputs(
        spark, output_dir, rerun_predictions, training_df, 75, scaled_on_training=False
    )
    with pytest.raises(SettingsMismatch):
        classify.classify_days_from_stores(
            spark, awkward_dir, output_dir, site_ids=[BUSY]
        )


def test_weather_only_splits_chronologically_and_saved_model_reproduces_predictions(
    spark, awkward_dir, both_setups
):
    output_dir = both_setups / "weather_only"
    predictions = spark.read.parquet(f"{output_dir}/predictions")
    training_df = datasets.build_day_ahead_training(FleetTables(spark, awkward_dir))
    assert len(training_df.columns) == 65
    days = validate_run_outputs(
        spark, output_dir, predictions, training_df, 85, scaled_on_training=True
    )
    for _, site_days in days.sort_values("date").groupby("site_id"):
        assert list(site_days.split) == sorted(site_days.split, reverse=True)
    rescored = scoring.actual_vs_predicted(
        spark, awkward_dir, models_dir=f"{output_dir}/model"
    )
    assert_same_rows(rescored.drop("model_id", "outcome"), predictions.drop("split"))


def test_single_class_training_set_yields_null_predictions(
    spark, awkward_dir, output_dir
):
    predictions = classify.classify_days_from_stores(
        spark,
        awkward_dir,
        output_dir,
        site_ids=[DEAD],
        first_day=date(2022, 7, 27),
        end_day=date(2022, 8, 1),
    )
    actual = {
        (row.site_id, row.date.month, row.probability, row.predicted)
        for row in predictions.collect()
    }
    assert actual == {(DEAD, 7, None, None)}
    assert spark.read.parquet(f"{output_dir}/report").isEmpty()


def test_trains_separate_model_per_location(spark, sample_dir, make_fleet, output_dir):
    archives = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet")
        for name in ("telemetry_files", "forecast_files")
    }
    exports = {name: archive.to_pylist() for name, archive in archives.items()}
    no_location_files = [
        exports["telemetry_files"][0] | {"object_key": key}
        for key in ("a.csv", "top/a.csv", "top//a.csv")
    ]
    data_dir = make_fleet(
        **exports | {"telemetry_files": exports["telemetry_files"] + no_location_files}
    )
    predictions = classify.classify_new_locations(
        spark, data_dir, output_dir
    ).toPandas()

    path_col = F.format_string(
        "site_id=%s/%d.csv", F.split("object_key", "/")[1], "file_id"
    ).alias("path")
    site_file_dfs = (
        assign_site_ids(
            spark.createDataFrame(archive).select(path_col, "csv_text"), True
        )
        for archive in archives.values()
    )
    labeler = datasets.make_labeler("peak", None, classify.NEW_LOCATION_RULE)
    training_df = datasets.build_training_from_csv(
        *site_file_dfs, OutputFolder(spark, None, "test"), labeler
    )
    all_days = training_df.toPandas().rename(columns={"site_id": "location_id"})
    days = all_days.dropna().merge(
        predictions.drop(columns="mean_mid_day"), how="outer", validate="one_to_one"
    )
    assert list(days.actual) == list(days[TARGET])
    for _, location_days in days.groupby("location_id"):
        is_train = (location_days.split == "train").to_numpy()
        assert is_train.sum() == 3 * len(location_days) // 4
        expected = compute_reference_probabilities(
            location_days,
            training.feature_names(training_df),
            is_train,
            scale_by=slice(None),
        )
        assert list(location_days.probability) == pytest.approx(
            expected, abs=1e-4, nan_ok=True
        )

    summary = spark.read.parquet(f"{output_dir}/summary")
    modeled_ids = sorted(set(days.dropna().location_id))
    assert (
        modeled_ids
        and collect_sorted_rows(summary.where("has_model"), "location_id")
        == modeled_ids
    )
    assert sum(collect_sorted_rows(summary, "n_dropped")) == len(all_days) - len(days)
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{output_dir}/report").where("entry = 'accuracy'"),
            "location_id",
        )
        == modeled_ids
    )
    assert (
        spark.read.parquet(f"{output_dir}/telemetry_quarantine")
        .where("reason = 'no_location'")
        .count()
        == 3
    )
