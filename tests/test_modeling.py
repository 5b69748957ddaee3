"""Test validation jobs against an independent solver, and models with no exact reference on holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from heliomark.models import calibration, linear, neural, shapes, validation
from heliomark.models.logistic import Trainer
from heliomark.operators import training
from heliomark.operators.training import TARGET
from heliomark.operators.weather import WEATHER_FEATURES
from heliomark.plans import datasets, modeling, scoring
from heliomark.schemas import SITE_DAY_KEY
from heliomark.sources.tables import FleetTables
from tests import checks
from tests.checks import (
    assert_same_rows,
    run_reference_query,
    compute_reference_probabilities,
    collect_sorted_rows,
)
from tests.fleets import DEAD

SAME_DAY_FEATURES = [*WEATHER_FEATURES, "mean_mid_day"]


def get_complete_days(df):
    return df.toPandas().dropna().sort_values(SITE_DAY_KEY).reset_index(drop=True)


@pytest.fixture(scope="module")
def same_day(spark, awkward_dir):
    return get_complete_days(
        datasets.build_same_day_training(FleetTables(spark, awkward_dir))
    )


@pytest.fixture(scope="module")
def day_ahead(spark, awkward_dir):
    return get_complete_days(
        datasets.build_day_ahead_training(FleetTables(spark, awkward_dir))
    )


def get_chronological_train_mask(days_pdf):
    site_groups = days_pdf.groupby("site_id")
    return (
        site_groups.cumcount() < 85 * site_groups.date.transform("size") // 100
    ).to_numpy()


def expected_holdout_scores(days_pdf, probability, train_mask, test_mask):
    actual = days_pdf[TARGET].to_numpy()[test_mask]
    probability = probability[test_mask]
    scores = np.mean((probability > 0.5) == actual), np.mean(
        (probability - actual) ** 2
    )
    return pytest.approx(
        (
            train_mask.sum(),
            test_mask.sum(),
            *((None, None) if np.isnan(scores[1]) else scores),
        ),
        abs=1e-4,
    )


def make_synthetic_training_data(spark, n_days=240):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        {
            "site_id": np.arange(n_days) % 3,
            "date": pd.date_range("2022-06-01", periods=n_days).date,
        }
    )
    pdf["sun"], pdf["noise"], pdf["flat"] = (
        rng.normal(400, 150, n_days),
        rng.normal(size=n_days),
        0.1,
    )
    pdf["glare"] = pdf.sun + rng.normal(0, 40, n_days)
    pdf[TARGET] = (pdf.sun + rng.normal(0, 90, n_days) > 480).astype(float)
    return pdf, spark.createDataFrame(pdf), ["sun", "noise", "flat", "glare"]


def test_logistic_fit_matches_mllib(spark):
    days_pdf, days_df, feature_cols = make_synthetic_training_data(spark)
    model = Trainer(days_df, feature_cols, "site_id").fit_one([0, 1, 2])
    vectors_df = model.scaling.apply(days_df).withColumn(
        "features", array_to_vector(training.feature_array(feature_cols))
    )
    estimator = LogisticRegression(
        labelCol=TARGET, regParam=1 / len(days_pdf), standardization=False, tol=1e-10
    )
    mllib_model = estimator.fit(vectors_df.coalesce(1))
    assert model.descent.coefficients == pytest.approx(
        [*mllib_model.coefficients, mllib_model.intercept], abs=1e-5
    )


def test_coefficients_minimize_logistic_objective(spark, awkward_dir, same_day):
    result = (
        modeling.logistic_coefficients(spark, awkward_dir)
        .toPandas()
        .set_index("feature")
    )
    values = same_day[SAME_DAY_FEATURES].to_numpy()
    labels = same_day[TARGET].to_numpy()
    terms = result.loc[SAME_DAY_FEATURES]
    scaled = checks.standardize(values, values)
    assert (
        values - terms.center.to_numpy()
    ) / terms.spread.to_numpy() == pytest.approx(scaled)
    objective = checks.logistic_objective(
        scaled, labels, result.coefficient[[*SAME_DAY_FEATURES, "intercept"]].to_numpy()
    )
    assert objective <= checks.logistic_objective(
        scaled, labels, checks.minimize_logistic(scaled, labels)
    ) * (1 + 1e-9)


def test_per_site_brier_scores_match_reference(spark, awkward_dir, same_day):
    probability = compute_reference_probabilities(
        same_day, SAME_DAY_FEATURES, slice(None)
    )
    expected_brier = (
        ((probability - same_day[TARGET]) ** 2).groupby(same_day.site_id).mean()
    )
    actual_brier = dict(
        collect_sorted_rows(
            modeling.logistic_fit(spark, awkward_dir), "site_id", "brier"
        )
    )
    assert actual_brier == pytest.approx(expected_brier.to_dict(), abs=1e-5)


def test_elastic_net_search_matches_individual_fits(spark):
    days_pdf, days_df, feature_cols = make_synthetic_training_data(spark)
    search = validation.search_elastic_net(
        days_df, l1_percents=[90, 10], c_values=[0.05, 1.0, 1e4]
    )
    fold_by_date = dict(
        collect_sorted_rows(
            days_df.withColumn("fold", training.stratified_fold()), "date", "fold"
        )
    )
    fold = days_pdf.date.map(fold_by_date).to_numpy()
    labels = days_pdf[TARGET].to_numpy()
    scaled = checks.standardize(
        days_pdf[feature_cols].to_numpy(), days_pdf[feature_cols].to_numpy()
    )
    weights = 0.5 / np.where(labels == 1, labels.mean(), 1 - labels.mean())

    def fit(params, train_mask):
        l1_ratio = params.l1_percent / 100
        return checks.minimize_logistic(
            scaled[train_mask],
            labels[train_mask],
            weights[train_mask],
            l1_ratio / params.c,
            (1 - l1_ratio) / params.c,
        )

    cv_results = search.scores.collect()
    assert len(cv_results) == 6
    for row in cv_results:
        correct = [
            (checks.predict_probabilities(scaled, fit(row, fold != k)) > 0.5) == labels
            for k in range(4)
        ]
        assert row.mean_accuracy == pytest.approx(
            np.mean([correct[k][fold == k].mean() for k in range(4)])
        )
    best = min(
        cv_results, key=lambda row: (-row.mean_accuracy, row.l1_percent, row.c_step)
    )
    assert [row for row in cv_results if row.chosen] == [best]
    model = search.model.first()
    assert [*(term.weight for term in model.terms), model.intercept] == pytest.approx(
        fit(best, slice(None)), abs=1e-4
    )


def test_elastic_net_search_requires_both_classes_in_every_fold(spark):
    _, days_df, _ = make_synthetic_training_data(spark, n_days=12)
    search = validation.search_elastic_net(days_df)
    assert search.scores.isEmpty() and search.model.isEmpty()


def test_elastic_net_job_searches_full_grid_and_saves_best_model(
    spark, awkward_dir, output_dir
):
    cv_results = modeling.elastic_net_cv(spark, awkward_dir, output_dir).toPandas()
    assert (len(cv_results), cv_results.c.min(), cv_results.c.max()) == pytest.approx(
        (30, 1e-4, 1e4)
    )
    (best,) = cv_results[cv_results.chosen].itertuples()
    saved_params = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/coefficients"), "l1_percent", "c"
    )
    assert saved_params == [(best.l1_percent, best.c)] * 64


def test_monthly_backtest_trains_on_earlier_months_only(spark, awkward_dir, day_ahead):
    months = np.array([day.replace(day=1) for day in day_ahead.date])
    result = {
        month: tuple(scores)
        for month, *scores in modeling.monthly_backtest(spark, awkward_dir).collect()
    }
    assert set(result) == set(months)
    for month, scores in result.items():
        probability = compute_reference_probabilities(
            day_ahead, WEATHER_FEATURES, months < month
        )
        assert scores == expected_holdout_scores(
            day_ahead, probability, months < month, months == month
        )


def test_site_holdout_excludes_test_site_from_training(spark, awkward_dir, day_ahead):
    folds = (day_ahead.site_id.rank(method="dense").to_numpy() - 1) % 4
    result = modeling.new_site_holdout(spark, awkward_dir).collect()
    assert {(row.site_id, row.fold) for row in result} == set(
        zip(day_ahead.site_id, folds, strict=True)
    )
    for site_id, fold, *scores in result:
        train_mask = folds != fold
        test_mask = day_ahead.site_id.to_numpy() == site_id
        probability = compute_reference_probabilities(
            day_ahead, WEATHER_FEATURES, train_mask
        )
        assert scores == expected_holdout_scores(
            day_ahead, probability, train_mask, test_mask
        )


def test_feature_sets_are_fitted_independently(spark, awkward_dir, same_day, day_ahead):
    variants = {
        "with_generation": (same_day, SAME_DAY_FEATURES),
        "weather_only": (same_day, WEATHER_FEATURES),
        "winter_only": (
            same_day[same_day.date.between(*modeling.WINTER_DATE_RANGE)],
            SAME_DAY_FEATURES,
        ),
        "day_ahead": (day_ahead, WEATHER_FEATURES),
    }
    result = {
        name: tuple(scores)
        for name, *scores in modeling.feature_set_comparison(
            spark, awkward_dir
        ).collect()
    }
    assert set(result) == set(variants)
    for name, (pdf, features) in variants.items():
        train_mask = get_chronological_train_mask(pdf)
        assert result[name] == expected_holdout_scores(
            pdf,
            compute_reference_probabilities(pdf, features, train_mask),
            train_mask,
            ~train_mask,
        )


def test_per_site_classifiers_match_reference_and_report_sites_without_model(
    spark, awkward_dir, output_dir, day_ahead
):
    result = (
        modeling.per_site_classifiers(spark, awkward_dir, output_dir)
        .toPandas()
        .sort_values(SITE_DAY_KEY)
    )
    site_groups = day_ahead.groupby("site_id")
    expected = [
        compute_reference_probabilities(
            pdf, WEATHER_FEATURES, get_chronological_train_mask(pdf)
        )
        for _, pdf in site_groups
    ]
    assert list(result.probability) == pytest.approx(
        np.concatenate(expected), abs=1e-4, nan_ok=True
    )
    sites_without_model = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/sites_without_model"), "site_id"
    )
    assert DEAD in sites_without_model
    assert sites_without_model == sorted(set(result.site_id[result.probability.isna()]))


def test_neural_classifier_is_comparable_to_logistic_baseline_on_holdout(
    spark, sample_dir, output_dir
):
    days_pdf = get_complete_days(
        datasets.build_day_ahead_training(FleetTables(spark, sample_dir))
    )
    train_mask = get_chronological_train_mask(days_pdf)
    result = (
        modeling.weather_neural_classifier(spark, sample_dir, output_dir)
        .toPandas()
        .sort_values(SITE_DAY_KEY)
    )
    assert list(result.split == "train") == list(train_mask)
    logistic_correct = (
        compute_reference_probabilities(days_pdf, WEATHER_FEATURES, train_mask) > 0.5
    ) == days_pdf[TARGET]
    assert (
        np.mean((result.predicted == result.actual).to_numpy()[~train_mask])
        >= logistic_correct[~train_mask].mean() - 0.08
    )

    rescored_df = neural.predict(
        spark.createDataFrame(days_pdf), PipelineModel.load(f"{output_dir}/model")
    )
    assert list(
        rescored_df.toPandas().sort_values(SITE_DAY_KEY).probability
    ) == pytest.approx(list(result.probability))


def test_regression_outperforms_mean_baseline_on_holdout(spark, sample_dir):
    result = (
        modeling.midday_generation_regression(spark, sample_dir)
        .toPandas()
        .sort_values(SITE_DAY_KEY)
    )
    train_mask = get_chronological_train_mask(result)
    assert list(result.split == "train") == list(train_mask)
    assert (
        result.predicted.between(0, 100).all() and result.actual.between(0, 100).all()
    )
    holdout = result[~train_mask]
    baseline_mae = (result.actual[train_mask].mean() - holdout.actual).abs().mean()
    assert (holdout.predicted - holdout.actual).abs().mean() <= 0.7 * baseline_mae


def test_shape_clusters_are_compact_ordered_and_converged(spark, sample_dir):
    hourly = checks.run_sql(
        sample_dir,
        """
        SELECT site_id, dates::DATE AS date, hour(dates) AS hour, avg(pv_1 + pv_2 + shed_pv) / max(capacity_w) AS level
        FROM telemetry JOIN sites USING (site_id)
        WHERE NOT isnan(pv_1 + pv_2 + shed_pv + capacity_w) AND capacity_w > 0 AND hour(dates) BETWEEN 7 AND 18
        GROUP BY ALL
        """,
    )
    curves = (
        hourly.to_pandas()
        .pivot(index=SITE_DAY_KEY, columns="hour", values="level")
        .dropna()
        .clip(0, 1)
    )
    result = (
        modeling.daily_shape_clusters(spark, sample_dir)
        .toPandas()
        .set_index(SITE_DAY_KEY)
        .sort_index()
    )
    assert list(result.index) == list(curves.index)
    assert list(result.mean_level) == pytest.approx(list(curves.mean(axis="columns")))
    assert list(result.groupby("cluster").mean_level.mean().sort_values().index) == [
        0,
        1,
        2,
        3,
    ]

    distances = np.linalg.norm(
        curves.to_numpy()[:, None] - curves.groupby(result.cluster).mean().to_numpy(),
        axis=2,
    )
    assert list(result.distance) == pytest.approx(
        distances[np.arange(len(result)), result.cluster]
    )
    assert np.mean(distances.argmin(axis=1) == result.cluster) >= 0.98
    quartile = pd.qcut(result.mean_level.rank(method="first"), 4, labels=False)
    quartile_residuals = (
        curves - curves.groupby(quartile).transform("mean")
    ).to_numpy()
    assert (result.distance**2).sum() <= 1.05 * (quartile_residuals**2).sum()


@pytest.mark.parametrize("levels", [[0.0, 1e-4, 2e-4, 1.0], [0.2, 0.7], [0.5]])
def test_few_distinct_shapes_get_separate_clusters_regardless_of_frequency(
    spark, levels
):
    level = F.coalesce(F.get(F.lit(levels), F.col("id").cast("int")), F.lit(levels[0]))
    shapes_df = spark.range(300).select(
        F.col("id").alias("site_id"),
        F.expr("DATE '2022-06-01' AS date"),
        F.array(level, level).alias("shape"),
        level.alias("mean_level"),
    )
    result = shapes.cluster(shapes_df).collect()
    assert {(row.cluster, row.mean_level) for row in result} == set(enumerate(levels))
    assert max(row.distance for row in result) < 1e-9


def assert_minimizes_elastic_net_objective(model, days_pdf, features):
    """Assert that the saved model meets the optimality conditions of its class-balanced elastic-net objective."""
    values = days_pdf[list(features)].to_numpy()
    labels = days_pdf[TARGET].to_numpy()
    scaled = checks.standardize(values, values)
    weights = np.array([term.weight for term in model.terms])
    sample_weights = 0.5 / np.where(labels == 1, labels.mean(), 1 - labels.mean())
    errors = sample_weights * (
        checks.predict_probabilities(scaled, np.append(weights, model.intercept))
        - labels
    )
    l1 = model.l1_percent / 100 / model.c
    l2 = (1 - model.l1_percent / 100) / model.c
    gradient = errors @ scaled + l2 * weights
    kkt_violations = np.where(
        weights == 0, np.abs(gradient) - l1, np.abs(gradient + l1 * np.sign(weights))
    )
    assert max(kkt_violations.max(), abs(errors.sum())) < 1e-3


def test_model_coefficients_match_tuned_model(spark, awkward_dir, same_day, output_dir):
    coefficients_df = modeling.model_coefficients(spark, awkward_dir, output_dir)
    model = spark.read.parquet(f"{output_dir}/model").first()
    weights = {term.feature: term.weight for term in model.terms}
    assert dict(
        collect_sorted_rows(coefficients_df, "feature", "coefficient")
    ) == weights | {"intercept": model.intercept}
    assert set(collect_sorted_rows(coefficients_df, "l1_percent", "c")) == {
        (model.l1_percent, model.c)
    }
    assert_minimizes_elastic_net_objective(model, same_day, SAME_DAY_FEATURES)


def test_published_model_is_tuned_on_earliest_days_and_reproduces_predictions(
    spark, awkward_dir, day_ahead, output_dir
):
    predictions_df = modeling.tune_and_publish_model(
        spark, awkward_dir, output_dir, training_days=40
    )
    train_mask = day_ahead.groupby("site_id").cumcount() < 40
    assert [
        split == "train"
        for *_, split in collect_sorted_rows(predictions_df, *SITE_DAY_KEY, "split")
    ] == list(train_mask)
    best_params = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/settings").where("chosen"),
        "l1_percent",
        "c_step",
    )
    assert set(collect_sorted_rows(predictions_df, "l1_percent", "c_step")) == set(
        best_params
    )
    assert_minimizes_elastic_net_objective(
        spark.read.parquet(f"{output_dir}/model").first(),
        day_ahead[train_mask],
        WEATHER_FEATURES,
    )
    rescored_df = scoring.actual_vs_predicted(
        spark, awkward_dir, models_dir=f"{output_dir}/model"
    )
    assert_same_rows(
        rescored_df.drop("model_id", "outcome"),
        predictions_df.drop("split", "l1_percent", "c_step"),
    )

    untuned_df = modeling.tune_and_publish_model(spark, awkward_dir, training_days=2)
    assert set(
        collect_sorted_rows(
            untuned_df, "l1_percent", "c_step", "probability", "predicted"
        )
    ) == {(None,) * 4}


def test_principal_components_match_svd(
    spark, awkward_dir, make_fleet, output_dir, monkeypatch
):
    result_df = modeling.weather_principal_components(spark, awkward_dir, output_dir)
    values = get_complete_days(
        datasets.build_day_ahead_weather(FleetTables(spark, awkward_dir))
    )[list(WEATHER_FEATURES)]
    u, singular_values, _ = np.linalg.svd(
        checks.standardize(values.to_numpy(), values.to_numpy()), full_matrices=False
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    n_components = 1 + (np.cumsum(variance_ratios) < 0.95).sum()
    assert sorted(
        set(collect_sorted_rows(result_df, "variance_share")), reverse=True
    ) == pytest.approx(variance_ratios[:n_components])
    scores = (
        result_df.toPandas()
        .pivot(index=SITE_DAY_KEY, columns="component", values="score")
        .sort_index()
        .to_numpy()
    )
    expected = (u * singular_values)[:, :n_components]
    assert scores == pytest.approx(
        expected * np.sign((scores * expected).sum(axis=0)), abs=1e-6
    )

    monkeypatch.setattr(linear, "TERMS_PER_PARCEL", 300)
    assert_same_rows(
        modeling.project_weather(spark, awkward_dir, f"{output_dir}/projection"),
        result_df,
    )
    assert modeling.weather_principal_components(spark, make_fleet()).isEmpty()


def test_calibration_pools_violators_across_bins_and_does_not_interpolate(spark):
    def make_df(*rows):
        return spark.createDataFrame(
            rows, "model_id long, probability double, actual double"
        )

    train_df = make_df(
        (1, 0.2, 1.0),
        (1, 0.3, 0.0),
        (1, 0.4, 0.0),
        (1, 0.6, 0.0),
        (1, 0.6 + 1e-12, 1.0),
        (1, 0.9, 1.0),
    )
    test_df = make_df(
        *((1, probability, 0.0) for probability in (0.0, 0.5999, 0.6, 0.8999, 1.0)),
        (2, 0.5, 0.0),
    )
    result_df = calibration.apply_calibration(
        test_df, calibration.fit_calibration_curves(train_df)
    )
    calibrated = [
        value
        for *_, value in collect_sorted_rows(
            result_df, "model_id", "probability", "calibrated"
        )
    ]
    assert calibrated == [1 / 3, 1 / 3, 0.5, 0.5, 1, None]


def test_calibrated_values_match_isotonic_fit_on_training_split(spark, awkward_dir):
    result_df = scoring.calibrate_saved_models(spark, awkward_dir)
    expected_scores = run_reference_query(
        awkward_dir, "actual_vs_predicted"
    ).drop_columns(["predicted", "outcome"])
    assert_same_rows(result_df.drop("split", "calibrated"), expected_scores)
    for _, days_pdf in (
        result_df.toPandas().sort_values(SITE_DAY_KEY).groupby("model_id")
    ):
        assert list(days_pdf.split == "train") == list(
            get_chronological_train_mask(days_pdf)
        )
        points = days_pdf[days_pdf.split == "train"].groupby(
            days_pdf.probability.round(9)
        )
        cum_pos, cum_n = (
            np.append(0, np.cumsum(totals))
            for totals in (points.actual.sum(), points.size())
        )
        # Max-min formula: the isotonic fit at point k is the max over i <= k of the min over j >= k of mean(y[i..j]).
        expected = [
            (
                (cum_pos[k + 1 :] - cum_pos[: k + 1, None])
                / (cum_n[k + 1 :] - cum_n[: k + 1, None])
            )
            .min(axis=1)
            .max()
            for k in range(points.ngroups)
        ]
        assert list(points.calibrated.max()) == pytest.approx(expected)
