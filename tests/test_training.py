"""Test train/test splits, class weights, scaling, correlations and metrics on small, hand-checkable datasets."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from heliomark.operators import correlation, metrics, training
from heliomark.operators.scaling import fit_scaling
from heliomark.operators.training import TARGET
from tests.checks import collect_sorted_rows


def days(spark, num_days):
    return spark.range(num_days).select(
        F.lit(1).alias("site_id"), F.expr("DATE '2022-06-01' + int(id) AS date"), "id"
    )


def test_split_by_date_avoids_floating_point_rounding_error(spark):
    split_df = days(spark, 90).withColumn("split", training.split_by_date(0.3))
    assert collect_sorted_rows(split_df.where(training.is_training()), "id") == list(
        range(63)
    )


def test_random_split_depends_on_seed_not_row_order_or_partitioning(spark):
    def get_test_ids(df, seed):
        return collect_sorted_rows(
            df.withColumn("split", training.random_split(seed=seed)).where(
                ~training.is_training()
            ),
            "id",
        )

    test_ids = get_test_ids(days(spark, 41), 42)
    assert len(test_ids) == 11
    assert (
        get_test_ids(days(spark, 41).orderBy(F.desc("id")).repartition(5), 42)
        == test_ids
    )
    assert get_test_ids(days(spark, 41), 43) != test_ids


@pytest.mark.parametrize(
    ("targets", "weights"), [([0, 1, 1, 1], [2, 2 / 3, 2 / 3, 2 / 3]), ([1, 1], [1, 1])]
)
def test_class_weights_balance_observed_classes(spark, targets, weights):
    weighted_df = training.with_balanced_weight(
        spark.createDataFrame(pd.DataFrame({TARGET: np.array(targets, float)}))
    )
    assert [
        weight for _, weight in collect_sorted_rows(weighted_df, TARGET, "weight")
    ] == pytest.approx(weights)


def test_scaling_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = spark.sql(
        "SELECT *, double(NULL) AS c FROM VALUES (1D, 0.1D), (2, 0.1), (3, 0.1), (NULL, NULL) AS t(a, b)"
    )
    scaled_rows = collect_sorted_rows(fit_scaling(df, "abc").apply(df), *"abc")
    max_z_score = 1.5**0.5
    assert scaled_rows == [
        (None,) * 3,
        (pytest.approx(-max_z_score), 0, None),
        (0, 0, None),
        (pytest.approx(max_z_score), 0, None),
    ]


def test_correlations_use_pairwise_complete_rows_and_are_numerically_stable(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=300)
    pdf = pd.DataFrame(
        {
            "a": base,
            "far": np.round(base + rng.normal(size=300), 1),
            "flat": 0.1,
            "none": np.nan,
        }
    )
    pdf["sparse"] = np.where(base > 0, rng.normal(size=300), np.nan)
    pdf["step"] = np.where(base > 0, 0.7, 0.2)
    df = spark.createDataFrame(pdf.assign(far=pdf.far + 1e9)).repartition(7)
    pairs = {
        (a, b): (n, r) for a, b, n, r in correlation.matrix(df, list(pdf)).collect()
    }
    assert len(pairs) == 21
    for (a, b), (n_rows, r) in pairs.items():
        complete_pdf = pdf[pdf[a].notna() & pdf[b].notna()]
        assert n_rows == len(complete_pdf)
        has_variance = min(complete_pdf[a].nunique(), complete_pdf[b].nunique()) > 1
        assert r == (
            pytest.approx(complete_pdf[a].corr(complete_pdf[b]), abs=1e-6)
            if has_variance
            else None
        )


def predictions(spark, actual, probability):
    pdf = pd.DataFrame(
        {"model_id": 1, "actual": np.array(actual, float), "probability": probability}
    )
    return spark.createDataFrame(pdf).withColumn(
        "predicted", metrics.predicted_class(F.col("probability"))
    )


def test_classification_report_matches_hand_computed_values(spark):
    report_df = metrics.build_classification_report(
        predictions(spark, [0, 0, 0, 1, 1], [0.5, 0.6, 0.7, 0.8, 0.9])
    )
    assert {entry: tuple(scores) for entry, *scores in report_df.collect()} == {
        "0": pytest.approx((1, 1 / 3, 0.5, 3)),
        "1": pytest.approx((0.5, 1, 2 / 3, 2)),
        "accuracy": (None, None, 0.6, 5),
        "macro avg": pytest.approx((0.75, 2 / 3, 7 / 12, 5)),
        "weighted avg": pytest.approx((0.8, 0.6, 17 / 30, 5)),
    }


def test_roc_auc_matches_brute_force_pairwise_comparison(spark):
    rng = np.random.default_rng(2)
    probability = rng.choice([0.0, 0.25, 0.25 + 1e-12, 0.25 + 1e-7, 0.9, 1.0], size=400)
    actual = rng.random(400) < probability * 0.8 + 0.1
    margins = np.subtract.outer(
        probability[actual].round(9), probability[~actual].round(9)
    )
    (auc,) = collect_sorted_rows(
        metrics.compute_roc_auc(predictions(spark, actual, probability), ["model_id"]),
        "auc",
    )
    assert auc == pytest.approx(np.mean(np.sign(margins) + 1) / 2)
