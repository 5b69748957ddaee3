"""Out-of-sample model evaluation: cross-validation, backtests and held-out sites.

Each function fits all of its models in shared passes over the data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched, cycle, product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomark.functions.times import month_start
from heliomark.models import linear, logistic
from heliomark.models.logistic import Model, Trainer
from heliomark.models.newton import NewtonSolver, Penalty
from heliomark.operators import metrics, training
from heliomark.operators.training import N_FOLDS, TARGET, TEST, TRAIN
from heliomark.schemas import SITE_DAY_KEY
from heliomark.session import checkpoint_table, create_local_dataframe, spread

# Elastic-net grid: L1 ratios in percent, and ten inverse regularization strengths from 0.0001 to 10,000.
L1_PERCENTS = (10, 50, 90)
C_VALUES = tuple(10 ** (8 * step / 9 - 4) for step in range(10))


def _metric_columns() -> list[Column]:
    return [metrics.accuracy().alias("accuracy"), metrics.brier_score().alias("brier")]


def _held_out_scores(
    trainer: Trainer, training_groups: Mapping, *keys: str
) -> DataFrame:
    """Score each group with a model trained on its `training_groups`, and aggregate the metrics by `keys`."""
    n_train = F.lit(None).cast("long")
    for test_group, train_groups in training_groups.items():
        n_train = F.when(
            F.col(trainer.group) == test_group, trainer.count(train_groups)
        ).otherwise(n_train)
    predictions = trainer.predict(trainer.fit_each(training_groups))
    return predictions.groupBy(*keys).agg(
        n_train.alias("n_train"), F.count("*").alias("n_test"), *_metric_columns()
    )


def backtest_by_month(table: DataFrame) -> DataFrame:
    """Compute accuracy and Brier score per month of a training table, training on all earlier months."""
    days = checkpoint_table(
        training.filter_complete_days(table).withColumn(
            "month_start", month_start("date")
        )
    )
    trainer = Trainer(days, training.feature_names(table), "month_start")
    train_months = {
        month: trainer.groups[:index] for index, month in enumerate(trainer.groups)
    }
    return _held_out_scores(trainer, train_months, "month_start")


def cross_validate_by_site(table: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Compute accuracy and Brier score per site of a training table, training on the sites in the other folds."""
    complete_days = checkpoint_table(training.filter_complete_days(table))
    days = checkpoint_table(
        complete_days.join(
            training.assign_site_folds(complete_days, n_folds), "site_id"
        )
    )
    trainer = Trainer(days, training.feature_names(table), "fold")
    train_folds = {
        fold: [other for other in trainer.groups if other != fold]
        for fold in trainer.groups
    }
    return _held_out_scores(trainer, train_folds, "site_id", "fold")


def compare_training_tables(
    variants: Mapping[str, DataFrame],
    test_fraction: float = training.CHRONOLOGICAL_TEST_FRACTION,
) -> DataFrame:
    """Compute accuracy and Brier score for each named training table, using a chronological split per site.

    Features missing from a table are filled with a constant, which has no effect on its model.
    """
    features = list(
        dict.fromkeys(
            name
            for table in variants.values()
            for name in training.feature_names(table)
        )
    )

    def prepare_variant(variant: str, table: DataFrame) -> DataFrame:
        existing_cols = set(table.columns)
        return (
            training.filter_complete_days(table)
            .selectExpr(
                *SITE_DAY_KEY,
                TARGET,
                *(
                    name if name in existing_cols else f"0D AS {name}"
                    for name in features
                ),
            )
            .withColumns(
                {
                    "variant": F.lit(variant),
                    "split": training.split_by_date(test_fraction),
                }
            )
        )

    combined = reduce(
        DataFrame.unionByName,
        (prepare_variant(*variant) for variant in variants.items()),
    )
    trainer = Trainer(
        checkpoint_table(
            combined.withColumn("part", F.concat_ws("/", "variant", "split"))
        ),
        features,
        "part",
    )
    models = trainer.fit_each(
        {f"{variant}/{TEST}": [f"{variant}/{TRAIN}"] for variant in variants}
    )
    split_sizes = (
        {
            "variant": name,
            "n_train": trainer.count([f"{name}/{TRAIN}"]),
            "n_test": trainer.count([f"{name}/{TEST}"]),
        }
        for name in variants
    )
    scores = (
        trainer.predict(models)
        .filter(~training.is_training())
        .groupBy("variant")
        .agg(*_metric_columns())
    )
    split_sizes_df = create_local_dataframe(
        combined.sparkSession, split_sizes, "variant string, n_train long, n_test long"
    )
    return split_sizes_df.join(scores, "variant", "left")


@dataclass(frozen=True)
class GridSearch:
    """Grid search results: `mean_accuracy` per grid point, and the `chosen` model refitted on all days as a one-row table."""

    scores: DataFrame
    model: DataFrame

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        scores: Sequence[dict] = (),
        model: Sequence[dict] = (),
    ) -> "GridSearch":
        return cls(
            create_local_dataframe(
                spark,
                scores,
                "l1_percent int, c_step int, c double, mean_accuracy double, chosen boolean",
            ),
            create_local_dataframe(
                spark,
                model,
                f"l1_percent int, c_step int, c double, {linear.MODEL_SCHEMA}",
            ),
        )


def search_elastic_net(
    table: DataFrame,
    l1_percents: Sequence[int] = L1_PERCENTS,
    c_values: Sequence[float] = C_VALUES,
    n_folds: int = N_FOLDS,
) -> GridSearch:
    """Grid search class-balanced elastic-net classifiers, cross-validating on stratified folds in date order.

    Selects the highest mean accuracy, breaking ties by lowest L1 ratio and then strongest
    regularization. If any fold lacks a class, no model is selected and both results are empty.
    """
    spark = table.sparkSession
    features = training.feature_names(table)
    folds = tuple(range(n_folds))
    with_folds = training.filter_complete_days(table).withColumn(
        "fold", training.stratified_fold(n_folds)
    )
    days = checkpoint_table(spread(with_folds, *SITE_DAY_KEY))
    trainer = Trainer(days, features, "fold")
    if not all(trainer.has_both_classes([fold]) for fold in folds):
        return GridSearch.of(spark)

    scaling = trainer.scaling(folds)
    param_grid = [
        {"l1_percent": percent, "c_step": step, "c": c}
        for percent, (step, c) in product(
            sorted(l1_percents), enumerate(sorted(c_values))
        )
    ]

    def build_model(
        params: dict, held_out_fold: int | None, start: np.ndarray | None = None
    ) -> Model:
        penalty = Penalty.elastic_net(
            len(features), params["c"], params["l1_percent"] / 100
        )
        return Model(
            tuple(fold for fold in folds if fold != held_out_fold),
            scaling,
            NewtonSolver(penalty, start),
        )

    with logistic.examples_of(
        training.with_balanced_weight(days), features, "fold", "weight"
    ) as examples:
        models = [build_model(params, fold) for params in param_grid for fold in folds]
        logistic.fit(examples, models)
        eval_models = [
            replace(model, groups=(fold,)) for model, fold in zip(models, cycle(folds))
        ]
        mean_scores = [
            sum(scores) / n_folds
            for scores in batched(
                logistic.compute_accuracies(examples, eval_models), n_folds
            )
        ]

        best_index = mean_scores.index(max(mean_scores))
        best_model = build_model(
            param_grid[best_index],
            held_out_fold=None,
            start=models[best_index * n_folds].descent.coefficients,
        )
        logistic.fit(examples, [best_model])
    scores = [
        params
        | {"mean_accuracy": float(mean_scores[index]), "chosen": index == best_index}
        for index, params in enumerate(param_grid)
    ]
    return GridSearch.of(spark, scores, [param_grid[best_index] | best_model.as_row()])
