"""Distributed training of fleet-wide logistic regressions, with all models sharing each pass over the data.

The weather features are nearly collinear, so MLlib's L-BFGS needs hundreds of passes for each
fold, month or hyperparameter setting. Newton's method needs about ten. In each pass the executors
sum the loss, gradient and Hessian of every unconverged model, and only those sums are collected
to the driver.
"""

from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliomark.models import linear
from heliomark.models.newton import (
    NewtonSolver,
    Penalty,
    run_solvers,
    design_matrix,
    loss_terms,
)
from heliomark.operators.scaling import GroupMoments, Scaling
from heliomark.operators.training import TARGET, feature_array
from heliomark.session import cached, register_module_by_value, create_local_dataframe

register_module_by_value(__name__)

# Up to this many partial sums (about 33 KB each) are collected directly, which avoids a shuffle in each pass.
MAX_COLLECTED_SUMS = 256

# Maps a design matrix, labels, sample weights and model coefficients to a vector that is additive over rows.
Statistic = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True, eq=False)
class Model:
    """A logistic regression on the rows in `groups`. `fit` runs its solver, `descent`, to convergence."""

    groups: tuple
    scaling: Scaling
    descent: NewtonSolver

    def as_row(self) -> dict:
        scaling = self.scaling
        return linear.model_row(
            scaling.features, scaling.center, scaling.spread, self.descent.coefficients
        )


def _partition_sums(
    statistic: Statistic, training_sets: list[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for groups, center, spread, coefficients_by_model in training_sets:
            rows = batch.filter(
                pc.is_in(batch["group"], pa.array(groups, batch["group"].type))
            )
            if rows.num_rows:
                design = design_matrix(
                    rows["values"].flatten().to_numpy().reshape(rows.num_rows, -1),
                    center,
                    spread,
                )
                labels = rows["label"].to_numpy()
                weights = rows["weight"].to_numpy()
                for index, coefficients in coefficients_by_model.items():
                    sums[index] = sums.get(index, 0.0) + statistic(
                        design, labels, weights, coefficients
                    )
    if sums:
        yield pa.record_batch({"model": list(sums), "sums": list(sums.values())})


def _sum_over_examples(
    examples: DataFrame, statistic: Statistic, models: Mapping[int, Model]
) -> dict[int, np.ndarray]:
    """Sum `statistic` at each model's current coefficients over the rows in its groups, in a single pass."""
    # Group models by rows and scaling so that filtering and standardization run once per training set.
    by_training_set: dict[tuple[tuple, Scaling], dict[int, np.ndarray]] = {}
    for index, model in models.items():
        by_training_set.setdefault((model.groups, model.scaling), {})[
            index
        ] = model.descent.coefficients
    training_sets = [
        (groups, scaling.center, scaling.spread, coefs)
        for (groups, scaling), coefs in by_training_set.items()
    ]
    sums = examples.mapInArrow(
        partial(_partition_sums, statistic, training_sets),
        "model long, sums array<double>",
    )
    if len(models) * examples.rdd.getNumPartitions() > MAX_COLLECTED_SUMS:
        sums = sums.groupBy("model").agg(
            vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
        )
    collected, totals = sums.toArrow(), {}
    for index, partial_sum in zip(
        collected["model"].to_pylist(), collected["sums"].to_numpy(), strict=True
    ):
        totals[index] = totals.get(index, 0.0) + partial_sum
    return totals


@contextmanager
def examples_of(
    days: DataFrame, features: Sequence[str], group: str, weight: str | None = None
) -> Iterator[DataFrame]:
    """Yield complete days as training examples for `fit`, cached for the duration of the `with` block."""
    examples = days.select(
        F.col(group).alias("group"),
        F.col(TARGET).alias("label"),
        (F.col(weight) if weight else F.lit(1.0)).alias("weight"),
        feature_array(features).alias("values"),
    )
    with cached(examples):
        yield examples


def fit(examples: DataFrame, models: Sequence[Model]) -> None:
    """Fit each model in place on the examples in its groups."""
    run_solvers(
        [model.descent for model in models],
        lambda pending: _sum_over_examples(
            examples, loss_terms, {index: models[index] for index in pending}
        ),
    )


def _correct_and_total_counts(
    design: np.ndarray, labels: np.ndarray, _: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    return np.array(
        [np.sum((design @ coefficients > 0) == labels), len(labels)], dtype=float
    )


def compute_accuracies(examples: DataFrame, models: Sequence[Model]) -> list[Fraction]:
    """Compute each model's exact, unweighted accuracy on the examples in its groups, in a single pass."""
    counts = _sum_over_examples(
        examples, _correct_and_total_counts, dict(enumerate(models))
    )
    return [Fraction(*map(int, counts[index])) for index in range(len(models))]


def predict(
    days: DataFrame,
    group: str,
    models: Mapping[Hashable, Model],
    features: Sequence[str],
) -> DataFrame:
    """Add `probability` and `predicted` from each group's model (null if none) and rename the target to `actual`."""
    rows = ({group: value, **model.as_row()} for value, model in models.items())
    models_df = create_local_dataframe(
        days.sparkSession,
        rows,
        f"{group} {dict(days.dtypes)[group]}, {linear.MODEL_SCHEMA}",
    )
    return linear.predict(
        days.join(F.broadcast(models_df), group, "left"), features
    ).withColumnRenamed(TARGET, "actual")


class Trainer:
    """Fits and applies models on stored or checkpointed complete days, divided into a small number of groups.

    The `group` column may hold a split, a fold or a month. Per-group moments are computed in a
    single pass and reused to derive each model's scaling from its own training rows.
    """

    def __init__(self, days: DataFrame, features: Sequence[str], group: str):
        self.days = days
        self.features = tuple(features)
        self.group = group
        self._moments = GroupMoments(days, [*features, TARGET], F.col(group))
        self.groups = self._moments.groups

    def count(self, groups: Sequence) -> int:
        return self._moments.count(TARGET, groups)

    def has_both_classes(self, groups: Sequence) -> bool:
        return self._moments.varies(TARGET, groups)

    def scaling(self, groups: Sequence) -> Scaling:
        return self._moments.scaling(self.features, groups)

    def fit_each(
        self,
        training_groups: Mapping[Hashable, Sequence],
        scaling: Scaling | None = None,
    ) -> dict[Hashable, Model]:
        """Fit one model per key on its groups with the default penalty, skipping keys whose rows lack a class.

        Each model is standardized on its own training rows unless `scaling` is given.
        """
        models = {
            key: Model(
                tuple(groups),
                scaling or self.scaling(groups),
                NewtonSolver(Penalty.elastic_net(len(self.features))),
            )
            for key, groups in training_groups.items()
            if self.has_both_classes(groups)
        }
        with examples_of(self.days, self.features, self.group) as examples:
            fit(examples, list(models.values()))
        return models

    def fit_one(self, groups: Sequence, scaling: Scaling | None = None) -> Model | None:
        return self.fit_each({"only": groups}, scaling).get("only")

    def predict(self, models: Mapping[Hashable, Model]) -> DataFrame:
        return predict(self.days, self.group, models, self.features)
