"""Online logistic regression, updated on new days without reprocessing historical data.

Past data is summarized by a Gaussian posterior over the coefficients, stored as a mean and a
precision matrix (the Laplace approximation). That posterior is the prior when fitting the next
days, which closely approximates a full refit on all days.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliomark.models import logistic
from heliomark.models.logistic import Model
from heliomark.models.newton import (
    NewtonSolver,
    Penalty,
    run_solvers,
    design_matrix,
    loss_terms,
)
from heliomark.operators.scaling import Scaling
from heliomark.operators.weather import SEASON_FEATURES, WEATHER_FEATURES
from heliomark.schemas import SITE_DAY_KEY
from heliomark.session import (
    checkpoint_table,
    register_module_by_value,
    create_local_dataframe,
)

register_module_by_value(__name__)

N_COEFFICIENTS = len(WEATHER_FEATURES) + 1

# Steps must run sequentially. Consecutive small steps totaling up to this many days are batched into
# one task, which saves about ten passes per step; a larger step is fitted across all executors.
DAYS_PER_TASK = 50_000
STEPS_PER_TASK = 100


def _typical_center_and_spread(feature: str) -> tuple[float, float]:
    if feature in SEASON_FEATURES:
        return 0.0, 0.7
    if feature.startswith("air_temp"):
        return 15.0, 7.0
    if feature.startswith("cloud_opacity"):
        return 45.0, 30.0
    return 200.0, 250.0


def _fixed_scaling() -> Scaling:
    """Return a fixed scaling based on typical values, since a stream's statistics are not known in advance."""
    center, spread = np.array(
        [_typical_center_and_spread(feature) for feature in WEATHER_FEATURES]
    ).T
    return Scaling(
        WEATHER_FEATURES, center, spread, constant=np.zeros(len(center), dtype=bool)
    )


@dataclass(frozen=True, eq=False)
class Belief:
    """Gaussian posterior over the coefficients after `n_learned` days. The initial prior predicts a probability of 0.5."""

    coefficients: np.ndarray = field(default_factory=lambda: np.zeros(N_COEFFICIENTS))
    precision: np.ndarray = field(default_factory=lambda: np.eye(N_COEFFICIENTS))
    n_learned: int = 0

    def as_descent(self) -> NewtonSolver:
        """Create a solver that starts at this posterior's mean and uses the posterior as its prior."""
        return NewtonSolver(
            Penalty(self.precision, self.coefficients, np.zeros(N_COEFFICIENTS))
        )

    def after(self, solver: NewtonSolver, n_days: int) -> "Belief":
        return Belief(solver.coefficients, solver.hessian, self.n_learned + n_days)


def _batch_steps(step_sizes: list[tuple]) -> Iterator[dict]:
    batch = {}
    for step, n_days in step_sizes:
        if batch and (
            sum(batch.values()) + n_days > DAYS_PER_TASK or len(batch) == STEPS_PER_TASK
        ):
            yield batch
            batch = {}
        batch[step] = n_days
    if batch:
        yield batch


def _learn_small_steps(
    belief: Belief, examples: DataFrame, scaling: Scaling
) -> list[Belief]:
    """Fit the steps in `examples` sequentially in a single task and return the posterior after each."""
    center, spread = scaling.center, scaling.spread

    def update_posterior(
        prior: Belief, design: np.ndarray, labels: np.ndarray
    ) -> Belief:
        solver = prior.as_descent()
        run_solvers(
            [solver],
            lambda _: {
                0: loss_terms(design, labels, np.ones(len(labels)), solver.coefficients)
            },
        )
        return prior.after(solver, len(labels))

    def fit_sequentially(rows: pa.Table) -> pa.Table:
        design = design_matrix(np.stack(rows["values"].to_numpy()), center, spread)
        steps = rows["group"].to_numpy()
        labels = rows["label"].to_numpy()
        posteriors = [belief]
        for step in np.unique(steps):
            posteriors.append(
                update_posterior(
                    posteriors[-1], design[steps == step], labels[steps == step]
                )
            )
        return pa.Table.from_pylist(
            [
                vars(posterior) | {"precision": posterior.precision.ravel()}
                for posterior in posteriors[1:]
            ]
        )

    schema = "coefficients array<double>, precision array<double>, n_learned long"
    posterior_table = (
        examples.groupBy()
        .applyInArrow(fit_sequentially, schema)
        .toArrow()
        .sort_by("n_learned")
    )
    return [
        Belief(coefficients, precision.reshape(N_COEFFICIENTS, -1), int(n_learned))
        for coefficients, precision, n_learned in zip(
            *(column.to_numpy() for column in posterior_table.columns)
        )
    ]


def score_then_learn(
    belief: Belief, days: DataFrame, step_col: str
) -> tuple[DataFrame, Belief]:
    """Score, then train on, complete training days in `step_col` order; return the predictions and final posterior.

    Each day is scored by a model trained only on earlier steps. `n_learned` is that model's training day count.
    """
    days, scaling, posteriors = checkpoint_table(days), _fixed_scaling(), [belief]
    with logistic.examples_of(days, WEATHER_FEATURES, step_col) as examples:
        step_sizes = sorted(examples.groupBy("group").count().collect())
        for batch in _batch_steps(step_sizes):
            batch_examples = examples.filter(
                F.col("group").between(min(batch), max(batch))
            )
            if len(batch) > 1:
                posteriors += _learn_small_steps(
                    posteriors[-1], batch_examples, scaling
                )
            else:
                model = Model(tuple(batch), scaling, posteriors[-1].as_descent())
                logistic.fit(batch_examples, [model])
                posteriors.append(
                    posteriors[-1].after(model.descent, sum(batch.values()))
                )

    priors = {step: prior for (step, _), prior in zip(step_sizes, posteriors)}
    models = {
        step: Model((), scaling, prior.as_descent()) for step, prior in priors.items()
    }
    counts = (
        {step_col: step, "n_learned": prior.n_learned} for step, prior in priors.items()
    )
    counts_df = create_local_dataframe(
        days.sparkSession,
        counts,
        f"{step_col} {dict(days.dtypes)[step_col]}, n_learned long",
    )
    predictions = logistic.predict(days, step_col, models, WEATHER_FEATURES).join(
        F.broadcast(counts_df), step_col
    )
    return (
        predictions.select(
            *SITE_DAY_KEY, "actual", "probability", "predicted", step_col, "n_learned"
        ),
        posteriors[-1],
    )
