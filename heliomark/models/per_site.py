"""One logistic regression per site.

A site has at most one row per calendar day regardless of its reporting frequency, so its model
can be fitted within a single task. All sites are fitted in parallel after one shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heliomark.models.linear import MODEL_SCHEMA, model_row
from heliomark.models.newton import (
    NewtonSolver,
    Penalty,
    run_solvers,
    design_matrix,
    loss_terms,
)
from heliomark.operators.training import TARGET, feature_array, is_training
from heliomark.session import register_module_by_value

register_module_by_value(__name__)


def _fit_site(
    features: Sequence[str],
    values: np.ndarray,
    labels: np.ndarray,
    scaling_values: np.ndarray,
) -> dict:
    has_variance = scaling_values.min(axis=0) < scaling_values.max(axis=0)
    center = np.where(has_variance, scaling_values.mean(axis=0), values[0])
    spread = np.where(has_variance, scaling_values.std(axis=0), 1.0)
    design = design_matrix(values, center, spread)
    weights = np.ones(len(labels))
    solver = NewtonSolver(Penalty.elastic_net(len(features)))
    run_solvers(
        [solver],
        lambda _: {0: loss_terms(design, labels, weights, solver.coefficients)},
    )
    return model_row(features, center, spread, solver.coefficients)


def fit_site_models(
    days: DataFrame, features: Sequence[str], *, scale_on_all: bool = False
) -> DataFrame:
    """Fit a model on each site's training rows and return its `n_train`, `intercept` and `terms`.

    `days` must be complete and have a train/test split. Features are standardized on the site's
    training rows, or on all its rows with `scale_on_all`. The model is null if the training rows lack a class.
    """
    schema = StructType(
        [days.schema["site_id"], *StructType.fromDDL(f"n_train long, {MODEL_SCHEMA}")]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_group(site_days: pa.Table) -> pa.Table:
        train_rows = site_days.filter(site_days["is_training"]).sort_by("date")
        labels = train_rows["label"].to_numpy()
        row = {"site_id": site_days["site_id"][0].as_py(), "n_train": len(labels)}
        if len(np.unique(labels)) == 2:
            values = np.stack(train_rows["values"].to_numpy())
            scaling_values = (
                np.stack(site_days.sort_by("date")["values"].to_numpy())
                if scale_on_all
                else values
            )
            row |= _fit_site(features, values, labels, scaling_values)
        return pa.Table.from_pylist([row], arrow_schema)

    examples = days.select(
        "site_id",
        "date",
        is_training().alias("is_training"),
        days[TARGET].alias("label"),
        feature_array(features).alias("values"),
    )
    return examples.groupBy("site_id").applyInArrow(fit_group, schema)
