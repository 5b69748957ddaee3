"""PCA on standardized features. Each component is stored as a linear model without an intercept."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from heliomark.models import linear
from heliomark.operators.scaling import fit_scaling
from heliomark.operators.training import feature_array
from heliomark.session import create_local_dataframe

EXPLAINED_VARIANCE_THRESHOLD = 0.95


def fit_pca(
    days: DataFrame,
    features: Sequence[str],
    variance_threshold: float = EXPLAINED_VARIANCE_THRESHOLD,
) -> DataFrame:
    """Return the fewest leading components that explain at least `variance_threshold` of the variance.

    `days` must be checkpointed and have no missing features. Each row has a 1-based `component` number,
    its `variance_share`, and `terms` with every feature's scaling and weight. Signs are chosen so that
    the largest-magnitude weight is positive. The result is empty if all features are constant.
    """
    if not 0 < variance_threshold <= 1:
        raise ValueError(
            f"the share of variance must lie above 0 and at most at 1, not {variance_threshold}"
        )
    scaling, rows = fit_scaling(days, features), []
    if not scaling.constant.all():
        vectors = days.select(
            array_to_vector(feature_array(scaling.sql())).alias("scaled")
        )
        pca_model = PCA(k=len(features), inputCol="scaled", outputCol="scores").fit(
            vectors
        )
        variance_ratios = pca_model.explainedVariance.toArray()
        n_components = (
            np.searchsorted(np.cumsum(variance_ratios), variance_threshold - 1e-12) + 1
        )
        for component, (variance_ratio, loadings) in enumerate(
            zip(variance_ratios[:n_components], pca_model.pc.toArray().T), start=1
        ):
            weights = np.append(
                loadings * np.sign(loadings[np.abs(loadings).argmax()]), 0.0
            )
            terms = linear.model_row(features, scaling.center, scaling.spread, weights)
            rows.append(
                {"component": component, "variance_share": variance_ratio, **terms}
            )
    return create_local_dataframe(
        days.sparkSession,
        rows,
        f"component int, variance_share double, {linear.MODEL_SCHEMA}",
    )
