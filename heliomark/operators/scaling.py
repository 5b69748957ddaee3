"""Feature means and standard deviations for standardization and drift detection.

MLlib's scaler uses the sample standard deviation and rejects nulls. This one uses the population
standard deviation and preserves nulls.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from heliomark.functions.numeric import snap_to_zero
from heliomark.functions.times import month_start
from heliomark.operators.training import unpivot_features


@dataclass(frozen=True, eq=False)
class Scaling:
    """Per-feature mean (`center`) and standard deviation (`spread`). `constant` features have spread 1 and map to 0."""

    features: tuple[str, ...]
    center: np.ndarray
    spread: np.ndarray
    constant: np.ndarray

    def sql(self) -> list[str]:
        """Return one SQL expression per feature for its standardized value. Nulls are preserved."""
        feature_stats = zip(
            self.features,
            self.center.tolist(),
            self.spread.tolist(),
            self.constant,
            strict=True,
        )
        return [
            (
                f"IF({name} IS NULL, NULL, 0D)"
                if is_constant
                else f"({name} - ({mean!r}D)) / {stddev!r}D"
            )
            for name, mean, stddev, is_constant in feature_stats
        ]

    def apply(self, table: DataFrame) -> DataFrame:
        """Return `table` with its feature columns standardized."""
        scaled_exprs = {
            name: f"{expr} AS {name}"
            for name, expr in zip(self.features, self.sql(), strict=True)
        }
        return table.selectExpr(
            *(scaled_exprs.get(name, name) for name in table.columns)
        )


def compute_feature_moments(
    table: DataFrame, features: Sequence[str], group: Column
) -> DataFrame:
    """Compute the value count, null count, mean, population variance, min and max per `group` and `feature`."""
    return (
        unpivot_features(table, features, group.alias("group"))
        .groupBy("group", "feature")
        .agg(
            F.count("value").alias("n_values"),
            F.count_if(F.col("value").isNull()).alias("n_missing"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )


class GroupMoments:
    """Feature moments for a small number of groups, such as folds or months, collected in one pass over a table.

    The scaling for any combination of groups can be derived from them without rescanning the table.
    """

    def __init__(self, table: DataFrame, features: Sequence[str], group: Column):
        rows = (
            compute_feature_moments(table, features, group)
            .filter(F.col("n_values") > 0)
            .collect()
        )
        self._moments = {(row.group, row.feature): row for row in rows}
        self.groups = sorted({row.group for row in rows})

    def _parts(self, feature: str, groups: Sequence) -> list[Row]:
        return [
            self._moments[group, feature]
            for group in groups
            if (group, feature) in self._moments
        ]

    def count(self, feature: str, groups: Sequence) -> int:
        return sum(row.n_values for row in self._parts(feature, groups))

    def varies(self, feature: str, groups: Sequence) -> bool:
        """Return whether the feature has more than one distinct value across the given groups."""
        return (
            len(
                {
                    value
                    for row in self._parts(feature, groups)
                    for value in (row.low, row.high)
                }
            )
            > 1
        )

    def _center_and_spread(self, feature: str, groups: Sequence) -> tuple[float, float]:
        moments = self._parts(feature, groups)
        if not self.varies(feature, groups):
            return (moments[0].low if moments else 0.0), 1.0
        counts = [row.n_values for row in moments]
        mean = fmean([row.mean for row in moments], counts)
        variance = fmean(
            [row.variance + (row.mean - mean) ** 2 for row in moments], counts
        )
        return mean, math.sqrt(variance) or 1.0

    def scaling(self, features: Sequence[str], groups: Sequence) -> Scaling:
        means, stddevs = np.array(
            [self._center_and_spread(feature, groups) for feature in features]
        ).T
        is_constant = np.array(
            [not self.varies(feature, groups) for feature in features]
        )
        return Scaling(tuple(features), means, stddevs, is_constant)


def fit_scaling(table: DataFrame, features: Sequence[str]) -> Scaling:
    """Fit the mean and population standard deviation of each feature, ignoring nulls."""
    return GroupMoments(table, features, F.lit(0)).scaling(features, [0])


def compute_monthly_drift(
    daily_features: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the `shift` of each feature's monthly mean from that of all prior months, in their standard deviations."""
    month_window = Window.partitionBy("feature").orderBy("group")
    prior_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    # Center the means on the first month's to avoid catastrophic cancellation in the pooled variance.
    monthly_moments = compute_feature_moments(
        daily_features, features, month_start("date")
    ).withColumn(
        "offset", F.col("mean") - F.first("mean", ignorenulls=True).over(month_window)
    )

    def prior_mean(value: Column) -> Column:
        return F.try_divide(
            F.sum(F.col("n_values") * value).over(prior_window),
            F.sum("n_values").over(prior_window),
        )

    offset = F.col("offset")
    prior_variance = prior_mean(F.col("variance") + offset * offset) - F.pow(
        prior_mean(offset), 2
    )
    has_variation = F.min("low").over(prior_window) < F.max("high").over(prior_window)
    shift = F.when(
        has_variation & (prior_variance > 0),
        (offset - prior_mean(offset)) / F.sqrt(prior_variance),
    )
    return monthly_moments.select(
        F.col("group").alias("month_start"),
        "feature",
        "n_values",
        "n_missing",
        snap_to_zero(F.col("mean")).alias("month_mean"),
        snap_to_zero(shift).alias("shift"),
    )
