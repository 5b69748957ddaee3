"""Ridge regression of a site's midday generation as a percentage of its capacity."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliomark.functions.numeric import clip
from heliomark.operators.sites import with_site_attributes
from heliomark.operators.training import feature_array, is_training
from heliomark.schemas import SITE_DAY_KEY

# Just enough L2 regularization to keep the normal equations solvable with nearly collinear weather features.
RIDGE_PENALTY = 0.05


def capacity_percent(labels: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute `actual`, midday generation as a percentage of capacity, per labeled site-day with a known capacity."""
    with_capacity = with_site_attributes(labels, sites, "capacity_w").filter(
        F.col("capacity_w").isNotNull()
    )
    percent = 100 * F.col("mean_mid_day") / F.col("capacity_w")
    return with_capacity.select(
        *SITE_DAY_KEY, clip(percent, 0.0, 100.0).alias("actual")
    )


def with_predicted_percent(days: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit a ridge regression of `actual` on the training rows in a single pass and add `predicted` to all rows."""
    if days.filter(is_training()).isEmpty():
        return days.withColumn("predicted", F.lit(None).cast("double"))
    features_df = days.withColumn("features", array_to_vector(feature_array(features)))
    estimator = LinearRegression(
        labelCol="actual",
        predictionCol="predicted",
        regParam=RIDGE_PENALTY,
        solver="normal",
    )
    predictions = estimator.fit(features_df.filter(is_training())).transform(
        features_df
    )
    return predictions.withColumn(
        "predicted", clip(F.col("predicted"), 0.0, 100.0)
    ).drop("features")
