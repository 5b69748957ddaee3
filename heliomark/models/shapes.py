"""K-means clustering of site-days by the shape of their generation curve."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliomark.functions.calendar import HourWindow
from heliomark.operators.sites import with_site_attributes
from heliomark.operators.training import RANDOM_SEED
from heliomark.schemas import SITE_DAY_KEY
from heliomark.session import checkpoint_table, create_local_dataframe

SHAPE_HOURS = HourWindow(7, 18)
N_CLUSTERS = 4

# K-means has converged when no centroid moves by more than this fraction of capacity.
CENTER_TOLERANCE = 1e-3


def compute_day_shapes(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute hourly means as a fraction of capacity, and their average, per site-day with readings in all `SHAPE_HOURS`."""
    hours = range(SHAPE_HOURS.first, SHAPE_HOURS.last + 1)
    hourly_means_sql = ", ".join(
        f"avg(IF(hour = {hour}, pv_all, NULL))" for hour in hours
    )
    days = (
        readings.filter(SHAPE_HOURS.contains("dates"))
        .withColumn("hour", F.hour("dates"))
        .groupBy("site_id", F.to_date("dates").alias("date"))
        .agg(F.expr(f"array_compact(array({hourly_means_sql}))").alias("watts"))
        .filter(F.size("watts") == len(hours))
    )
    return (
        with_site_attributes(days, sites, "capacity_w")
        .filter(F.col("capacity_w").isNotNull())
        .selectExpr(
            *SITE_DAY_KEY,
            "transform(watts, w -> least(greatest(w / capacity_w, 0D), 1D)) AS shape",
        )
        .withColumn(
            "mean_level",
            F.expr(
                "aggregate(shape, 0D, (total, level) -> total + level) / size(shape)"
            ),
        )
    )


def cluster(shapes: DataFrame, n_clusters: int = N_CLUSTERS) -> DataFrame:
    """Assign each row from `compute_day_shapes` a k-means `cluster` and its `distance` to the centroid.

    Clusters are numbered in ascending order of mean generation level.
    """
    shapes = checkpoint_table(shapes)
    first_row = shapes.first()
    if first_row is None:
        return shapes.selectExpr(
            *SITE_DAY_KEY, "mean_level", "0 AS cluster", "0D AS distance"
        )
    features_df = shapes.withColumn("features", array_to_vector("shape"))
    # Use one initialization step per cluster so that even very rare shapes get a centroid.
    estimator = KMeans(
        k=n_clusters,
        predictionCol="found",
        initSteps=n_clusters,
        tol=CENTER_TOLERANCE,
        maxIter=300,
    )
    assignments = estimator.setSeed(RANDOM_SEED).fit(features_df).transform(features_df)

    mean_shape = F.array(
        *(F.avg(F.col("shape")[hour]) for hour in range(len(first_row.shape)))
    )
    cluster_stats = (
        assignments.groupBy("found")
        .agg(F.avg("mean_level").alias("level"), mean_shape.alias("center"))
        .collect()
    )
    ranked = (
        {"cluster": rank, **row.asDict()}
        for rank, row in enumerate(sorted(cluster_stats, key=lambda row: row[1:]))
    )
    centroids = create_local_dataframe(
        shapes.sparkSession, ranked, "found int, cluster int, center array<double>"
    )
    return assignments.join(F.broadcast(centroids), "found").selectExpr(
        *SITE_DAY_KEY,
        "mean_level",
        "cluster",
        "sqrt(aggregate(zip_with(shape, center, (x, c) -> x - c), 0D, (total, gap) -> total + gap * gap)) AS distance",
    )
