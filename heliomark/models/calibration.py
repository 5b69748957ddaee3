"""Isotonic calibration: fit a non-decreasing step function from scores to outcomes for each model.

The pool adjacent violators algorithm (PAVA) gives the same result in any merge order. It therefore
runs on each narrow score bin in parallel, and only the resulting steps are merged per model.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliomark.operators.skew import lookup
from heliomark.session import register_module_by_value

register_module_by_value(__name__)

# Probabilities are rounded to this many decimals, so a bin holds at most a million distinct scores.
SCORE_DECIMALS = 9
N_SCORE_BINS = 1000


def _rounded_score() -> Column:
    return F.round("probability", SCORE_DECIMALS)


def _score_bin(score: Column) -> Column:
    return F.floor(score * N_SCORE_BINS)


def _pool_adjacent_violators(points: pa.Table) -> pa.Table:
    points = points.sort_by("from_score")
    block_starts, day_counts, high_counts = [], [], []
    for start, (n_days, n_high) in enumerate(
        zip(points["n_days"].to_pylist(), points["n_high"].to_pylist())
    ):
        while block_starts and high_counts[-1] * n_days >= n_high * day_counts[-1]:
            start = block_starts.pop()
            n_days = n_days + day_counts.pop()
            n_high = n_high + high_counts.pop()
        block_starts.append(start)
        day_counts.append(n_days)
        high_counts.append(n_high)
    steps = points.select(["model_id", "from_score"]).take(block_starts)
    return steps.append_column("n_days", pa.array(day_counts)).append_column(
        "n_high", pa.array(high_counts)
    )


def fit_calibration_curves(predictions: DataFrame) -> DataFrame:
    """Fit a curve per model from `probability` and `actual`. Each row is a `calibrated` step starting at `from_score`."""
    points = predictions.groupBy("model_id", _rounded_score().alias("from_score")).agg(
        F.count("*").alias("n_days"), F.count_if(F.col("actual") == 1).alias("n_high")
    )
    schema = points.schema.toNullable()
    return (
        points.withColumn("band", _score_bin(F.col("from_score")))
        .groupBy("model_id", "band")
        .applyInArrow(_pool_adjacent_violators, schema)
        .groupBy("model_id")
        .applyInArrow(_pool_adjacent_violators, schema)
        .withColumn("calibrated", F.col("n_high") / F.col("n_days"))
    )


def apply_calibration(predictions: DataFrame, curves: DataFrame) -> DataFrame:
    """Add each row's `calibrated` probability, or null if its model has no curve. The first step extends down to 0."""
    score_window = Window.partitionBy("model_id").orderBy("from_score")
    steps = curves.select(
        "model_id",
        "calibrated",
        F.when(F.row_number().over(score_window) > 1, F.col("from_score"))
        .otherwise(0.0)
        .alias("step_start"),
        F.lead("from_score", default=1 + 1 / N_SCORE_BINS)
        .over(score_window)
        .alias("step_end"),
    ).withColumn(
        "band",
        F.explode(
            F.sequence(_score_bin(F.col("step_start")), _score_bin(F.col("step_end")))
        ),
    )
    in_step_range = (_rounded_score() >= F.col("step_start")) & (
        _rounded_score() < F.col("step_end")
    )
    return (
        lookup(
            predictions.withColumn("band", _score_bin(_rounded_score())),
            steps,
            ["model_id", "band"],
        )
        .filter(F.coalesce(in_step_range, F.lit(True)))
        .select(*predictions.columns, "calibrated")
    )
