"""Evaluation metrics for high/low day predictions.

A predictions DataFrame has `actual` and `predicted` (0 or 1) and the `probability` of class 1.
Metrics are computed separately for each group in `group_cols`, which is first aggregated to counts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliomark.functions.numeric import safe_divide
from heliomark.schemas import SITE_DAY_KEY
from heliomark.session import checkpoint_table

# For ROC AUC, probabilities that are equal when rounded to this many decimals count as ties.
AUC_DECIMALS = 9
AUC_BUCKETS = 10_000


def predicted_class(probability: Column) -> Column:
    """Return 1 if `probability` exceeds 0.5 and 0 otherwise. Null stays null."""
    return (probability > 0.5).cast("double")


def accuracy() -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return F.avg((F.col("predicted") == F.col("actual")).cast("double"))


def brier_score() -> Column:
    """Return an aggregate expression for the mean squared error between probability and label."""
    return F.avg(F.pow(F.col("probability") - F.col("actual"), 2))


def with_actuals(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join scored days to their labels, adding `actual` and the `outcome` (`tp`, `tn`, `fp` or `fn`).

    `yesterday` is the site's label for the previous calendar day, or null if there is none.
    """
    date_window = Window.partitionBy("site_id").orderBy("date")
    label = F.col("pv_labeled").cast("double")
    previous_label = F.when(
        F.lag("date").over(date_window) == F.date_sub("date", 1),
        F.lag(label).over(date_window),
    )
    outcome = F.concat(
        F.when(F.col("predicted") == F.col("actual"), "t").otherwise("f"),
        F.when(F.col("predicted") == 1, "p").otherwise("n"),
    )
    return (
        scores.filter(F.col("probability").isNotNull())
        .join(
            labels.select(
                *SITE_DAY_KEY, label.alias("actual"), previous_label.alias("yesterday")
            ),
            SITE_DAY_KEY,
        )
        .withColumn("outcome", outcome)
    )


def _report_entry(
    name: str, precision: Column, recall: Column, f1: Column, support: Column
) -> Column:
    fields = {
        "entry": F.lit(name),
        "precision": precision,
        "recall": recall,
        "f1": f1,
        "support": support,
    }
    return F.struct(*(value.alias(column) for column, value in fields.items()))


def _class_metrics_entry(label: int) -> Column:
    """Return an aggregate expression for one class's metrics, null if the class is never observed or predicted."""
    is_actual = F.col("actual") == label
    is_predicted = F.col("predicted") == label
    tp = F.count_if(is_actual & is_predicted)
    support = F.count_if(is_actual)
    n_predicted = F.count_if(is_predicted)
    metrics = (
        safe_divide(tp, n_predicted),
        safe_divide(tp, support),
        safe_divide(2 * tp, support + n_predicted),
    )
    return F.when(
        support + n_predicted > 0, _report_entry(str(label), *metrics, support)
    )


def _average_metrics_entry(name: str, weight_fn: Callable[[Column], Column]) -> Column:
    """Build a report entry with the weighted averages of the metrics in the `classes` array."""

    def sum_over_classes(value_fn: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            "classes", F.lit(0.0), lambda acc, entry: acc + value_fn(entry)
        )

    def weighted_mean(metric: str) -> Column:
        return sum_over_classes(
            lambda entry: entry[metric] * weight_fn(entry)
        ) / sum_over_classes(weight_fn)

    return _report_entry(
        name,
        weighted_mean("precision"),
        weighted_mean("recall"),
        weighted_mean("f1"),
        F.col("n_days"),
    )


def build_classification_report(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1 and support for each class present, macro and weighted averages, and accuracy.

    The `accuracy` entry stores its value in `f1`. Any 0/0 is treated as 0.
    """
    group_metrics = (
        predictions.filter(F.col("predicted").isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.array_compact(
                F.array(_class_metrics_entry(0), _class_metrics_entry(1))
            ).alias("classes"),
            F.count("*").alias("n_days"),
            accuracy().alias("accuracy"),
        )
        .filter(F.col("n_days") > 0)
    )
    null_metric = F.lit(None).cast("double")
    summaries = F.array(
        _report_entry(
            "accuracy", null_metric, null_metric, F.col("accuracy"), F.col("n_days")
        ),
        _average_metrics_entry("macro avg", lambda entry: F.lit(1)),
        _average_metrics_entry("weighted avg", lambda entry: entry["support"]),
    )
    return group_metrics.select(*group_cols, F.inline(F.concat("classes", summaries)))


def sweep_thresholds(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix and F1 at each threshold from 1% to 99%, and flag the `best` one.

    Predictions are first bucketed by the highest threshold their probability exceeds, so only a
    histogram of at most 101 rows per group is exploded across the thresholds.
    """
    nearest_percent = F.floor(F.col("probability") * 100 + 0.5)
    highest_exceeded = F.when(
        F.col("probability") > nearest_percent / 100, nearest_percent
    ).otherwise(nearest_percent - 1)
    histogram = predictions.groupBy(*group_cols, highest_exceeded.alias("cleared")).agg(
        F.count_if(F.col("actual") == 1).alias("n_high"),
        F.count_if(F.col("actual") == 0).alias("n_low"),
    )
    predicted_high = F.col("cleared") >= F.col("threshold_percent")
    confusion_cells = {
        "tp": (predicted_high, "n_high"),
        "fp": (predicted_high, "n_low"),
        "fn": (~predicted_high, "n_high"),
        "tn": (~predicted_high, "n_low"),
    }
    f1_rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("f1"), "threshold_percent"
    )
    return (
        histogram.withColumn(
            "threshold_percent", F.explode(F.sequence(F.lit(1), F.lit(99)))
        )
        .groupBy(*group_cols, "threshold_percent")
        .agg(
            *(
                F.sum(F.when(condition, F.col(count_col)).otherwise(0)).alias(name)
                for name, (condition, count_col) in confusion_cells.items()
            )
        )
        .withColumn(
            "f1",
            safe_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")),
        )
        .withColumn("best", F.row_number().over(f1_rank_window) == 1)
    )


def compute_roc_auc(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC `auc`: the fraction of high/low day pairs ranked correctly, with ties counted as half.

    Pairs are counted from running totals, first within narrow probability buckets and then across
    buckets. No window partition can exceed 100,000 rows, regardless of the number of days.
    """

    def count_concordant_pairs(
        counts: DataFrame, keys: Sequence[str], order_col: str, tie_credit: Column
    ) -> DataFrame:
        n_low_below = F.sum("n_low").over(
            Window.partitionBy(*keys).orderBy(order_col)
        ) - F.col("n_low")
        return (
            counts.withColumn("wins", F.col("n_high") * n_low_below + tie_credit)
            .groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in ("wins", "n_high", "n_low")))
        )

    probability_counts = (
        predictions.groupBy(
            *group_cols, F.round("probability", AUC_DECIMALS).alias("level")
        )
        .agg(F.sum("actual").alias("n_high"), F.sum(1 - F.col("actual")).alias("n_low"))
        .withColumn("band", F.floor(F.col("level") * AUC_BUCKETS))
    )
    bucket_counts = count_concordant_pairs(
        probability_counts,
        [*group_cols, "band"],
        "level",
        F.col("n_high") * F.col("n_low") / 2,
    )
    group_counts = count_concordant_pairs(
        bucket_counts, group_cols, "band", F.col("wins")
    )
    return group_counts.select(
        *group_cols, F.try_divide("wins", F.col("n_high") * F.col("n_low")).alias("auc")
    )


def build_scorecard(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC AUC, Brier score, and model versus persistence baseline accuracy from `with_actuals` output."""
    scored_days = checkpoint_table(
        predictions.select(
            *group_cols, "actual", "probability", "predicted", "yesterday"
        )
    )
    actual = F.col("actual")
    previous_label = F.col("yesterday")
    metrics = scored_days.groupBy(*group_cols).agg(
        F.count("*").alias("n_days"),
        brier_score().alias("brier"),
        F.count(previous_label).alias("n_paired"),
        F.avg(
            F.when(
                previous_label.isNotNull(),
                (F.col("predicted") == actual).cast("double"),
            )
        ).alias("model_accuracy"),
        F.avg((previous_label == actual).cast("double")).alias("persistence_accuracy"),
    )
    return metrics.join(
        compute_roc_auc(scored_days, group_cols), list(group_cols)
    ).select(
        *group_cols,
        "n_days",
        "auc",
        "brier",
        "n_paired",
        "model_accuracy",
        "persistence_accuracy",
    )
