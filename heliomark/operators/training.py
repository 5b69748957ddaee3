"""Training table construction, train/test splits, cross-validation folds and class weights.

Every row includes its keys and label, so no step depends on row order.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliomark.operators.skew import with_running_total
from heliomark.operators.weather import WEATHER_FEATURES
from heliomark.schemas import SITE_DAY_KEY

TARGET = "labeled_target"
TRAIN, TEST, DROPPED = "train", "test", "dropped"

# A random split holds out 25% of the days; a chronological split the last 15%, or everything after day 149.
RANDOM_TEST_FRACTION = 0.25
RANDOM_SEED = 42
CHRONOLOGICAL_TEST_FRACTION = 0.15
FIXED_TRAINING_DAYS = 149

N_FOLDS = 4


def with_target(labels: DataFrame) -> DataFrame:
    """Replace the string column `pv_labeled` with the numeric column `labeled_target`."""
    return labels.withColumn(TARGET, F.col("pv_labeled").cast("double")).drop(
        "pv_labeled"
    )


def join_labels(weather: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join weather features to labels by site and day, with the label as the target.

    Any other column in `labels` also becomes a feature. Labelers output the values that the label
    was derived from, so drop those columns first to avoid target leakage.
    """
    return weather.selectExpr(*SITE_DAY_KEY, *WEATHER_FEATURES).join(
        with_target(labels), SITE_DAY_KEY
    )


def feature_names(df: DataFrame) -> list[str]:
    """Return the column names of a training table, excluding the keys and the target."""
    return [name for name in df.columns if name not in (*SITE_DAY_KEY, TARGET)]


def feature_array(features: Sequence[str]) -> Column:
    """Combine the given feature columns into one array column."""
    return F.expr(f"array({', '.join(features)})")


def unpivot_features(
    df: DataFrame, features: Sequence[str], *keys: Column | str
) -> DataFrame:
    """Unpivot `features` into `feature` and `value` columns, keeping `keys` on each row."""
    name_literals = ", ".join(f"'{name}'" for name in features)
    return (
        df.select(
            *keys, F.posexplode(feature_array(features)).alias("position", "value")
        )
        .withColumn("feature", F.expr(f"array({name_literals})[position]"))
        .drop("position")
    )


def _is_complete(df: DataFrame) -> Column:
    # Avoid the predicate that `dropna` uses: the optimizer infers a constraint for every combination of
    # column aliases, so a single predicate over 60 columns exhausts the heap.
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in feature_names(df)))


def filter_complete_days(df: DataFrame) -> DataFrame:
    """Keep the rows of a weather or training table that have no null features."""
    return df.filter(_is_complete(df))


def with_split(df: DataFrame, split_fn: Callable[..., Column]) -> DataFrame:
    """Add `split`: `dropped` for days with a null feature, otherwise the result of `split_fn` (e.g. `random_split`)."""
    split_expr = F.when(
        F.col("is_complete"), split_fn(per=["site_id", "is_complete"])
    ).otherwise(DROPPED)
    return (
        df.withColumn("is_complete", _is_complete(df))
        .withColumn("split", split_expr)
        .drop("is_complete")
    )


def is_training() -> Column:
    return F.col("split") == TRAIN


def _split_by_row_number(
    per: Sequence[str], order_by: Sequence[Column | str], n_training: Column | int
) -> Column:
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return F.when(row_number <= n_training, TRAIN).otherwise(TEST)


def _n_training_rows(per: Sequence[str], test_fraction: float) -> Column:
    """Return the training row count per group. Uses an integer ratio, as (1 - 0.3) * 90 != 63 in floating point."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"the test fraction must lie between 0 and 1, not {test_fraction}"
        )
    train_fraction = 1 - Fraction(test_fraction).limit_denominator(1_000_000)
    return F.floor(
        F.count("*").over(Window.partitionBy(*per))
        * train_fraction.numerator
        / train_fraction.denominator
    )


def random_split(
    test_fraction: float = RANDOM_TEST_FRACTION,
    seed: int = RANDOM_SEED,
    per: Sequence[str] = ("site_id",),
) -> Column:
    """Randomly assign `train` or `test` per site with an exact test fraction, rounding the test row count up.

    Days are ordered by a hash of seed, site and date, so the split is reproducible on any cluster.
    """
    sort_key = F.md5(F.concat_ws(":", F.lit(seed), "site_id", "date"))
    return _split_by_row_number(
        per, [sort_key, "date"], _n_training_rows(per, test_fraction)
    )


def split_by_date(
    test_fraction: float = CHRONOLOGICAL_TEST_FRACTION,
    per: Sequence[str] = ("site_id",),
) -> Column:
    """Assign `test` to the last `test_fraction` of each site's days and `train` to the earlier ones."""
    return _split_by_row_number(per, ["date"], _n_training_rows(per, test_fraction))


def split_after(
    training_days: int = FIXED_TRAINING_DAYS, per: Sequence[str] = ("site_id",)
) -> Column:
    """Assign `train` to each site's first `training_days` days and `test` to the rest."""
    return _split_by_row_number(per, ["date"], training_days)


def stratified_fold(n_folds: int = N_FOLDS) -> Column:
    """Return a 0-based fold index, splitting the days of each site and class into equal folds in date order."""
    return (
        F.ntile(n_folds).over(Window.partitionBy("site_id", TARGET).orderBy("date")) - 1
    )


def assign_site_folds(df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Return one `fold` per site, assigned round-robin in `site_id` order."""
    sites = df.select("site_id").distinct().withColumn("n_sites", F.lit(1))
    ranked_df = with_running_total(sites, [], "site_id", "n_sites")
    return ranked_df.select(
        "site_id", (F.col("total_before") % n_folds).cast("int").alias("fold")
    )


def with_balanced_weight(df: DataFrame) -> DataFrame:
    """Add a `weight` with mean 1 that gives both classes the same total weight. Scans `df` twice."""
    class_sizes = dict(df.groupBy(F.col(TARGET) == 1).count().collect())
    mean_class_size = sum(class_sizes.values()) / max(len(class_sizes), 1)
    class_size = F.when(F.col(TARGET) == 1, class_sizes.get(True, 1)).otherwise(
        class_sizes.get(False, 1)
    )
    return df.withColumn("weight", mean_class_size / class_size)
