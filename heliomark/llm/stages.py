"""Spark transformations shared by several operators."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliomark.session import checkpoint_table, setting, shuffle_partitions

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

EXAMPLES_PER_TASK = 25_000


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and immediately delete its upstream shuffle files, which are no longer needed."""
    with setting(df.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        # A DataFrame reads this setting when it is created, not when it is executed.
        return checkpoint_table(df.alias("settled"))


def make_checkpointer(
    df: DataFrame, rows_per_task: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that checkpoints DataFrames derived from `df` and coalesces them to suit its row count.

    `df` should already be checkpointed. The session's partition count is sized for the full corpus,
    and `df` is often much smaller. Coalescing happens only after the checkpoint, because a task
    that ran many sorts would hold the memory for all of them.
    """
    n_partitions = max(
        df.count() // rows_per_task + 1, df.sparkSession.sparkContext.defaultParallelism
    )
    return lambda derived_df: checkpoint_and_clean_shuffles(derived_df).coalesce(
        n_partitions
    )


def checkpoint_for_training(examples: DataFrame) -> DataFrame:
    """Checkpoint training examples and coalesce them so that task overhead does not dominate each iteration."""
    examples = checkpoint_and_clean_shuffles(examples)
    return examples.coalesce(examples.count() // EXAMPLES_PER_TASK + 1)


def with_group_minimum(
    df: DataFrame, key: str, value: Column, output_col: str
) -> DataFrame:
    """Add the minimum `value` per `key` as `output_col`, tolerating skewed keys.

    Rows are salted by a hash of their value and pre-aggregated, so the per-key window sees one row per salt.
    """
    salted = df.withColumn(
        "lane", F.pmod(F.xxhash64(value), F.lit(shuffle_partitions(df.sparkSession)))
    )
    minima = (
        salted.groupBy(key, "lane")
        .agg(F.min(value).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(Window.partitionBy(key)))
    )
    return salted.join(minima, [key, "lane"]).drop("lane")


def top_rows_by_count(df: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return at most `limit` rows with the largest positive `count_col`, cutting off at a histogram bin edge.

    A sort with a limit would send `limit` rows from every partition to a single task.
    """
    count_bin = F.floor(8 * F.log2(count_col))
    n_rows = 0
    min_bin = math.inf
    for bin_id, n_in_bin in sorted(
        df.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (n_rows := n_rows + n_in_bin) <= limit:
            min_bin = bin_id
    return df.filter(count_bin >= min_bin)


def hashed_sample(df: DataFrame, key: str, n_rows: int, limit: int) -> DataFrame:
    """Sample about `limit` of the `n_rows` rows by key hash, never more. Return all rows if there are fewer."""
    bucket = F.pmod(F.xxhash64(key), F.lit(max(n_rows, 1)))
    return df.filter(bucket < limit).orderBy(bucket, key).limit(limit)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each non-null `doc_id`. Texts are shuffled only if duplicates exist."""
    has_id = F.col("doc_id").isNotNull()
    if not docs.filter(has_id).groupBy("doc_id").count().filter("count > 1").count():
        return docs
    max_text_row = F.max_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("row")
    return checkpoint_and_clean_shuffles(
        docs.filter(has_id)
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
        .union(docs.filter(~has_id))
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one binary `label` per `doc_id`. Nulls and other values are dropped, and conflicts resolve to 1."""
    return (
        labels.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("label").cast("int").alias("label"),
        )
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def sample_labels(labels: DataFrame, docs: DataFrame, per_label: int) -> DataFrame:
    """Sample at most `per_label` documents from each class by a hash of `doc_id`."""
    matched_labels = checkpoint_and_clean_shuffles(
        clean_labels(labels).join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    class_sizes = dict(matched_labels.groupBy("label").count().collect())
    negatives, positives = (
        hashed_sample(
            matched_labels.filter(F.col("label") == label),
            "doc_id",
            class_sizes.get(label, 0),
            per_label,
        )
        for label in (0, 1)
    )
    return negatives.unionByName(positives)
