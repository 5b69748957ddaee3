"""Skew-resistant joins, aggregations and running totals for data in which one key holds a large share of the rows."""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from heliomark.functions.numeric import quoted
from heliomark.session import (
    checkpoint_table,
    shuffle_partitions,
    create_local_dataframe,
    useful_tasks,
)

BROADCAST_BYTES_SETTING = "spark.heliomark.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

ROWS_PER_SALT_SETTING = "spark.heliomark.rowsPerLane"
DEFAULT_ROWS_PER_SALT = 100_000

ROWS_PER_TASK_SETTING = "spark.heliomark.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

# Below this row count, a separate task or output file is not worth the overhead.
MIN_ROWS_PER_TASK = 50_000

# Expected number of rows sampled from a full salt bucket when estimating key frequencies.
SAMPLES_PER_SALT = 100

# Caps the broadcast list of hot keys. Any key cut from the list holds under 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000

# Salted keys are hash-partitioned, and this many salts per partition is enough to spread a key evenly.
SALTS_PER_PARTITION = 8

# Caps the broadcast list of blocks used for range partitioning. Block IDs are taken modulo this value.
MAX_BLOCKS = 100_000

SALT_COLUMN = "lane"
RANGE_COLUMN = "_range"


def _get_rows_per_salt(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )


def _size_in_bytes(df: DataFrame) -> int:
    """Estimate the size of a flat DataFrame as Spark rows: eight bytes per field, plus string and binary data."""
    row_bytes = F.lit(8 * (len(df.columns) + 1))
    for field in df.schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot measure the nested column {field.name}")
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes = row_bytes + F.coalesce(
                F.octet_length(quoted(field.name)), F.lit(0)
            )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def lookup(
    fact_df: DataFrame, dimension_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large fact table to a dimension table that may grow with the fleet (left, inner, semi or anti).

    The dimension's size is computed first, so it should be cheap to evaluate or checkpointed. If it
    fits within `spark.heliomark.broadcastBytes`, it is broadcast and the fact table is not shuffled.
    Otherwise both sides are shuffled in a salted join.
    """
    broadcast_threshold = int(
        fact_df.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    if _size_in_bytes(dimension_df) <= broadcast_threshold:
        return fact_df.join(F.broadcast(dimension_df), list(keys), how)
    return salted_join(fact_df, dimension_df, keys, how)


def salted_join(
    fact_df: DataFrame, dimension_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts hot keys to spread them across tasks. Scans `fact_df` twice."""
    fact_df, dimension_df = salt_hot_keys(fact_df, dimension_df, keys)
    return fact_df.join(dimension_df, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def salt_hot_keys(
    fact_df: DataFrame, dimension_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column, `lane`, to both DataFrames to limit the number of fact rows per key and salt.

    A hot key's fact rows are spread over several salts and its dimension rows are replicated for
    each one; all other keys have a single salt. The salt is derived from the input partition ID,
    so even identical rows can be separated, and a retried task assigns the same salts.
    """
    rows_per_salt = _get_rows_per_salt(fact_df)
    hot_keys = checkpoint_table(
        fact_df.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("n_lanes"))
        .filter(F.col("n_lanes") > 1)
        .orderBy(F.desc("n_lanes"))
        .limit(MAX_HOT_KEYS)
    )
    max_salts = SALTS_PER_PARTITION * shuffle_partitions(fact_df.sparkSession)
    n_salts = F.least(F.coalesce("n_lanes", F.lit(1)), F.lit(max_salts))
    row_salt = F.pmod(F.spark_partition_id(), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return (
        fact_df.join(F.broadcast(hot_keys), list(keys), "left")
        .withColumn(SALT_COLUMN, row_salt)
        .drop("n_lanes"),
        dimension_df.join(F.broadcast(hot_keys), list(keys), "left")
        .withColumn(SALT_COLUMN, all_salts)
        .drop("n_lanes"),
    )


def compute_task_count(spark: SparkSession, n_rows: float) -> int:
    """Return a task count for `n_rows` that respects `spark.heliomark.rowsPerTask` and avoids idle cores."""
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(
        math.ceil(n_rows / rows_per_task),
        min(int(n_rows // MIN_ROWS_PER_TASK), useful_tasks(spark)),
        1,
    )


def group_by_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by `keys`, avoiding a second shuffle if `aggregate_range_partitioned` has partitioned `df` by block."""
    return (
        df.groupBy(*keys, RANGE_COLUMN)
        if RANGE_COLUMN in df.columns
        else df.groupBy(*keys)
    )


def _block_sizes_and_hot_keys(
    df: DataFrame, block: Column, key_hash: Column
) -> tuple[dict[int, int], list[int]]:
    """Return exact row counts ordered by block ID and the hashes of hot keys found by sampling, in one pass."""
    not_sampled = 0
    fraction = SAMPLES_PER_SALT / _get_rows_per_salt(df)
    sampled_hash = F.when(F.rand(seed=0) < fraction, key_hash).otherwise(not_sampled)
    counts = (
        df.select(block.alias("block"), sampled_hash.alias("key_hash"))
        .groupBy("block", "key_hash")
        .count()
    )
    hot_key = F.when(
        (F.col("key_hash") != not_sampled) & (F.col("count") > SAMPLES_PER_SALT),
        F.col("key_hash"),
    )
    sizes, sample_counts = Counter(), Counter()
    for block_id, key, n_rows in (
        counts.groupBy("block", hot_key).sum("count").collect()
    ):
        sizes[block_id] += n_rows
        if key is not None:
            sample_counts[key] += n_rows
    return dict(sorted(sizes.items())), [
        key for key, _ in sample_counts.most_common(MAX_HOT_KEYS)
    ]


def _in_blocks(
    df: DataFrame, block: Column, key_hash: Column, sizes: dict[int, int], n_ranges: int
) -> DataFrame:
    """Repartition into equal ranges by cumulative block size. Blocks that span a boundary are split by key hash."""
    end_offsets = accumulate(sizes.values())
    spans = (
        {"_block": block_id, "_size": sizes[block_id], "_end": end}
        for block_id, end in zip(sizes, end_offsets, strict=True)
    )
    layout_df = create_local_dataframe(
        df.sparkSession, spans, "_block long, _size long, _end long"
    )
    offset = F.col("_end") - F.col("_size") + F.pmod(key_hash, "_size")
    range_id = (offset * n_ranges / max(sum(sizes.values()), 1)).cast("int")
    assigned_df = df.join(
        F.broadcast(layout_df), block == F.col("_block"), "left"
    ).select(range_id.alias(RANGE_COLUMN), "*")
    return assigned_df.drop(*layout_df.columns).repartitionById(n_ranges, RANGE_COLUMN)


def aggregate_range_partitioned(
    df: DataFrame,
    keys: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    block: Column | None = None,
) -> DataFrame:
    """Apply `aggregate_fn`, an aggregation by `keys`, and return size-bounded range partitions ready to write.

    When most keys have a single row, aggregating first saves nothing and the result needs a second
    shuffle, so rows are range-partitioned first and aggregated in place. Only hot keys are
    aggregated before their shuffle, and are appended as separate partitions. An initial pass sizes
    the ranges and detects hot keys by sampling, which affects where a row is aggregated but never
    excludes it. `df` is scanned several times, so it should be cheap to compute.

    Spark runs an extra pass to sample range boundaries. If `block` is given, the boundaries come
    from the block row counts instead, and `aggregate_fn` should use `group_by_keys`. `block` is an
    integer expression derived from the keys that is equal for rows that are written together.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    block_id = (
        F.lit(0) if block is None else F.coalesce(F.pmod(block, MAX_BLOCKS), F.lit(-1))
    )
    sizes, hot_hashes = _block_sizes_and_hot_keys(df, block_id, key_hash)
    n_ranges = compute_task_count(spark, sum(sizes.values()))

    def repartition_and_aggregate(subset_df: DataFrame) -> DataFrame:
        if block is None:
            return aggregate_fn(subset_df.repartitionByRange(n_ranges, *keys))
        # Removing hot keys changes the block sizes, so recount them.
        subset_sizes = (
            _block_sizes_and_hot_keys(subset_df, block_id, key_hash)[0]
            if hot_hashes
            else sizes
        )
        return aggregate_fn(
            _in_blocks(subset_df, block_id, key_hash, subset_sizes, n_ranges)
        ).drop(RANGE_COLUMN)

    if not hot_hashes:
        return repartition_and_aggregate(df)
    hot_keys = F.broadcast(
        create_local_dataframe(
            spark, ({"_hash": value} for value in hot_hashes), "_hash long"
        )
    )
    hot_df, remaining_df = (
        df.join(hot_keys, key_hash == F.col("_hash"), how)
        for how in ("left_semi", "left_anti")
    )
    return repartition_and_aggregate(remaining_df).unionByName(aggregate_fn(hot_df))


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add `total_before`: the sum of `value_col` over rows in the same group with a smaller `order_col`.

    `order_col` must be unique within a group. A plain window would sort each group in a single
    task. Instead, rows are split into equal-sized range partitions that are summed independently,
    and only the partition totals are combined in one task.
    """
    partitioned_df = checkpoint_table(
        df.repartitionByRange(*group_cols, order_col).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    range_key = [*group_cols, "range_no"]
    group_window = Window.partitionBy(*group_cols).orderBy("range_no")
    offsets = (
        partitioned_df.groupBy(*range_key)
        .agg(F.sum(value_col).alias("range_total"))
        .select(
            *range_key,
            (F.sum("range_total").over(group_window) - F.col("range_total")).alias(
                "offset"
            ),
        )
    )
    range_window = (
        Window.partitionBy(*range_key)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(offsets, range_key)
        .withColumn(
            "total_before",
            F.col("offset") + F.sum(value_col).over(range_window) - F.col(value_col),
        )
        .drop("range_no", "offset")
    )
