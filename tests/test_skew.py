"""Test the code paths for large or skewed data, using low thresholds to trigger them."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from heliomark.cli import discover_jobs
from heliomark.operators import skew
from heliomark.operators.quantiles import exact_percentile
from heliomark.session import shuffle_partitions
from heliomark.sources import csv_files
from tests.checks import assert_same_rows, run_reference_query, collect_sorted_rows


@pytest.fixture
def nothing_fits(configure):
    configure(skew.BROADCAST_BYTES_SETTING, 0)
    configure(skew.ROWS_PER_SALT_SETTING, 500)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def test_salting_distributes_duplicate_rows_and_replicates_only_hot_keys(
    spark, nothing_fits
):
    fact_df = spark.range(0, 6000, numPartitions=8).select(
        F.expr("IF(id % 3 = 0, 0, id) AS key")
    )
    fact_df, dim_df = skew.salt_hot_keys(fact_df, spark.range(3).toDF("key"), ["key"])
    assert (
        collect_sorted_rows(
            fact_df.where("key = 0").groupBy(skew.SALT_COLUMN).count(), "count"
        )
        == [500] * 4
    )
    assert collect_sorted_rows(dim_df, "key", skew.SALT_COLUMN) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 0),
        (2, 0),
    ]


def test_salt_count_is_capped_relative_to_shuffle_partitions(spark, configure):
    configure(skew.ROWS_PER_SALT_SETTING, 1)
    single_key_df = spark.range(5000).select((F.col("id") * 0).alias("key"))
    _, dim_df = skew.salt_hot_keys(single_key_df, spark.range(1).toDF("key"), ["key"])
    assert dim_df.count() == skew.SALTS_PER_PARTITION * shuffle_partitions(spark)


def test_duplicate_rows_are_written_by_multiple_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(csv_files, "useful_tasks", lambda session: 8)
    duplicates_df = spark.range(0, 4000, numPartitions=4).selectExpr(
        "id * 0 AS site_id", "string(id * 0) AS time"
    )
    csv_files.write_site_csv(
        duplicates_df, str(tmp_path), order="time", split_sites=True
    )
    assert [
        len(file.read_text().splitlines()) for file in tmp_path.glob("site_id=0/*.csv")
    ] == [1001] * 4


def test_dimension_is_broadcast_only_within_size_threshold(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(skew.BROADCAST_BYTES_SETTING, 1000)
    for length, is_broadcast in [(10, True), (1000, False)]:
        dim_df = spark.range(5).withColumn("text", F.repeat(F.lit("x"), length))
        skew.lookup(spark.range(100), dim_df, ["id"]).explain()
        assert ("SortMergeJoin" not in capsys.readouterr().out) == is_broadcast


@pytest.mark.parametrize(
    "name",
    [
        "forecast_for_anchor",
        "telemetry_range_fetch",
        "readings_with_known_forecast",
        "backfill_gap_fallback",
    ],
)
def test_results_are_unchanged_when_broadcast_is_disabled(
    spark, awkward_dir, nothing_fits, name
):
    assert_same_rows(
        discover_jobs()[name](spark, awkward_dir),
        run_reference_query(awkward_dir, name),
    )


def test_range_partitions_are_bounded_and_hot_key_is_aggregated_separately(
    spark, nothing_fits, configure
):
    configure(skew.ROWS_PER_TASK_SETTING, 1000)
    fact_df = spark.range(0, 6000, numPartitions=8).select(
        F.expr("IF(id % 3 = 0, 0, nullif(id, 1)) AS key")
    )
    counts_df = skew.aggregate_range_partitioned(
        fact_df, ["key"], lambda df: df.groupBy("key").count()
    )
    assert_same_rows(counts_df, fact_df.groupBy("key").count())
    counts_by_task = (
        counts_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .groupby("task")["count"]
    )
    *other_sizes, hot_size = sorted(counts_by_task.sum())
    assert hot_size == 2000 and max(other_sizes) <= 1000


def test_range_partitions_are_balanced_and_split_only_boundary_blocks(spark, configure):
    configure(skew.ROWS_PER_TASK_SETTING, 10_000)
    keys = ["site", "time"]
    site_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 101 - 50 END AS site"
    )
    fact_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        site_expr, "nullif(id DIV 4, 7) AS time"
    )
    counts_df = skew.aggregate_range_partitioned(
        fact_df, keys, lambda df: skew.group_by_keys(df, keys).count(), F.col("site")
    )
    assert_same_rows(counts_df, fact_df.groupBy(*keys).count())
    with_task_df = counts_df.withColumn("task", F.spark_partition_id())
    assert collect_sorted_rows(
        with_task_df.groupBy("task").sum("count"), "sum(count)"
    ) == pytest.approx([10_000] * 6, rel=0.05)
    assert (
        with_task_df.select("site", "task").distinct().count()
        <= fact_df.select("site").distinct().count() + 5
    )


def test_running_totals_accumulate_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(900).select(
        F.expr("int(id >= 700) AS group"), (-F.col("id")).alias("order"), "id"
    )
    result = (
        skew.with_running_total(df, ["group"], "order", "id")
        .toPandas()
        .sort_values("order")
    )
    assert list(result.total_before) == list(
        result.groupby("group").id.cumsum() - result.id
    )


@pytest.mark.parametrize("percent", [1, 99])
def test_percentiles_are_exact_for_any_distribution(spark, configure, percent):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = np.random.default_rng(3)
    samples = {
        "wide": rng.standard_cauchy(1001) * 1e3,
        "one bin": 5000 + rng.random(3000) * 1e-6,
        "mostly zero": np.append(np.zeros(198), [1e300, 7.0]),
        "negative": -rng.random(100),
        "single": np.array([3.5]),
    }
    pdf = pd.concat(
        pd.DataFrame({"group": name, "value": values})
        for name, values in samples.items()
    )
    assert dict(
        exact_percentile(
            spark.createDataFrame(pdf), "group", "value", percent
        ).collect()
    ) == {
        name: sorted(values)[math.ceil(percent * len(values) / 100) - 1]
        for name, values in samples.items()
    }
