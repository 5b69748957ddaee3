"""Exact and approximate quantiles and distinct counts that avoid sorting an entire group in one task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliomark.functions.numeric import nan_to_null_columns
from heliomark.functions.times import bucket_start, month_start
from heliomark.operators.forecasts import with_valid_time
from heliomark.operators.sites import with_site_attributes
from heliomark.operators.skew import lookup, with_running_total
from heliomark.operators.telemetry import INTERVAL_MINUTES
from heliomark.schemas import MEASURES
from heliomark.session import checkpoint_table

# Histogram bins per natural-log unit; adjacent bins are about 6% apart.
BINS_PER_LOG_UNIT = 16

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 1000

# HyperLogLog sketches use 2^14 registers, for a standard error under 1%.
HLL_LG_CONFIG_K = 14

ROLLUP_LABEL = "all"


def exact_percentile(
    df: DataFrame, group_col: str, value_col: str, percentile: int
) -> DataFrame:
    """Return each group's value at ascending rank `ceil(percentile * n / 100)`, without interpolation.

    The first pass builds a coarse histogram to find the bin that contains the target rank. The
    second pass ranks only the distinct values in that bin.
    """
    if not 0 < percentile <= 100:
        raise ValueError(f"the percentile must lie between 1 and 100, not {percentile}")
    bin_index = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * BINS_PER_LOG_UNIT
    )
    binned = df.select(group_col, value_col, bin_index.alias("bin_no"))

    def contains_target_rank(preceding_count: Column) -> Column:
        return (preceding_count < F.col("place")) & (
            F.col("place") <= preceding_count + F.col("count")
        )

    group_window = Window.partitionBy(group_col)
    target_bins = (
        binned.groupBy(group_col, "bin_no")
        .count()
        .withColumns(
            {
                "n_values": F.sum("count").over(group_window),
                "below_bin": F.sum("count").over(group_window.orderBy("bin_no"))
                - F.col("count"),
            }
        )
        .withColumn("place", F.expr(f"(n_values * {percentile:d} + 99) DIV 100"))
        .filter(contains_target_rank(F.col("below_bin")))
        .select(
            group_col, "bin_no", (F.col("place") - F.col("below_bin")).alias("place")
        )
    )
    target_bin_rows = lookup(
        binned, checkpoint_table(target_bins), [group_col, "bin_no"], "inner"
    )
    ranked = with_running_total(
        target_bin_rows.groupBy(group_col, value_col, "place").count(),
        [group_col],
        value_col,
        "count",
    )
    return ranked.filter(contains_target_rank(F.col("total_before"))).select(
        group_col, value_col
    )


def _approx_quantile_columns(
    value_col: str, quantiles: Mapping[str, float]
) -> list[Column]:
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_generation_quantiles(readings: DataFrame) -> DataFrame:
    """Compute the exact count and peak of `pv_all` and its approximate p50, p90 and p99 per site."""
    return readings.groupBy("site_id").agg(
        F.count("*").alias("n_readings"),
        F.max("pv_all").alias("peak_w"),
        *_approx_quantile_columns("pv_all", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
    )


def estimate_forecast_distribution(forecasts: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and the approximate p05, p50 and p95 per valid-time month and measure."""
    measure_values = with_valid_time(forecasts).select(
        month_start("valid_time").alias("month_start"), *nan_to_null_columns(MEASURES)
    )
    profiles = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("n_values"),
            F.min(measure).alias("min_value"),
            F.max(measure).alias("max_value"),
            *_approx_quantile_columns(measure, {"p05": 0.05, "p50": 0.5, "p95": 0.95}),
        )
        for measure in MEASURES
    ]
    monthly_profiles = measure_values.groupBy("month_start").agg(
        F.array(*profiles).alias("profiles")
    )
    return monthly_profiles.select("month_start", F.inline("profiles")).filter(
        F.col("n_values") > 0
    )


def build_coverage_sketches(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Count readings and build HyperLogLog sketches of their sites and five-minute slots, per region and month."""
    bucketed = with_site_attributes(readings, sites, "region_code").withColumn(
        "slot", bucket_start("utc_time", INTERVAL_MINUTES)
    )
    return bucketed.groupBy(
        "region_code", month_start("slot").alias("month_start")
    ).agg(
        F.count("*").alias("n_readings"),
        F.hll_sketch_agg("site_id", HLL_LG_CONFIG_K).alias("sites"),
        F.hll_sketch_agg(F.xxhash64("site_id", "slot"), HLL_LG_CONFIG_K).alias("slots"),
    )


def rollup_coverage_sketches(sketches: DataFrame) -> DataFrame:
    """Merge `build_coverage_sketches` output into estimates per region and month, per region, per month and overall."""

    def estimate_distinct(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(
            f"n_{sketch_col}"
        )

    return (
        sketches.withColumn("year_month", F.date_format("month_start", "yyyy-MM"))
        # Self-union each sketch: an unmerged sketch's estimate depends on input order, which duplicates can change.
        .withColumns({name: F.hll_union(name, name) for name in ("sites", "slots")})
        .cube("region_code", "year_month")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            estimate_distinct("sites"),
            estimate_distinct("slots"),
        )
        .fillna(ROLLUP_LABEL, ["region_code", "year_month"])
    )
