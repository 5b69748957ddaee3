"""Reports on daily labels: class balance, low streaks, peer comparison, labeler agreement and label changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliomark.functions.times import month_start
from heliomark.operators.labels import is_high, with_day_no
from heliomark.operators.sites import with_site_attributes
from heliomark.schemas import SITE_DAY_KEY
from heliomark.session import checkpoint_table


def balance_by_region_month(labels: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the labeled site and day counts and the share of high days per region and month."""
    site_months = labels.groupBy(
        "site_id", month_start("date").alias("month_start")
    ).agg(F.count("*").alias("n_days"), F.count_if(is_high()).alias("n_high"))
    return (
        with_site_attributes(site_months, sites, "region_code")
        .groupBy("region_code", "month_start")
        .agg(
            F.count("*").alias("n_sites"),
            F.sum("n_days").alias("n_days"),
            F.sum("n_high").alias("n_high"),
        )
        .withColumn("high_share", F.col("n_high") / F.col("n_days"))
    )


def find_low_streaks(labels: DataFrame) -> DataFrame:
    """Find each site's streaks of consecutive low calendar days. `recovered` is true if the next day is high."""
    date_window = Window.partitionBy("site_id").orderBy("date")
    next_day_high = (
        F.lead("date").over(date_window) == F.date_add("date", 1)
    ) & F.lead(is_high()).over(date_window)
    low_days = labels.withColumn(
        "high_tomorrow", F.coalesce(next_day_high, F.lit(False))
    ).filter(~is_high())
    # Gaps and islands: date minus row number is constant within a streak, so it serves as the grouping key.
    return (
        with_day_no(low_days)
        .groupBy("site_id", F.date_sub("date", "day_no").alias("run"))
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("n_days"),
            F.min("mean_mid_day").alias("lowest_mid_day"),
            F.bool_or("high_tomorrow").alias("recovered"),
        )
        .drop("run")
    )


def compare_low_days_to_peers(
    labels: DataFrame, sites: DataFrame, min_peers: int = 2
) -> DataFrame:
    """For each low day, count the other labeled sites in the same postcode and how many of them were high.

    A day is `suspect` if it has at least `min_peers` peers and most of them were high. Peer counts
    come from one aggregate per postcode and date, which avoids a pairwise self-join of sites.
    """
    postcode_labels = checkpoint_table(
        with_site_attributes(
            labels.select(*SITE_DAY_KEY, "pv_labeled"), sites, "postcode"
        )
    )
    peer_counts = (
        postcode_labels.filter(F.col("postcode").isNotNull())
        .groupBy("postcode", "date")
        .agg(
            (F.count("*") - 1).alias("n_peers"),
            F.count_if(is_high()).alias("n_peers_high"),
        )
    )
    return (
        postcode_labels.filter(~is_high())
        .join(peer_counts, ["postcode", "date"], "left")
        .select(*SITE_DAY_KEY, "n_peers", "n_peers_high")
        .fillna(0, ["n_peers", "n_peers_high"])
        .withColumn(
            "suspect",
            (F.col("n_peers") >= min_peers)
            & (2 * F.col("n_peers_high") > F.col("n_peers")),
        )
    )


def compute_labeler_agreement(
    peak_labels: DataFrame, temperature_labels: DataFrame
) -> DataFrame:
    """Compute the two labelers' confusion matrix and Cohen's kappa per site, over days that have a temperature."""
    valid_temperature_labels = temperature_labels.filter(
        F.col("winter_weather").isNotNull()
    )
    matched = peak_labels.select(*SITE_DAY_KEY, is_high().alias("bright")).join(
        valid_temperature_labels.select(*SITE_DAY_KEY, is_high().alias("warm")),
        SITE_DAY_KEY,
    )
    high_by_peak = F.col("bright")
    high_by_temperature = F.col("warm")
    counts = matched.groupBy("site_id").agg(
        F.count_if(high_by_peak & high_by_temperature).alias("both_high"),
        F.count_if(high_by_peak & ~high_by_temperature).alias("peak_only"),
        F.count_if(~high_by_peak & high_by_temperature).alias("temperature_only"),
        F.count_if(~high_by_peak & ~high_by_temperature).alias("both_low"),
    )
    both_high, peak_only, temperature_only, both_low = map(F.col, counts.columns[1:])
    kappa_denominator = (both_high + peak_only) * (peak_only + both_low) + (
        both_high + temperature_only
    ) * (temperature_only + both_low)
    return counts.withColumns(
        {
            "agreement": (both_high + both_low)
            / (both_high + peak_only + temperature_only + both_low),
            "kappa": F.try_divide(
                2 * (both_high * both_low - peak_only * temperature_only),
                kappa_denominator,
            ),
        }
    )


def diff_labels(labels: DataFrame, old_labels: DataFrame) -> DataFrame:
    """Add each day's `old_label` to `labels` and classify the `change` as `new`, `flipped` or `same`."""
    old_label = F.col("old_label")
    change_type = (
        F.when(old_label.isNull(), "new")
        .when(old_label != F.col("pv_labeled"), "flipped")
        .otherwise("same")
    )
    previous_labels = old_labels.select(
        *SITE_DAY_KEY, F.col("pv_labeled").alias("old_label")
    )
    return labels.join(previous_labels, SITE_DAY_KEY, "left").withColumn(
        "change", change_type
    )
