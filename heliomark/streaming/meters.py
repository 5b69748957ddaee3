"""Streaming jobs over the meter feed."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomark.functions.times import bucket_start
from heliomark.operators import feed_health, telemetry
from heliomark.operators.labels import DEFAULT_RULE, LabelRule
from heliomark.operators.skew import lookup
from heliomark.operators.telemetry import READING_KEY
from heliomark.session import cached, checkpoint_table
from heliomark.sources.label_store import LabelStore
from heliomark.sources.outputs import OutputFolder
from heliomark.sources.tables import FleetTables
from heliomark.sources.versioned import LoadId, VersionedTable
from heliomark.streaming.feeds import FleetStreams, replay_archive

BUCKET_KEY = ["site_id", "bucket_start"]


def _bucket_start_column() -> Column:
    return bucket_start("utc_time", telemetry.INTERVAL_MINUTES).alias("bucket_start")


def _aggregate_generation_buckets(readings_df: DataFrame) -> DataFrame:
    return (
        readings_df.filter(F.col("site_id").isNotNull() & F.col("pv_all").isNotNull())
        .groupBy(*BUCKET_KEY)
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("pv_all").alias("mean_pv"),
            F.max("pv_all").alias("max_pv"),
        )
    )


def stream_resample_telemetry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain `buckets`: five-minute generation per site, with readings deduplicated and corrections applied.

    A correction can lower a maximum or invalidate a reading, so the latest version of every reading
    is stored in `readings`, and the buckets affected by a batch are recomputed. They are looked up
    only in existing partitions; a partition created by the batch is aggregated in full.
    """
    output = OutputFolder(spark, output_dir, "resample-stream")
    readings_table = VersionedTable(output, "readings", "utc_time")
    buckets_table = VersionedTable(output, "buckets", "bucket_start")

    def process_batch(batch_df: DataFrame, load: LoadId) -> None:
        readings_table.merge_records(batch_df, telemetry.latest_versions, load)
        new_readings_df = readings_table.read_new_partitions().select(
            "*", _bucket_start_column()
        )
        with cached(
            readings_table.in_old_partitions(batch_df)
            .select("site_id", _bucket_start_column())
            .distinct()
        ) as affected_keys_df:
            candidates_df = readings_table.near(
                affected_keys_df.withColumnRenamed("bucket_start", "utc_time")
            ).select("*", _bucket_start_column())
            affected_readings_df = lookup(
                candidates_df, affected_keys_df, BUCKET_KEY, "left_semi"
            )
            buckets_table.revise(
                affected_keys_df,
                _aggregate_generation_buckets(
                    new_readings_df.unionByName(affected_readings_df)
                ),
                load,
            )

    streams = FleetStreams(FleetTables(spark, data_dir), output)
    telemetry_df = streams.telemetry()
    versions_df = telemetry_df.select(
        *READING_KEY, "received_at", telemetry.pv_total(telemetry_df).alias("pv_all")
    )
    streams.run(versions_df, process_batch, every)
    return buckets_table.read()


def stream_day_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
    first_day: date = DEFAULT_RULE.first_day,
    end_day: date = DEFAULT_RULE.end_day,
) -> DataFrame:
    """Update `labels` after every batch, relabeling a site's past days when its peak rises."""
    output = OutputFolder(spark, output_dir, "label-stream")
    store = LabelStore(output, LabelRule(first_day, end_day))
    streams = FleetStreams(FleetTables(spark, data_dir), output)
    streams.run(
        telemetry.filter_complete_readings(streams.telemetry()).select(
            "site_id", "dates", "pv_all"
        ),
        store.absorb,
        every,
    )
    return store.labels.read()


def stream_telemetry_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain `gaps`: each site's outages of over an hour, shortened or deleted as late readings arrive.

    The only state is `spans`, the reporting intervals between outages. Each batch reads the spans
    of its own sites and writes only the spans and gaps that change.
    """
    output = OutputFolder(spark, output_dir, "gap-stream")
    spans_table = VersionedTable(output, "spans", "site_id", ["site_id", "first_time"])
    gaps_table = VersionedTable(output, "gaps", "site_id", ["site_id", "gap_start"])

    def process_batch(batch_df: DataFrame, load: LoadId) -> None:
        with cached(feed_health.reporting_spans(batch_df)) as new_spans_df:
            site_ids_df = new_spans_df.select("site_id")
            merged_spans_df = (
                feed_health.merge_spans(
                    spans_table.matching(site_ids_df).unionByName(new_spans_df)
                )
                if spans_table.exists
                else new_spans_df
            )
            spans_table.revise(site_ids_df, merged_spans_df, load)
            gaps_table.revise(
                site_ids_df, feed_health.find_outages(merged_spans_df), load
            )

    streams = FleetStreams(FleetTables(spark, data_dir), output)
    streams.run(
        telemetry.filter_complete_readings(streams.telemetry()).select(*READING_KEY),
        process_batch,
        every,
    )
    return gaps_table.read()


def _with_misplaced_flag(batch_df: DataFrame, marks_df: DataFrame) -> DataFrame:
    last_arrivals_df = marks_df.groupBy("site_id").agg(
        F.max("received_at").alias("last_arrival")
    )
    is_out_of_order = F.coalesce(
        F.col("received_at") < F.col("last_arrival"), F.lit(False)
    )
    return lookup(batch_df, last_arrivals_df, ["site_id"]).select(
        *batch_df.columns, is_out_of_order.alias("misplaced")
    )


def track_arrival_lags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain `lags`: per site and arrival date, how far incoming rows lagged behind the site's latest reading.

    The feed's files should arrive in `received_at` order. If an earlier batch had a row for the same
    site with a later `received_at`, the lag cannot be computed and the row goes to `quarantine/batch=<n>`.
    The state is two high-water mark rows per site, in `marks`. They are written last, so a retried
    batch is evaluated against the same marks.
    """
    output = OutputFolder(spark, output_dir, "lag-stream")
    lags_table = VersionedTable(output, "lags", "received_date")
    marks_table = VersionedTable(output, "marks", "site_id")

    def process_batch(batch_df: DataFrame, load: LoadId) -> None:
        if marks_table.has(load):
            return
        previous_marks_df = None
        if marks_table.exists:
            previous_marks_df = checkpoint_table(
                marks_table.matching(batch_df.select("site_id").distinct())
            )
            flagged_df = _with_misplaced_flag(batch_df, previous_marks_df)
            quarantined_df = flagged_df.filter("misplaced").select(
                *batch_df.columns, F.lit("out_of_arrival_order").alias("reason")
            )
            output.write(f"quarantine/batch={load.number}", quarantined_df)
            batch_df = flagged_df.filter("NOT misplaced").drop("misplaced")
        arrivals_df = feed_health.aggregate_by_arrival_time(batch_df)
        lags_table.merge(
            feed_health.arrival_lags(batch_df, arrivals_df, previous_marks_df),
            feed_health.add_up_lags,
            load,
        )
        marks_table.merge(batch_df, feed_health.arrival_marks, load)

    streams = FleetStreams(FleetTables(spark, data_dir), output)
    streams.run(streams.deliveries(), process_batch, every)
    return lags_table.read()


def stream_out_of_order_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days_per_delivery: int = 365,
) -> DataFrame:
    """Replay the stored telemetry through `track_arrival_lags` to measure how long a day's label stays provisional."""
    output = OutputFolder(spark, output_dir, "lag-stream")

    def run_job(feed_tables: FleetTables) -> DataFrame:
        return track_arrival_lags(spark, feed_tables.data_dir, output.location)

    archive = {
        "telemetry": FleetTables(spark, data_dir).telemetry.select(
            *READING_KEY, "received_at"
        )
    }
    return replay_archive(archive, days_per_delivery, output, run_job)
