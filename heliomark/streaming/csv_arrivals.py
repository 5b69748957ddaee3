"""Streaming ingestion of telemetry CSV exports from a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from heliomark.operators import exports, labels
from heliomark.schemas import SITE_DAY_KEY
from heliomark.session import cached
from heliomark.sources.csv_files import (
    ExportFolder,
    limit_listing_parallelism,
    store_exports,
)
from heliomark.sources.outputs import OutputFolder
from heliomark.sources.tables import FleetTables
from heliomark.sources.versioned import LoadId, VersionedTable
from heliomark.streaming import feeds

FILES_PER_BATCH = 100_000


def _summarize(totals: DataFrame) -> DataFrame:
    return labels.add_up(totals).withColumn("mean_mid_day", labels.mean_mid_day())


def watch_telemetry_folder(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    text_ids: bool = False,
) -> DataFrame:
    """Maintain `daily_summary` as exports arrive: the reading count, peak and midday mean per site-day.

    Each file is processed exactly once. Invalid files and lines go to `quarantine/batch=<n>`, and
    files that the stream skips, such as zero-byte files, to `quarantine/batch=-1`. Site ids must
    be integers unless `text_ids` is set.
    """
    output = OutputFolder(spark, output_dir, "csv-stream")
    export_folder = ExportFolder(spark, csv_dir)
    output.pin_settings("sites", text_ids=text_ids)
    summary_table = VersionedTable(output, "daily_summary", "date")

    def quarantine_skipped_files() -> None:
        parsed_df = exports.parse_exports(
            export_folder.unwatched(text_ids), exports.GENERATION_LAYOUT
        )
        output.write("quarantine/batch=-1", exports.get_rejected_records(parsed_df))

    def process_batch(files_df: DataFrame, load: LoadId) -> None:
        with cached(
            exports.parse_exports(files_df, exports.GENERATION_LAYOUT)
        ) as parsed_df:
            output.write(
                f"quarantine/batch={load.number}",
                exports.get_rejected_records(parsed_df).hint("rebalance"),
            )
            summary_table.merge(
                labels.aggregate_daily_totals(exports.generation_readings(parsed_df)),
                _summarize,
                load,
            )
        if every:
            quarantine_skipped_files()

    with limit_listing_parallelism(spark):
        feeds.run(
            export_folder.watch(files_per_batch, text_ids), output, process_batch, every
        )
    quarantine_skipped_files()
    return summary_table.read().select(
        *SITE_DAY_KEY, "n_readings", "peak_w", "mean_mid_day"
    )


def stream_csv_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archived telemetry exports to a folder and summarize them with `watch_telemetry_folder`."""
    output = OutputFolder(spark, output_dir, "csv-stream")
    csv_dir = store_exports(
        FleetTables(spark, data_dir).telemetry_files, output.path("telemetry_csv")
    )
    return watch_telemetry_folder(spark, csv_dir, output.location)
