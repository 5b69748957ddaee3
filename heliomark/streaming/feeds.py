"""Helpers to read feeds as streams, run streaming queries, and replay an archive in arrival order."""

import re
from collections.abc import Callable, Mapping
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from heliomark.functions.times import utc_now
from heliomark.operators.telemetry import pv_channels
from heliomark.schemas import CHANNELS, FORECAST_SCHEMA, TELEMETRY_SCHEMA
from heliomark.sources.outputs import OutputFolder
from heliomark.sources.tables import FleetTables
from heliomark.sources.versioned import LoadId

# Caps the micro-batch size, so that a large backlog is processed and committed incrementally.
BATCH_BYTES_SETTING = "spark.heliomark.batchBytes"
DEFAULT_BATCH_BYTES = 256 << 30


def _infer_feed_schema(
    tables: FleetTables, name: str, modified_after: datetime | None = None
) -> StructType | None:
    """Return the merged schema of a feed's files, optionally filtered by modification time, or None if there are none."""
    reader = tables.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
    if modified_after:
        reader = reader.options(
            modifiedAfter=f"{modified_after:%Y-%m-%dT%H:%M:%S}", timeZone="UTC"
        )
    try:
        return reader.parquet(tables.path(name)).schema
    except AnalysisException as error:
        if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            raise
        return None


class FleetStreams:
    """Streaming sources over a fleet's tables for a job that writes to `output`. Each file is read once, oldest first."""

    def __init__(self, tables: FleetTables, output: OutputFolder):
        self._tables, self._output = tables, output
        self._channels_checked: datetime | None = None

    def telemetry(self) -> DataFrame:
        """Stream the meter feed with the solar channels found in its files, or the defaults if it has no files.

        The channels are pinned for the job. Totals over different channels are not comparable, so
        the job fails if files with other solar channels appear.
        """
        schema = self._check_channels() or self._pin_channels(TELEMETRY_SCHEMA)
        time_fields = [
            field
            for field in TELEMETRY_SCHEMA
            if field.name not in ("site_id", *CHANNELS)
        ]
        channel_fields = [schema[name] for name in pv_channels(schema.names)]
        return self._stream(
            "telemetry", StructType([schema["site_id"], *time_fields, *channel_fields])
        )

    def deliveries(self) -> DataFrame:
        """Stream only the site id, event time and arrival time of the meter feed."""
        return self._with_site_id(
            "telemetry", [TELEMETRY_SCHEMA["utc_time"], TELEMETRY_SCHEMA["received_at"]]
        )

    def forecasts(self) -> DataFrame:
        return self._with_site_id(
            "forecasts", [field for field in FORECAST_SCHEMA if field.name != "site_id"]
        )

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, LoadId], None],
        every: str | None,
    ) -> None:
        """Run a stream built from these feeds, rechecking any pinned channels before each batch if `every` is set."""

        def validate_and_process(batch_df: DataFrame, load: LoadId) -> None:
            if every and self._channels_checked:
                self._check_channels()
            process_batch(batch_df, load)

        run(stream_df, self._output, validate_and_process, every)

    def _check_channels(self) -> StructType | None:
        last_checked, self._channels_checked = (
            self._channels_checked,
            utc_now() - timedelta(minutes=1),
        )
        schema = _infer_feed_schema(self._tables, "telemetry", last_checked)
        return schema and self._pin_channels(schema)

    def _pin_channels(self, schema: StructType) -> StructType:
        self._output.pin_settings(
            "feed", solar_channels=sorted(pv_channels(schema.names))
        )
        return schema

    def _with_site_id(self, name: str, fields: list[StructField]) -> DataFrame:
        """Stream `fields` along with `site_id`, whose type is inferred from the files."""
        site_id_field = (_infer_feed_schema(self._tables, name) or TELEMETRY_SCHEMA)[
            "site_id"
        ]
        return self._stream(name, StructType([site_id_field, *fields]))

    def _stream(self, name: str, schema: StructType) -> DataFrame:
        spark = self._tables.spark
        reader = spark.readStream.schema(schema).options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=spark.conf.get(
                BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
            ),
            # A late file may have an old modification time; by default Spark ignores files older than a week.
            maxFileAge="36500d",
        )
        # The file source requires a directory. Using a glob pattern lets the path be a single file too.
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", self._tables.data_dir)
        return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")


def run(
    stream_df: DataFrame,
    output: OutputFolder,
    process_batch: Callable[[DataFrame, LoadId], None],
    every: str | None,
) -> None:
    """Call `process_batch` on each micro-batch until the input is drained, or indefinitely at the interval `every`.

    After a failure, the last batch is retried with the same `LoadId`.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, LoadId("feed", batch_id))
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", output.path("_stream")).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not output.names_in("_stream/commits"):
        # Spark runs no batch on a feed without files, so process an empty one to create the job's tables.
        process_batch(
            stream_df.sparkSession.createDataFrame([], stream_df.schema),
            LoadId("no input"),
        )


def _move_files_to_feed(output: OutputFolder, source_dir: str, target_dir: str) -> None:
    """Move a folder into a feed, setting modification times so that a stream reads its files in part-number order."""
    file_names = sorted(
        output.names_in(source_dir), key=lambda name: (int(name.split("-")[1]), name)
    )
    output.date_in_order([f"{source_dir}/{name}" for name in file_names])
    output.move(source_dir, target_dir)


def replay_archive(
    archive: Mapping[str, DataFrame],
    days_per_delivery: int,
    output: OutputFolder,
    run_job: Callable[[FleetTables], DataFrame],
) -> DataFrame:
    """Replay archived tables, keyed by name, in `received_at` order for jobs that depend on arrival order.

    The tables are range-partitioned into files and split into deliveries once, so a batch may end
    after any file. Each delivery is then moved into a feed folder and `run_job` is called on the
    feeds; its last result is returned. An interrupted replay resumes with the remaining deliveries.
    """
    if days_per_delivery < 1:
        raise ValueError(
            f"a delivery must cover at least one day, not {days_per_delivery}"
        )
    output.pin_settings("replay", days_per_delivery=days_per_delivery)
    delivery_col = F.floor(F.unix_date(F.to_date("received_at")) / days_per_delivery)
    pending_deliveries: dict[int, list[str]] = {}
    for name, df in archive.items():
        output.make(f"feeds/{name}.parquet")
        if not output.exists(f"undelivered/{name}/_SUCCESS"):
            # An empty file makes the feed's schema available before its first delivery.
            output.write(f"feeds/{name}.parquet/columns", df.limit(0))
            # Include the source partition id to avoid skew when a backlog shares a single arrival time.
            partitioned_df = df.repartitionByRange(
                "received_at", F.spark_partition_id()
            ).withColumn("delivery", delivery_col)
            writer = partitioned_df.write.mode("overwrite").options(
                partitionOverwriteMode="static", maxRecordsPerFile=0
            )
            writer.partitionBy("delivery").parquet(output.path(f"undelivered/{name}"))
        for partition_dir in output.names_in(f"undelivered/{name}"):
            pending_deliveries.setdefault(
                int(partition_dir.removeprefix("delivery=")), []
            ).append(name)

    feed_tables = FleetTables(output.spark, output.path("feeds"))
    result = None
    for delivery_id in sorted(pending_deliveries):
        for name in pending_deliveries[delivery_id]:
            _move_files_to_feed(
                output,
                f"undelivered/{name}/delivery={delivery_id}",
                f"feeds/{name}.parquet/delivery-{delivery_id}",
            )
        result = run_job(feed_tables)
    return run_job(feed_tables) if result is None else result
