"""Jobs that inspect CSV exports and ingest them into tables."""

from collections.abc import Callable
from dataclasses import replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomark.operators import exports
from heliomark.operators.exports import FILE_KEY, ExportLayout
from heliomark.session import cached, checkpoint_table, new_run_folder, spread
from heliomark.sources.csv_files import (
    ExportFolder,
    assign_site_ids,
    has_text_ids,
    store_exports,
)
from heliomark.sources.object_store import (
    ObjectStore,
    bucket_and_key,
    get_configured_store,
)
from heliomark.sources.outputs import LoadLog, OutputFolder
from heliomark.sources.tables import FleetTables
from heliomark.sources.typed_csv import read_typed_csv


def _ingest(
    csv_dir: str,
    layout: ExportLayout,
    to_rows: Callable[[DataFrame], DataFrame],
    output: OutputFolder,
    table: str,
    text_ids: bool,
) -> DataFrame:
    """Incrementally ingest files whose paths are not yet in `loaded_files`, appending to `table` and `quarantine`."""
    folder = ExportFolder(output.spark, csv_dir)
    load_log = LoadLog(output)
    files = folder.files()
    if load_log.n_finished:
        text_ids = ("site_id", "string") in output.spark.read.parquet(
            load_log.finished_paths("loaded_files")[0]
        ).dtypes
    else:
        text_ids = text_ids or has_text_ids(files)
    loaded_files = load_log.read("loaded_files", like=files.select("path"))
    new_files = assign_site_ids(files.join(loaded_files, "path", "left_anti"), text_ids)
    with cached(exports.parse_exports(folder.read(new_files), layout)) as parsed_lines:
        valid_rows = to_rows(parsed_lines)
        load_log.write(table, valid_rows)
        load_log.write(
            "quarantine", exports.get_rejected_records(parsed_lines).hint("rebalance")
        )
        load_log.write("loaded_files", new_files.select(*FILE_KEY, "path"))
        load_log.finish()
    return load_log.read(table, like=valid_rows)


def ingest_telemetry_folder(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    *,
    text_ids: bool = False,
    fractional_seconds: bool = False,
) -> DataFrame:
    """Ingest a folder of telemetry exports with arbitrary channels, as one row per line and channel.

    Valid lines go to `readings`; invalid lines and files go to `quarantine` with a reason. Paths
    ingested by an earlier run are skipped. Returns all readings ingested so far.

    The first load determines the site id type: string if any id is not an integer or `text_ids`
    is set. Later files whose ids do not match that type are quarantined.
    """
    output = OutputFolder(spark, output_dir, "telemetry-ingest")
    layout = replace(exports.TELEMETRY_LAYOUT, fractions=fractional_seconds)
    return _ingest(
        csv_dir, layout, exports.channel_readings, output, "readings", text_ids
    )


def ingest_forecast_folder(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    *,
    text_ids: bool = False,
    fractional_seconds: bool = False,
) -> DataFrame:
    """Ingest a folder of forecast exports into the typed `forecasts` table, matching columns by name.

    Behaves like `ingest_telemetry_folder`. Files from `forecast_backfill` require `fractional_seconds`.
    """
    output = OutputFolder(spark, output_dir, "forecast-ingest")
    layout = replace(exports.FORECAST_LAYOUT, fractions=fractional_seconds)
    return _ingest(
        csv_dir, layout, exports.forecast_rows, output, "forecasts", text_ids
    )


def telemetry_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the archived telemetry exports into CSV files and load them with `ingest_telemetry_folder`."""
    output = OutputFolder(spark, output_dir, "telemetry-ingest")
    csv_dir = store_exports(
        FleetTables(spark, data_dir).telemetry_files, output.path("telemetry_csv")
    )
    return ingest_telemetry_folder(spark, csv_dir, output.location)


def forecast_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the archived forecast exports into CSV files and load them with `ingest_forecast_folder`."""
    output = OutputFolder(spark, output_dir, "forecast-ingest")
    csv_dir = store_exports(
        FleetTables(spark, data_dir).forecast_files, output.path("forecast_csv")
    )
    return ingest_forecast_folder(spark, csv_dir, output.location)


def _round_trip_through_store(files: DataFrame, base_path: str) -> DataFrame:
    """Write each export to the object store by bucket and key, and return its row with the content read back."""
    store = ObjectStore(files.sparkSession, base_path)
    store.put(files, bucket_and_key(), F.col("csv_text"))
    return store.read(
        files.select("file_id", "site_id", "bucket_name", "object_key"),
        bucket_and_key(),
        "csv_text",
    )


def _resolve_store_base(spark: SparkSession, store_dir: str | None) -> str:
    return store_dir or get_configured_store() or new_run_folder(spark, "object-store")


def object_store_csv_audit(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Round-trip every export through the object store, and report its validity and rejected line count.

    The store root is `store_dir`, falling back to `HELIOMARK_OBJECT_STORE`. Telemetry and
    forecasts use separate folders because object keys are only unique within each kind.
    """
    tables = FleetTables(spark, data_dir)
    base_path = _resolve_store_base(spark, store_dir)

    def audit_exports(kind: str, files: DataFrame, layout: ExportLayout) -> DataFrame:
        objects = _round_trip_through_store(files, f"{base_path}/{kind}").drop(
            "site_id"
        )
        return exports.summarize_files(objects, layout).select(
            F.lit(kind).alias("kind"), "*"
        )

    return audit_exports(
        "telemetry", tables.telemetry_files, exports.TELEMETRY_LAYOUT
    ).unionByName(
        audit_exports("forecast", tables.forecast_files, exports.FORECAST_LAYOUT)
    )


def object_store_scan(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write the forecast exports to the object store, and read their valid lines back as typed rows."""
    objects = _round_trip_through_store(
        FleetTables(spark, data_dir).forecast_files,
        f"{_resolve_store_base(spark, store_dir)}/forecast",
    )
    return exports.forecast_rows(
        exports.parse_exports(objects, exports.FORECAST_LAYOUT)
    )


def import_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, inferring the schema from the values.

    Fields may be quoted. Timestamps without a time zone are treated as UTC, and an unnamed index column is dropped.
    """
    return read_typed_csv(spark, csv_path)


def scan_export_folder(
    spark: SparkSession, csv_dir: str, kind: Literal["telemetry", "forecast"]
) -> DataFrame:
    """Read the valid lines of exports with differing headers into one typed table, merging their schemas."""
    folder = ExportFolder(spark, csv_dir)
    layout = ExportLayout(has_wall_clock=kind == "telemetry", fractions=True)
    files = folder.files()
    parsed_lines = checkpoint_table(
        exports.parse_exports(
            folder.read(assign_site_ids(files, has_text_ids(files))), layout
        )
    )
    return exports.to_wide_table(parsed_lines, layout)


def csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the archived forecast exports and read all columns, including optional ones, with `scan_export_folder`."""
    output = OutputFolder(spark, output_dir, "csv-scan")
    csv_dir = store_exports(
        FleetTables(spark, data_dir).forecast_files, output.path("forecast_csv")
    )
    return scan_export_folder(spark, csv_dir, "forecast")


def csv_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of every telemetry export, and flag which columns are solar channels."""
    return exports.build_column_catalog(
        spread(FleetTables(spark, data_dir).telemetry_files, "file_id")
    )
