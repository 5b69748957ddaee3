"""Jobs that incrementally update stored tables as new data arrives. All are safe to interrupt and rerun."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomark.functions.numeric import nan_to_null_columns
from heliomark.functions.times import timestamp_literal
from heliomark.operators import label_reports, quality, telemetry, temperatures
from heliomark.operators.labels import LABEL_COLUMNS
from heliomark.schemas import FORECAST_SCHEMA, require_schema
from heliomark.session import create_local_dataframe
from heliomark.sources.label_store import LabelStore
from heliomark.sources.outputs import OutputFolder
from heliomark.sources.tables import FleetTables
from heliomark.sources.versioned import LoadId, VersionedTable

# Rows received before this cutoff form the initial load; the rest are merged incrementally.
INITIAL_LOAD_END = datetime(2022, 8, 1)


def _split_initial_and_incremental(
    raw_telemetry: DataFrame, cut: datetime
) -> tuple[DataFrame, DataFrame]:
    is_initial = F.col("received_at") < timestamp_literal(cut)
    return raw_telemetry.filter(is_initial), raw_telemetry.filter(~is_initial)


def merge_deliveries(target_table: VersionedTable, batch: DataFrame) -> None:
    """Upsert raw telemetry into a table of current readings. The merge is idempotent and independent of load order."""

    def deduplicate_readings(readings: DataFrame) -> DataFrame:
        return telemetry.latest_versions(
            readings, first_received_at=F.min("first_received_at")
        )

    updates = batch.select(
        *telemetry.READING_KEY,
        "dates",
        *nan_to_null_columns(telemetry.all_channels(batch)),
        "received_at",
        F.col("received_at").alias("first_received_at"),
    )
    target_table.merge_records(updates, deduplicate_readings)


def telemetry_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cut: datetime = INITIAL_LOAD_END,
) -> DataFrame:
    """Upsert into `current_telemetry`, deduplicating by site and timestamp so corrections replace earlier versions.

    Rows received before `cut` are loaded first, then the rest are merged in, writing only the
    affected readings. Returns the stored table.
    """
    target_table = VersionedTable(
        OutputFolder(spark, output_dir, "telemetry-upsert"),
        "current_telemetry",
        "utc_time",
    )
    for batch in _split_initial_and_incremental(
        FleetTables(spark, data_dir).telemetry, cut
    ):
        merge_deliveries(target_table, batch)
    return target_table.read()


def _refresh_and_diff_labels(
    store: LabelStore, batch: DataFrame, load: LoadId
) -> DataFrame:
    store.absorb(telemetry.filter_complete_readings(batch), load)
    return label_reports.diff_labels(
        store.labels.read().select(*LABEL_COLUMNS), store.labels.read_previous()
    )


def refresh_labels(
    spark: SparkSession, delivery_dir: str, output_dir: str, load_name: str
) -> DataFrame:
    """Incrementally update the labels in `output_dir` with the new telemetry in `delivery_dir`.

    Each `load_name` is applied only once. Returns all labels, annotated with the changes from the last refresh.
    """
    store = LabelStore(OutputFolder(spark, output_dir, "label-refresh"))
    return _refresh_and_diff_labels(
        store, FleetTables(spark, delivery_dir).telemetry, LoadId(load_name)
    )


def incremental_label_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cut: datetime = INITIAL_LOAD_END,
) -> DataFrame:
    """Label the telemetry received before `cut`, apply the rest incrementally, and report which labels changed.

    Late-arriving readings can change their own day's label, and a new peak can flip any label for that site.
    """
    output = OutputFolder(spark, output_dir, "label-refresh")
    output.pin_settings("loads", data_dir=data_dir, cut=cut)
    store = LabelStore(output)
    initial_batch, incremental_batch = _split_initial_and_incremental(
        FleetTables(spark, data_dir).telemetry, cut
    )
    store.absorb(telemetry.filter_complete_readings(initial_batch), LoadId("initial"))
    return _refresh_and_diff_labels(store, incremental_batch, LoadId("later"))


def forecast_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split raw forecasts into `sound` (valid) and `quarantine`, and return the quarantined rows' keys and reasons.

    Every row is written, with all its columns, to exactly one of the two tables.
    """
    raw_forecasts = FleetTables(spark, data_dir).forecasts
    output = OutputFolder(spark, output_dir, "forecast-quarantine")
    require_schema(raw_forecasts, FORECAST_SCHEMA, "forecasts")
    checked_forecasts = raw_forecasts.withColumn(
        "reasons", quality.forecast_rule_violations()
    )
    is_valid = F.col("reasons") == ""
    output.write("sound", checked_forecasts.filter(is_valid).drop("reasons"))
    quarantined = output.write("quarantine", checked_forecasts.filter(~is_valid))
    return quarantined.select(
        "site_id", "issue_time", "forecasttimeoffset", "received_at", "reasons"
    )


def temperature_lists_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one value per site and day into `temperatures`, preferring observed over manually entered values."""
    tables = FleetTables(spark, data_dir)
    target_table = VersionedTable(
        OutputFolder(spark, output_dir, "temperature-merge"), "temperatures", "date"
    )
    target_table.upsert(temperatures.daily_max_temperatures(tables.observations))
    target_table.insert_missing(
        temperatures.assign_list_dates(tables.temperature_lists)
    )
    return target_table.read()


def superseded_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """List the files and folders of superseded versions for each versioned table in `output_dir`.

    A run only cleans up its own files. The listed paths are left over from earlier runs, and are
    safe to delete even while a job is writing.
    """
    output = OutputFolder(spark, output_dir, "superseded")
    table_names = [
        name for name in output.names_in("") if output.exists(f"{name}/versions")
    ]
    paths_by_table = {
        name: VersionedTable(output, name).superseded_paths() for name in table_names
    }
    rows = (
        {"table": name, "path": path}
        for name in table_names
        for path in paths_by_table[name]
    )
    return create_local_dataframe(spark, rows, "table string, path string")
