"""The fleet's source tables: one Parquet file or folder per table, named `<table>.parquet`."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from heliomark.functions.times import instant_to_utc
from heliomark.schemas import MEASURES, require_columns


class FleetTables:
    """Lazily loads the tables under `data_dir` and validates that they have their required columns."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def _open(self, name: str, *required_columns: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        require_columns(df, required_columns, name)
        timestamp_columns = [
            column for column, dtype in df.dtypes if dtype == "timestamp"
        ]
        return df.withColumns(
            {column: instant_to_utc(column) for column in timestamp_columns}
        )

    @cached_property
    def sites(self) -> DataFrame:
        """One row per site. Other tables may reference sites that are not listed here."""
        return self._open(
            "sites",
            "site_id",
            "region_code",
            "postcode",
            "time_zone",
            "latitude",
            "longitude",
            "capacity_w",
        )

    @cached_property
    def telemetry(self) -> DataFrame:
        """One row per delivered meter reading, with any number of channels. `dates` is local wall-clock time."""
        return self._open("telemetry", "site_id", "utc_time", "dates", "received_at")

    @cached_property
    def forecasts(self) -> DataFrame:
        """One row per delivered forecast for a site, issue time and lead time (`forecasttimeoffset`, in minutes)."""
        return self._open(
            "forecasts",
            "site_id",
            "issue_time",
            "forecasttimeoffset",
            *MEASURES,
            "received_at",
        )

    @cached_property
    def telemetry_files(self) -> DataFrame:
        """One row per telemetry CSV export, with its text."""
        return self._open(
            "telemetry_files",
            "file_id",
            "site_id",
            "bucket_name",
            "object_key",
            "csv_text",
        )

    @cached_property
    def forecast_files(self) -> DataFrame:
        """One row per forecast CSV export, with its text."""
        return self._open(
            "forecast_files",
            "file_id",
            "site_id",
            "bucket_name",
            "object_key",
            "csv_text",
        )

    @cached_property
    def observations(self) -> DataFrame:
        """Reported daily maximum temperatures; a site may report the same day several times."""
        return self._open("observations", "site_id", "obs_date", "temperature")

    @cached_property
    def temperature_lists(self) -> DataFrame:
        """One row per site, with a list of manually entered daily temperatures for each available month."""
        return self._open("temperature_lists", "site_id")

    @cached_property
    def telemetry_requests(self) -> DataFrame:
        """Requests for a site's readings in a time range; a request may be delivered several times."""
        return self._open(
            "telemetry_requests", "request_id", "site_id", "start_time", "end_time"
        )

    @cached_property
    def forecast_requests(self) -> DataFrame:
        """Requests for a site's forecast as of an anchor time; a request may be delivered several times."""
        return self._open(
            "forecast_requests", "request_id", "site_id", "anchor_time", "horizon_hours"
        )

    @cached_property
    def holidays(self) -> DataFrame:
        """Public holidays by region and local date."""
        return self._open("holidays", "region_code", "holiday_date")

    @cached_property
    def saved_models(self) -> DataFrame:
        """Linear models on day-ahead weather features: an intercept and terms of (feature, center, spread, weight)."""
        return self._open("saved_models", "model_id", "intercept", "terms")
