"""Column names and schemas for the fleet tables, and input schema validation for jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

SiteId = int | str

SITE_DAY_KEY = ["site_id", "date"]

# Meter channels: three PV arrays included in total generation, one excluded, load, grid and battery.
CHANNELS = ("pv_1", "pv_2", "shed_pv", "pv_3_nc", "load_1", "grid_1", "battery_soc")

# Forecast measures: temperature, cloud opacity, and diffuse, direct, beam and global irradiance.
MEASURES = (
    "air_temp",
    "cloud_opacity",
    "dhi",
    "dni",
    "dni10",
    "dni90",
    "ebh",
    "ghi",
    "ghi10",
    "ghi90",
)
SUN_ANGLES = ("azimuth", "zenith")


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


TELEMETRY_SCHEMA = StructType(
    _fields(LongType(), "site_id")
    + _fields(TimestampNTZType(), "utc_time", "dates")
    + _fields(DoubleType(), *CHANNELS)
    + _fields(TimestampNTZType(), "received_at")
)

FORECAST_SCHEMA = StructType(
    _fields(LongType(), "site_id")
    + _fields(TimestampNTZType(), "issue_time")
    + _fields(IntegerType(), "forecasttimeoffset")
    + _fields(DoubleType(), *MEASURES, *SUN_ANGLES)
    + _fields(TimestampNTZType(), "received_at")
)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Fail fast with `SchemaError` if `df` is missing any of `columns`. `table_name` is used in the message."""
    actual_columns = set(df.columns)
    missing = [name for name in columns if name not in actual_columns]
    if missing:
        raise SchemaError(f"{table_name} lacks required columns: {', '.join(missing)}")


def require_schema(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Like `require_columns`, but also validate data types. Extra columns are allowed."""
    require_columns(df, schema.names, table_name)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(
            f"{table_name} has columns of the wrong type: {'; '.join(mismatches)}"
        )
