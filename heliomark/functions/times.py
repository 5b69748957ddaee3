"""Timestamp arithmetic, parsing and formatting.

Every timestamp in the library is a `timestamp_ntz`, in UTC unless it is marked as local. Spark's
`date_trunc`, `date_format`, `timestamp_diff` and `unix_micros` convert such values through the
session time zone and shift those that fall in its daylight-saving gap, so they are avoided:
nothing here depends on the session time zone.
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamps in CSV exports look like `2022-06-01 12:05:00+10:00`.
CLOCK_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
FRACTION_PATTERN = r"(?:\.\d{1,9})?"

# Other tools may write a `T` or a `Z`, or omit the offset, the seconds or the time of day.
ANY_TIME_PATTERN = (
    rf"\A\d{{4}}-\d\d-\d\d(?:\z|[ T]\d\d:\d\d(?::\d\d{FRACTION_PATTERN})?)"
    r"(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?\z"
)

# Format of the date key in reports and file names, such as `22-06-01`.
SHORT_DAY_FORMAT = "yy-MM-dd"


def utc_now() -> datetime:
    """Return the current UTC time. Jobs call this once so that all their steps use the same value."""
    return datetime.now(UTC)


def timestamp_literal(value: datetime | date) -> Column:
    """Build a timestamp literal. Dates map to midnight, and timezone-aware datetimes are converted to UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def instant_to_utc(instant: Column | str) -> Column:
    """Convert a `timestamp_ltz` instant to a `timestamp_ntz` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_literal(date(1970, 1, 1))
    )


def minutes(count: Column | int) -> Column:
    """Return an interval of `count` minutes."""
    return F.expr("INTERVAL 1 MINUTE") * count


def hours(count: Column | int) -> Column:
    """Return an interval of `count` hours."""
    return F.expr("INTERVAL 1 HOUR") * count


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to seconds, truncating toward zero."""
    return interval.cast("long")


def interval_to_microseconds(interval: Column) -> Column:
    """Convert an interval of up to 100 days to microseconds without loss of precision."""
    return interval_to_seconds(interval * 1_000_000)


def bucket_start(timestamp: Column | str, length_minutes: int) -> Column:
    """Return the start of the tumbling window that contains `timestamp`.

    Spark allows only one such expression per projection, and drops rows where `timestamp` is null.
    """
    return F.window(timestamp, f"{length_minutes} minutes").start


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def timestamp_at_hour(day: Column, hour: int) -> Column:
    """Return the timestamp at the given `hour` on `day`."""
    return day.cast("timestamp_ntz") + hours(hour)


def to_local(utc: Column | str, zone: Column | str) -> Column:
    """Convert a UTC timestamp to local time in the time zone given by the `zone` column."""
    return F.convert_timezone(F.lit("UTC"), zone, utc)


def to_utc(local: Column | str, zone: Column | str) -> Column:
    """Convert a local timestamp to UTC. Ambiguous daylight-saving times resolve to their first occurrence."""
    return F.convert_timezone(zone, F.lit("UTC"), local)


def parse_wall_clock(text: Column, fractions: bool = False) -> Column:
    """Parse the local time from a timestamp string, discarding its UTC offset. Return null if it is invalid.

    Fractional seconds are accepted only if `fractions` is set.
    """
    pattern = (
        rf"\A{CLOCK_PATTERN}{FRACTION_PATTERN if fractions else ''}{OFFSET_PATTERN}\z"
    )
    local_text = F.left(text, F.length(text) - 6) if fractions else text.substr(1, 19)
    return F.when(text.rlike(pattern), local_text.try_cast("timestamp_ntz"))


def _offset_interval(
    sign: Column, offset_hours: Column, offset_minutes: Column
) -> Column:
    total_minutes = offset_hours.try_cast("int") * 60 + offset_minutes.try_cast("int")
    return minutes(F.when(sign == "-", -1).otherwise(1) * total_minutes)


def parse_offset(text: Column) -> Column:
    """Parse the UTC offset of a valid timestamp string as an interval, positive when ahead of UTC."""
    return _offset_interval(text.substr(-6, 1), text.substr(-5, 2), text.substr(-2, 2))


def parse_utc(text: Column, fractions: bool = False) -> Column:
    """Parse a timestamp string with an offset and convert it to UTC. Return null if it is invalid."""
    return parse_wall_clock(text, fractions) - parse_offset(text)


def parse_any_time(text: Column) -> Column:
    """Parse a string matching `ANY_TIME_PATTERN` to UTC, assuming UTC if it has no offset. Return null if invalid."""

    def parse_with_offset(sign: str, occurrence: int) -> Column:
        local_text = F.substring_index(text, sign, occurrence)
        offset_text = F.substring_index(text, sign, -1)
        offset_minutes = F.when(
            F.octet_length(offset_text) > 2, offset_text.substr(-2, 2)
        ).otherwise("0")
        return local_text.try_cast("timestamp_ntz") - _offset_interval(
            F.lit(sign), offset_text.substr(1, 2), offset_minutes
        )

    # Spark re-evaluates subexpressions in a branch on each use, so each offset format extracts its local time once.
    # The ten-character date contains two hyphens, so a third must be the sign of an offset.
    utc = (
        F.when(text.contains("+"), parse_with_offset("+", 1))
        .when(F.locate("-", text, 11) > 0, parse_with_offset("-", 3))
        .otherwise(F.substring_index(text, "Z", 1).try_cast("timestamp_ntz"))
    )
    # A failed `try_cast` throws internally, which is expensive, so check the pattern first.
    return F.when(text.rlike(ANY_TIME_PATTERN), utc)


def format_zoned(local: Column, utc: Column) -> Column:
    """Format a local timestamp with its UTC offset, derived from the UTC timestamp of the same instant."""
    offset = interval_to_seconds(local - utc)
    abs_offset = F.abs(offset)

    def zero_pad(number: Column) -> Column:
        return F.lpad(F.floor(number).cast("string"), 2, "0")

    sign = F.when(offset < 0, "-").otherwise("+")
    return F.concat(
        local.cast("string"),
        sign,
        zero_pad(abs_offset / 3600),
        F.lit(":"),
        zero_pad(abs_offset % 3600 / 60),
    )


def format_utc(utc: Column) -> Column:
    """Format a UTC timestamp with a `+00:00` offset, preserving fractional seconds."""
    return F.concat(utc.cast("string"), F.lit("+00:00"))


def parse_trusted_utc(text: Column) -> Column:
    """Parse the output of `format_utc` without validation. Use `parse_utc` for external input."""
    return F.substring_index(text, "+", 1).cast("timestamp_ntz")


def format_short_day(timestamp: Column | str) -> Column:
    """Format the date as `yy-mm-dd`. For display only, since the century is lost."""
    return F.date_format(F.to_date(timestamp), SHORT_DAY_FORMAT)


def format_iso(utc: Column) -> Column:
    """Format a UTC timestamp as ISO 8601 with second precision, like `2022-06-01T07:00:00Z`."""
    return F.concat(F.translate(utc.cast("string").substr(1, 19), " ", "T"), F.lit("Z"))


def format_microseconds(timestamp: Column) -> Column:
    """A time with all six decimals, like `2022-06-01 06:45:00.000000`."""
    text = timestamp.cast("string")
    return F.concat(text.substr(1, 19), F.lit("."), F.rpad(text.substr(21, 6), 6, "0"))
