"""Daily temperatures from dated observations and from manually entered, undated month lists."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliomark.functions.numeric import is_present, measured
from heliomark.schemas import require_columns

# Maps each list column to the first day of the month it covers.
MONTH_START_DATES = {
    "june": date(2022, 6, 1),
    "july": date(2022, 7, 1),
    "august": date(2022, 8, 1),
    "december": date(2022, 12, 1),
    "january": date(2023, 1, 1),
    "february": date(2023, 2, 1),
}
WINTER_MONTHS = ("june", "july", "august")

OBSERVED, LISTED = "observed", "list"


def daily_max_temperatures(observations: DataFrame) -> DataFrame:
    """Return the maximum reported `temperature` per site and date."""
    return (
        observations.filter(F.col("obs_date").isNotNull() & is_present("temperature"))
        .groupBy("site_id", F.col("obs_date").alias("date"))
        .agg(F.max("temperature").alias("temperature"), F.lit(OBSERVED).alias("source"))
    )


def unpivot_month_lists(
    month_lists: DataFrame, months: Sequence[str] = tuple(MONTH_START_DATES)
) -> DataFrame:
    """Return one row per list entry, with its `month`, 1-based `position` and `temperature` (null if missing)."""
    require_columns(month_lists, months, "temperature_lists")
    return (
        month_lists.unpivot("site_id", list(months), "month", "entries")
        .select("site_id", "month", F.posexplode("entries").alias("index", "entry"))
        .select(
            "site_id",
            "month",
            (F.col("index") + 1).alias("position"),
            measured("entry").alias("temperature"),
        )
    )


def assign_list_dates(
    month_lists: DataFrame, months: Mapping[str, date] = MONTH_START_DATES
) -> DataFrame:
    """Assign the k-th list entry to day k of its month. Entries past the end of the month are dropped."""
    month_start_map = F.create_map(
        *(F.lit(part) for month in months.items() for part in month)
    )
    month_start = month_start_map[F.col("month")]
    return (
        unpivot_month_lists(month_lists, tuple(months))
        .filter(
            F.col("temperature").isNotNull()
            & (F.col("position") <= F.dayofmonth(F.last_day(month_start)))
        )
        .select(
            "site_id",
            F.date_add(month_start, F.col("position") - 1).alias("date"),
            "temperature",
            F.lit(LISTED).alias("source"),
        )
    )


def concat_month_lists(
    month_lists: DataFrame, months: Sequence[str] = WINTER_MONTHS
) -> DataFrame:
    """Concatenate each site's month lists and return one `temperature` per `day_no`.

    The lists are first padded to the length of the longest. Padding and missing entries count as
    0 degrees Celsius. Matching days by position is fragile: one skipped day shifts all later ones.
    """
    require_columns(month_lists, months, "temperature_lists")
    month_arrays = [
        F.coalesce(month, F.array().cast("array<double>")) for month in months
    ]
    max_length = F.array_max(F.array(*map(F.size, month_arrays)))
    concatenated = F.concat(
        *(
            F.concat(month, F.array_repeat(F.lit(0.0), max_length - F.size(month)))
            for month in month_arrays
        )
    )
    return month_lists.select(
        "site_id", F.posexplode(concatenated).alias("index", "entry")
    ).select(
        "site_id",
        (F.col("index") + 1).alias("day_no"),
        F.coalesce(measured("entry"), F.lit(0.0)).alias("temperature"),
    )
