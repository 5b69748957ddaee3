"""Filter raw forecasts by issue time and horizon, format them for models, and deduplicate them.

A forecast has two timestamps: its `issue_time`, when it was produced, and its valid time, the
time it predicts. The lead time between them is `forecasttimeoffset` minutes. An anchor is a
time at which a forecast is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliomark.functions.calendar import time_of_day_features
from heliomark.functions.numeric import nan_to_null_columns
from heliomark.functions.times import bucket_start, minutes
from heliomark.operators.sites import with_holiday_flag, with_local_time
from heliomark.operators.skew import lookup
from heliomark.schemas import MEASURES, SITE_DAY_KEY, SUN_ANGLES, require_columns

LEAD_COLUMN = "forecasttimeoffset"

# An anchor matches forecasts issued in the five-minute slot that starts 15 minutes before it.
SLOT_START_OFFSET_MINUTES = 15
SLOT_MINUTES = 5

# A horizon consists of five-minute steps, starting ten minutes after the issue time.
FIRST_LEAD_MINUTES = 10
LEAD_STEP_MINUTES = 5
DEFAULT_HORIZON_HOURS = 24

# The daily forecast is anchored at 07:00 UTC and has a 16-hour horizon.
DAILY_ANCHOR_HOUR = 7
DAILY_HORIZON_HOURS = 16


def valid_time() -> Column:
    """Return the issue time plus the lead time, or null if the lead time is null."""
    return F.col("issue_time") + minutes(F.col(LEAD_COLUMN))


def with_valid_time(forecasts: DataFrame) -> DataFrame:
    """Add `valid_time`, dropping forecasts with a null lead time."""
    return forecasts.filter(F.col(LEAD_COLUMN).isNotNull()).withColumn(
        "valid_time", valid_time()
    )


def max_lead_minutes(horizon_hours: Column | int) -> Column | int:
    """Return the lead time of a horizon's last step, e.g. 965 minutes for 16 hours."""
    return FIRST_LEAD_MINUTES + horizon_hours * 60 - LEAD_STEP_MINUTES


def within_horizon(horizon_hours: Column | int = DEFAULT_HORIZON_HOURS) -> Column:
    """Return whether the lead time is between the horizon's first and last step; it need not align to a step."""
    return F.col(LEAD_COLUMN).between(
        FIRST_LEAD_MINUTES, max_lead_minutes(horizon_hours)
    )


def daily_issues(
    forecasts: DataFrame, anchor_hour: int = DAILY_ANCHOR_HOUR
) -> DataFrame:
    """Filter to forecasts issued in the slot for `anchor_hour` UTC on any day, adding that day as `anchor_date`."""
    if not 0 <= anchor_hour <= 23:
        raise ValueError(
            f"the anchor hour must lie between 0 and 23, not {anchor_hour}"
        )
    shifted = F.col("issue_time") + minutes(SLOT_START_OFFSET_MINUTES)
    in_slot = (F.hour(shifted) == anchor_hour) & (F.minute(shifted) < SLOT_MINUTES)
    return forecasts.filter(in_slot).withColumn("anchor_date", F.to_date(shifted))


def daily_forecasts(
    forecasts: DataFrame,
    anchor_hour: int = DAILY_ANCHOR_HOUR,
    horizon_hours: int = DAILY_HORIZON_HOURS,
) -> DataFrame:
    """Return the `daily_issues` within the horizon, with `valid_time` added."""
    return with_valid_time(
        daily_issues(forecasts.filter(within_horizon(horizon_hours)), anchor_hour)
    )


def get_forecasts_for_days(
    days: DataFrame,
    forecasts: DataFrame,
    anchor_hour: int = DAILY_ANCHOR_HOUR,
    horizon_hours: int = DAILY_HORIZON_HOURS,
) -> DataFrame:
    """Return the daily forecasts for the given site-days in one semi join. `days` should be stored or checkpointed."""
    candidates = daily_forecasts(
        forecasts, anchor_hour, horizon_hours
    ).withColumnRenamed("anchor_date", "date")
    return lookup(candidates, days.select(*SITE_DAY_KEY), SITE_DAY_KEY, "left_semi")


def get_forecasts_for_anchors(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the forecasts that match each request's `anchor_time` and fall within its `horizon_hours`.

    This is a bucketed range join. A request's slot overlaps at most two fixed five-minute buckets,
    so joining on site and bucket compares a forecast only with requests a few minutes away from it.
    """
    slot_start = F.col("anchor_time") - minutes(SLOT_START_OFFSET_MINUTES)
    slots = (
        requests.select(
            "request_id",
            "site_id",
            slot_start.alias("opens"),
            bucket_start(slot_start, SLOT_MINUTES).alias("bucket"),
            F.coalesce("horizon_hours", F.lit(DEFAULT_HORIZON_HOURS))
            .cast("long")
            .alias("horizon_hours"),
        )
        .distinct()
        .withColumn(
            "bucket",
            F.explode(F.array("bucket", F.col("bucket") + minutes(SLOT_MINUTES))),
        )
    )
    bucketed_forecasts = forecasts.withColumn(
        "bucket", bucket_start("issue_time", SLOT_MINUTES)
    )
    issue_time = F.col("issue_time")
    in_slot = (issue_time >= F.col("opens")) & (
        issue_time < F.col("opens") + minutes(SLOT_MINUTES)
    )
    matched = lookup(bucketed_forecasts, slots, ["site_id", "bucket"], "inner")
    return with_valid_time(
        matched.filter(in_slot & within_horizon(F.col("horizon_hours")))
    )


def format_for_model(
    forecasts: DataFrame,
    sites: DataFrame,
    holidays: DataFrame,
    keys: Sequence[str] = ("site_id",),
) -> DataFrame:
    """Format forecasts as model input: `keys`, valid time, weather, UTC time of day and a local holiday flag."""
    require_columns(
        forecasts,
        [*keys, "issue_time", LEAD_COLUMN, *MEASURES, *SUN_ANGLES],
        "forecasts",
    )
    localized = with_local_time(
        with_valid_time(forecasts), sites, "valid_time", "holiday_region"
    )
    flagged = with_holiday_flag(localized, holidays, F.to_date("local_time"))
    return flagged.select(
        *keys,
        "valid_time",
        *nan_to_null_columns([*MEASURES, *SUN_ANGLES]),
        *(
            feature.alias(name)
            for name, feature in time_of_day_features("valid_time").items()
        ),
        F.col("is_holiday").cast("double"),
    )


def freshest(forecasts: DataFrame) -> DataFrame:
    """Deduplicate by site and `valid_time`, keeping the latest issue and breaking ties by latest delivery.

    This can be applied incrementally: running it on its own output plus new deliveries equals a full recompute.
    """
    keys = ["site_id", "valid_time"]
    order_columns = ["issue_time", "received_at"]
    value_columns = [
        name for name in forecasts.columns if name not in keys + order_columns
    ]
    latest_record = F.max(F.struct(*order_columns, *value_columns))
    return (
        forecasts.groupBy(*keys)
        .agg(latest_record.alias("winner"))
        .select(*keys, "winner.*")
    )
