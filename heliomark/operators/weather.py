"""Daily weather features: six statistics of each forecast measure per site and day, in one aggregation.

The `build_*_samples` functions assign forecast rows to days and flag those that also count toward
the `_mid` statistics. `day_totals` aggregates the samples into sums, counts, minima and maxima.
These partial aggregates are mergeable, so streaming jobs can update a day without its raw rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliomark.functions.calendar import HourWindow, season_features
from heliomark.functions.numeric import nan_to_null_columns
from heliomark.operators.forecasts import DEFAULT_HORIZON_HOURS, daily_forecasts
from heliomark.operators.sites import with_local_time
from heliomark.schemas import MEASURES, SITE_DAY_KEY

# Hour windows for the `_mid` statistics: 11:00 to 01:59 for UTC days, and 11:00 to 13:59 for local days.
UTC_MID_HOURS = HourWindow(11, 1)
LOCAL_MID_HOURS = HourWindow(11, 13)

STATISTICS = ("mean", "max", "min", "mean_mid", "max_mid", "min_mid")
AGGREGATES = tuple(
    f"{measure}_{statistic}" for statistic in STATISTICS for measure in MEASURES
)
SEASON_FEATURES = ("sin_doy", "cos_doy")
WEATHER_FEATURES = (*AGGREGATES, *SEASON_FEATURES)

# Maps each output column name to its aggregate function and input SQL expression.
_DAILY_TOTAL_SPECS = {
    f"{measure}_{function}{suffix}": (function, value)
    for measure in MEASURES
    for function in ("sum", "count", "max", "min")
    for suffix, value in [("", measure), ("_mid", f"IF(is_mid, {measure}, NULL)")]
}


def build_daily_samples(
    forecasts: DataFrame,
    time_col: str,
    mid_hours: HourWindow = UTC_MID_HOURS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Assign each forecast row to the date of its `time_col` timestamp."""
    return forecasts.select(
        "site_id",
        *keep,
        F.to_date(time_col).alias("date"),
        F.hour(time_col).alias("hour"),
        mid_hours.contains(time_col).alias("is_mid"),
        *nan_to_null_columns(MEASURES),
    )


def build_day_ahead_samples(
    forecasts: DataFrame,
    sites: DataFrame,
    mid_hours: HourWindow = LOCAL_MID_HOURS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build samples for each local day from the 24-hour forecast anchored on the previous day."""
    localized_df = with_local_time(
        daily_forecasts(forecasts, horizon_hours=DEFAULT_HORIZON_HOURS),
        sites,
        "valid_time",
    )
    is_next_day = F.to_date("local_time") == F.date_add("anchor_date", 1)
    return build_daily_samples(
        localized_df.filter(is_next_day), "local_time", mid_hours, keep
    )


def day_totals(samples: DataFrame, also_by: Sequence[Column] = ()) -> DataFrame:
    """Compute each measure's sum, count, maximum and minimum per site and day, over all hours and the mid hours."""
    return samples.groupBy(*SITE_DAY_KEY, *also_by).agg(
        F.count("*").alias("n_samples"),
        F.sum("hour").alias("hour_sum"),
        *(
            F.expr(f"{function}({value}) AS {name}")
            for name, (function, value) in _DAILY_TOTAL_SPECS.items()
        ),
    )


def add_up(totals: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Merge partial aggregates from `day_totals` for the same site and day."""
    min_max_functions = {
        name: function
        for name, (function, _) in _DAILY_TOTAL_SPECS.items()
        if function in ("max", "min")
    }
    return totals.groupBy(*SITE_DAY_KEY, *also_by).agg(
        *(
            F.expr(f"{min_max_functions.get(name, 'sum')}({name}) AS {name}")
            for name in ("n_samples", "hour_sum", *_DAILY_TOTAL_SPECS)
        )
    )


def _with_features(totals: DataFrame) -> DataFrame:
    mean_exprs = [
        f"try_divide({measure}_sum{suffix}, {measure}_count{suffix}) AS {measure}_mean{suffix}"
        for measure in MEASURES
        for suffix in ("", "_mid")
    ]
    return totals.selectExpr("*", *mean_exprs).withColumns(season_features("date"))


def build_model_features(totals: DataFrame) -> DataFrame:
    """Build the 62 model features from `day_totals` output: 60 aggregates and two seasonal features."""
    return _with_features(totals).selectExpr(*SITE_DAY_KEY, *WEATHER_FEATURES)


def build_all_features(totals: DataFrame) -> DataFrame:
    """Build the model features plus the month, the mean sample hour and the day of the year."""
    return _with_features(totals).selectExpr(
        *SITE_DAY_KEY,
        *AGGREGATES,
        "double(month(date)) AS month",
        "hour_sum / n_samples AS hour",
        "double(dayofyear(date)) AS doy",
        *SEASON_FEATURES,
    )


def features_by_valid_day(forecasts: DataFrame) -> DataFrame:
    """Build all features per site and UTC date of `valid_time`."""
    return build_all_features(day_totals(build_daily_samples(forecasts, "valid_time")))


def features_by_issue_day(forecasts: DataFrame) -> DataFrame:
    """Build all features per site and UTC date of `issue_time`, regardless of lead time."""
    return build_all_features(day_totals(build_daily_samples(forecasts, "issue_time")))


def day_ahead(forecasts: DataFrame, sites: DataFrame) -> DataFrame:
    """Build the model features per site and local day, as of the previous day."""
    return build_model_features(day_totals(build_day_ahead_samples(forecasts, sites)))


def unpivot_measures(daily_df: DataFrame) -> DataFrame:
    """Unpivot the 60 aggregate columns into ten rows with a `measure` and six `value_*` columns."""
    struct_exprs = ", ".join(
        f"struct('{measure}' AS measure, {', '.join(f'{measure}_{s} AS value_{s}' for s in STATISTICS)})"
        for measure in MEASURES
    )
    passthrough_cols = [
        name for name in daily_df.columns if name not in (*SITE_DAY_KEY, *AGGREGATES)
    ]
    return daily_df.selectExpr(
        *SITE_DAY_KEY, f"inline(array({struct_exprs}))", *passthrough_cols
    )
