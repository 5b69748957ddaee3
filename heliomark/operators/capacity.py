"""Changepoint detection for sustained shifts in a site's weather-normalized output.

A site's *response* is its midday watts per forecast W/m^2. There is at most one value per calendar
day, so each site's time series is segmented within a single task and sites are processed in parallel.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heliomark.operators.labels import mean_mid_day
from heliomark.schemas import SITE_DAY_KEY
from heliomark.session import register_module_by_value

register_module_by_value(__name__)

# Minimum segment length, counted in bright days.
MIN_SEGMENT_DAYS = 3
# Minimum forecast midday irradiance (W/m^2) of a bright day. Below it, the output-to-irradiance ratio is mostly noise.
BRIGHT_IRRADIANCE = 150.0
# Minimum shift as a fraction of the higher level, no matter how low the site's noise is.
MIN_SHIFT = 0.12
# A changepoint must reduce the squared error by this factor times the site's noise variance times log(number of days).
CHANGEPOINT_PENALTY = 5.0
# A daily peak is a spike if it exceeds this multiple of the upper quartile of the peaks in its segment.
SPIKE_FACTOR = 1.5

CHANGEPOINT_SCHEMA = (
    "change_date date, direction string, level_before double, level_after double,"
    " relative_change double, new_peak_w double"
)


def _normalize_by_noise(responses: np.ndarray, min_segment_days: int) -> np.ndarray:
    """Log-transform responses, smooth outlier runs shorter than `min_segment_days`, and scale to unit day-to-day noise."""
    # Noise grows with the level, so the log transform stabilizes the variance. The offset avoids log(0) during outages.
    values = np.log(responses + 0.2 * np.median(responses[responses > 0]))
    # The median absolute first difference of Gaussian noise is 0.954 standard deviations, and is robust to a few shifts.
    is_producing = (responses[1:] > 0) & (responses[:-1] > 0)
    noise_std = max(
        (
            np.median(np.abs(np.diff(values))[is_producing]) / 0.954
            if is_producing.any()
            else 0
        ),
        0.01,
    )
    rolling_median = np.median(
        sliding_window_view(values, 2 * min_segment_days - 1), axis=1
    )
    rolling_median = np.pad(rolling_median, min_segment_days - 1, mode="edge")
    return (
        np.where(
            np.abs(values - rolling_median) > 3 * noise_std, rolling_median, values
        )
        / noise_std
    )


def _find_changepoints(values: np.ndarray, min_segment_days: int) -> list[int]:
    """Return the segment bounds that minimize penalized squared error, with no segment shorter than `min_segment_days`.

    Uses the optimal partitioning algorithm of Jackson et al. (2005).
    """
    prefix_sums = np.append(0, np.cumsum(values - values.mean()))
    penalty = CHANGEPOINT_PENALTY * np.log(len(values))
    best_cost = np.append(0, np.full(len(values), np.inf))
    best_start = np.zeros(len(values) + 1, int)
    for end in range(min_segment_days, len(values) + 1):
        starts = np.arange(end - min_segment_days + 1)
        costs = (
            best_cost[starts]
            - (prefix_sums[end] - prefix_sums[starts]) ** 2 / (end - starts)
            + penalty
        )
        best_start[end], best_cost[end] = costs.argmin(), costs.min()
    bounds = [len(values)]
    while bounds[0]:
        bounds.insert(0, best_start[bounds[0]])
    return bounds


def _relative_change(before: float, after: float) -> float:
    return (after - before) / (max(before, after) or 1)


def _estimate_levels(
    responses: np.ndarray, min_segment_days: int, min_shift: float
) -> tuple[list[int], list[float]]:
    """Return a site's segment bounds and medians, merging adjacent segments that differ by less than `min_shift`."""
    can_segment = len(responses) >= 2 * min_segment_days and responses.any()
    bounds = (
        _find_changepoints(
            _normalize_by_noise(responses, min_segment_days), min_segment_days
        )
        if can_segment
        else [0, len(responses)]
    )
    while True:
        medians = [np.median(responses[start:end]) for start, end in pairwise(bounds)]
        shifts = [abs(_relative_change(*pair)) for pair in pairwise(medians)]
        if min(shifts, default=min_shift) >= min_shift:
            return bounds, medians
        del bounds[np.argmin(shifts) + 1]


def _peak_without_spikes(peaks: np.ndarray) -> float:
    upper_quartile = np.quantile(peaks, 0.75, method="lower")
    return peaks[peaks <= max(SPIKE_FACTOR * upper_quartile, upper_quartile)].max()


def detect_level_shifts(
    days: DataFrame,
    weather: DataFrame,
    min_segment_days: int = MIN_SEGMENT_DAYS,
    min_shift: float = MIN_SHIFT,
) -> DataFrame:
    """Return one row per sustained shift in a site's response, detected relative to that site's noise.

    `days` holds generation totals and `weather` holds `ghi_mean_mid`; both must cover the same
    midday hours. Longer segments allow smaller shifts to be distinguished from noise.

    `new_peak_w` is the maximum reading, excluding spikes, over the bright days from `change_date`
    until the site's next changepoint. The site's label threshold should be reset to this peak.
    """
    if min_segment_days < 2:
        raise ValueError("a level needs at least two days to be told from noise")
    schema = StructType(
        [days.schema["site_id"], *StructType.fromDDL(CHANGEPOINT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def detect_site_shifts(site_days: pa.Table) -> pa.Table:
        site_days = site_days.sort_by("date")
        bounds, medians = _estimate_levels(
            site_days["response"].to_numpy(), min_segment_days, min_shift
        )
        changepoints = [
            {
                "site_id": site_days["site_id"][0].as_py(),
                "change_date": site_days["date"][start].as_py(),
                "direction": "drop" if after < before else "rise",
                "level_before": before,
                "level_after": after,
                "relative_change": _relative_change(before, after),
                "new_peak_w": _peak_without_spikes(
                    site_days["peak_w"].to_numpy()[start:end]
                ),
            }
            for (start, end), (before, after) in zip(
                pairwise(bounds[1:]), pairwise(medians), strict=True
            )
        ]
        return pa.Table.from_pylist(changepoints, arrow_schema)

    bright_days = weather.select(*SITE_DAY_KEY, "ghi_mean_mid").where(
        F.col("ghi_mean_mid") >= BRIGHT_IRRADIANCE
    )
    response = F.greatest(mean_mid_day(), F.lit(0.0)) / F.col("ghi_mean_mid")
    return (
        days.where(F.col("n_mid") > 0)
        .join(bright_days, SITE_DAY_KEY)
        .select(*SITE_DAY_KEY, "peak_w", response.alias("response"))
        .groupBy("site_id")
        .applyInArrow(detect_site_shifts, schema)
    )
