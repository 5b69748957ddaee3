"""Calendar features: hour windows, weekend flags, and cyclical encodings of time of day and day of year."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from heliomark.functions.numeric import snap_to_zero

# The seasonal encoding uses this period in leap years too.
DAYS_PER_YEAR = 365
SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class HourWindow:
    """An inclusive range of hours from `first` to `last`. Wraps past midnight when `first > last`."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if not (0 <= self.first <= 23 and 0 <= self.last <= 23):
            raise ValueError(
                f"hours must lie between 0 and 23, not {self.first} and {self.last}"
            )

    def contains(self, timestamp: Column | str) -> Column:
        hour = F.hour(timestamp)
        if self.first <= self.last:
            return hour.between(self.first, self.last)
        return (hour >= self.first) | (hour <= self.last)


def is_weekend(day: Column | str) -> Column:
    """Return whether a date or timestamp falls on a Saturday or Sunday."""
    return F.weekday(day) >= 5


def season_features(day: Column | str) -> dict[str, Column]:
    """Encode the day of year as sine and cosine, so that 31 December is adjacent to 1 January."""
    angle = 2 * math.pi * F.dayofyear(day) / DAYS_PER_YEAR
    return {"sin_doy": F.sin(angle), "cos_doy": F.cos(angle)}


def time_of_day_features(timestamp: Column | str) -> dict[str, Column]:
    """Encode the time of day as sine and cosine, at one-second resolution."""
    seconds = F.hour(timestamp) * 3600 + F.minute(timestamp) * 60 + F.second(timestamp)
    angle = 2 * math.pi * seconds / SECONDS_PER_DAY
    return {
        "day_sin": snap_to_zero(F.sin(angle)),
        "day_cos": snap_to_zero(F.cos(angle)),
    }
