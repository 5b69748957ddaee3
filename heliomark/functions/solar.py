"""Solar position and daylight detection for a given location and time.

The series are from J. W. Spencer, "Fourier series representation of the position of the sun",
Search 2(5), 1971.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Solar zenith angle at sunrise and sunset, corrected for refraction and the size of the solar disc.
HORIZON_ZENITH_DEGREES = 90.833

MINUTES_PER_RADIAN = 229.18

# Each series is a constant term followed by the cosine and sine coefficients of each harmonic, in radians.
FourierSeries = tuple[float, list[tuple[float, float]]]
EQUATION_OF_TIME: FourierSeries = (
    0.000075,
    [(0.001868, -0.032077), (-0.014615, -0.040849)],
)
DECLINATION: FourierSeries = (
    0.006918,
    [(-0.399912, 0.070257), (-0.006758, 0.000907), (-0.002697, 0.00148)],
)


def _evaluate_fourier_series(series: FourierSeries, angle: Column) -> Column:
    constant, harmonics = series
    total = F.lit(constant)
    for order, (cos_coeff, sin_coeff) in enumerate(harmonics, start=1):
        total = (
            total + cos_coeff * F.cos(order * angle) + sin_coeff * F.sin(order * angle)
        )
    return total


def cos_zenith(utc: Column, latitude: Column, longitude: Column) -> Column:
    """Return the cosine of the solar zenith angle at one-minute resolution. Coordinates are degrees north and east."""
    minute_of_day = F.hour(utc) * 60 + F.minute(utc)
    year_angle = (
        2 * math.pi / 365 * (F.dayofyear(utc) - 1 + (minute_of_day / 60 - 12) / 24)
    )
    solar_minute = (
        minute_of_day
        + MINUTES_PER_RADIAN * _evaluate_fourier_series(EQUATION_OF_TIME, year_angle)
        + 4 * longitude
    )
    hour_angle = F.radians(solar_minute / 4 - 180)
    declination = _evaluate_fourier_series(DECLINATION, year_angle)
    lat_rad = F.radians(latitude)
    return F.sin(lat_rad) * F.sin(declination) + F.cos(lat_rad) * F.cos(
        declination
    ) * F.cos(hour_angle)


def daylight_flag(utc: Column, latitude: Column, longitude: Column) -> Column:
    """Return 1 between sunrise and sunset, 0 at night, and null if the coordinates are missing."""
    return (
        cos_zenith(utc, latitude, longitude)
        > math.cos(math.radians(HORIZON_ZENITH_DEGREES))
    ).cast("int")
