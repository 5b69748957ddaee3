"""Arithmetic on measurements, where null and NaN both mean "missing".

Spark treats NaN as greater than any other value, so it must be converted to null before any
aggregation or comparison.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences smaller than this are treated as floating-point error.
EPSILON = 1e-9


def quoted(name: str) -> str:
    """Quote a column name with backticks, since channel names may contain dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def measured(name: str) -> Column:
    """Return the named column with NaN replaced by null."""
    return F.expr(f"nanvl({quoted(name)}, NULL)")


def nan_to_null_columns(names: Iterable[str]) -> list[Column]:
    """Return the named columns with NaN replaced by null, preserving their names."""
    return [measured(name).alias(name) for name in names]


def is_present(name: str) -> Column:
    """Return whether the named column is neither null nor NaN, in a form that supports predicate pushdown."""
    return F.expr(f"{quoted(name)} IS NOT NULL AND NOT isnan({quoted(name)})")


def snap_to_zero(value: Column) -> Column:
    """Replace values whose magnitude is below `EPSILON` with exactly 0."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 when `denominator` is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range from `low` to `high`. Nulls are preserved."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def sigmoid(log_odds: Column) -> Column:
    """Convert `log_odds` to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def varies(value: Column | str) -> Column:
    """Aggregate: return whether a group has at least two distinct values. Unlike a variance check, this is exact."""
    return F.min(value) < F.max(value)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: return the Pearson correlation of two non-null columns, or null if either is constant."""
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies(x) & varies(y), clip(r, -1.0, 1.0))
