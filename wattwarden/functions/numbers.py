"""Safe numeric expressions that never raise, whether or not ANSI mode is enabled."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nearly every value is a short plain decimal, which cannot overflow and so needs only a single cast.
_PLAIN_DECIMAL = r"^\d{1,20}+\.\d*+$"
_ANY_DECIMAL = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+$"


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < float("inf"), value)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None).cast("double"))


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, ignoring surrounding whitespace; return null if invalid.

    A plain cast would also accept ``NaN``, ``Infinity``, ``4f`` and hexadecimal floats.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_PLAIN_DECIMAL), number).when(
        text.rlike(_ANY_DECIMAL), finite_or_null(number)
    )


def fill_null(value: Column | str, default: object) -> Column:
    """Replace null with the literal ``default``."""
    return F.coalesce(value, F.lit(default))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part * 100.0, total)


def stable_mean(value: Column | str) -> Column:
    """Return an aggregate mean that is exact for constant values, so rounding error isn't mistaken for variance."""
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score, treating a standard deviation of zero as one."""
    return (value - mean) / F.when(stddev == 0, 1.0).otherwise(stddev)


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniformly distributed value in [0, 1).

    Unlike ``rand``, the result is deterministic across repartitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)
