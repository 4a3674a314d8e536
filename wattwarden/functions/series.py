"""Per-row statistics over arrays of daily values. None of them requires a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(**values: Column) -> Column:
    """Return a generator expression that selects the values as columns, evaluating each once per row.

    Spark inlines a regular column's expression into the filters and higher-order functions that reference it,
    where it is evaluated repeatedly. Generator output is never inlined.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in values.items())))
    )


def drop_missing(values: Column | str) -> Column:
    """Remove nulls from an array. The functions below expect arrays without nulls."""
    return F.array_compact(values)


def array_sum(values: Column) -> Column:
    """Return the sum of the values, or 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def array_mean(values: Column) -> Column:
    """Return the mean, or null for an empty array. The result is exact if all values are equal."""
    min_value = F.array_min(values)
    mean = F.try_divide(array_sum(values), F.size(values))
    return F.when(min_value == F.array_max(values), min_value).otherwise(mean)


def array_median(values: Column) -> Column:
    """Return the median (the mean of the two middle values for an even length), or null for an empty array."""
    ordered = F.sort_array(values)
    last = F.size(values) - 1
    return (
        F.get(ordered, F.floor(last / 2).cast("int")) / 2
        + F.get(ordered, F.ceil(last / 2).cast("int")) / 2
    )


def array_stddev_pop(values: Column, mean: Column) -> Column:
    """Return the population standard deviation, or null for an empty array. ``mean`` should be precomputed."""
    sum_squares = F.aggregate(
        values, F.lit(0.0), lambda total, value: total + (value - mean) * (value - mean)
    )
    return F.sqrt(F.try_divide(sum_squares, F.size(values)))
