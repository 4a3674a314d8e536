"""Display formatting for the operator and consumer screens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattwarden.functions.numbers import fill_null
from wattwarden.functions.rules import FAULT, THEFT
from wattwarden.functions.times import utc_date, utc_hour, utc_second_of_day

DASH = "—"
UNKNOWN = "Unknown"


def or_dash(text: Column | str) -> Column:
    """Replace null with a dash."""
    return fill_null(text, DASH)


def format_fault_type(fault_type: Column | str) -> Column:
    """Replace underscores with spaces (``NO_LOAD`` becomes ``NO LOAD``) and null with a dash."""
    return or_dash(F.replace(fault_type, F.lit("_"), F.lit(" ")))


def counter_text(count: Column | str) -> Column:
    """Zero-pad a count to at least two digits: ``00``, ``07``, ``1234``."""
    return F.format_string("%02d", count)


def format_decimal(value: Column, scale: int) -> Column:
    """Format a number to ``scale`` decimal places, rounding its exact binary value with ties away from zero."""
    could_tie = value * 2 ** (scale + 1) % 1 == 0
    pre_rounded = F.when(could_tie, F.round(value, scale)).otherwise(value)
    return F.replace(F.format_number(pre_rounded, scale), F.lit(","))


def short_time_text(instant: Column | str, missing: str = DASH) -> Column:
    """Format a timestamp in UTC as ``5 Mar, 9:07 AM``."""
    day = utc_date(instant)
    date_prefix = F.concat(
        F.dayofmonth(day).cast("string"), F.lit(" "), F.monthname(day), F.lit(", ")
    )
    return fill_null(F.concat(date_prefix, _format_time_12h(instant)), missing)


def long_time_text(instant: Column | str) -> Column:
    """Format a timestamp in UTC as ``5/3/2024 | 9:07 AM`` (day first)."""
    date_text = F.date_format(utc_date(instant), "d/M/y")
    return or_dash(F.concat(date_text, F.lit(" | "), _format_time_12h(instant)))


def pin_colour(status: Column) -> Column:
    """Return the map pin colour for a reading. Only exact theft and fault status matches are highlighted."""
    return (
        F.when(status == THEFT, "red")
        .when(status == FAULT, "orange")
        .otherwise("azure")
    )


def map_status_ignore_case(
    status: Column, *, theft: str, fault: str, other: str
) -> Column:
    """Map a status to a string. Matching is case-insensitive but does not trim whitespace."""
    status_lower = F.lower(status)
    return (
        F.when(status_lower == THEFT.lower(), theft)
        .when(status_lower == FAULT.lower(), fault)
        .otherwise(other)
    )


def _format_time_12h(instant: Column | str) -> Column:
    hour = utc_hour(instant)
    minute = F.floor(utc_second_of_day(instant) / 60) % 60
    return F.concat(
        ((hour + 11) % 12 + 1).cast("string"),
        F.lit(":"),
        F.lpad(minute.cast("string"), 2, "0"),
        F.when(hour < 12, " AM").otherwise(" PM"),
    )
