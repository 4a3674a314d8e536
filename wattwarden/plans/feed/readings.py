"""Data cleaning steps shared by all feed analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwarden.functions.numbers import fill_null, parse_number, nan_to_null
from wattwarden.operators.duplicates import drop_redeliveries


def deduplicate_readings(readings: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``reading_id`` and the given columns, dropping duplicate deliveries."""
    return drop_redeliveries(readings, "reading_id", *columns)


def attributable(readings: DataFrame) -> DataFrame:
    """Filter to readings with a non-null ``meter_id`` and ``ts``."""
    return readings.where(F.col("meter_id").isNotNull() & F.col("ts").isNotNull())


def load_kw(default: float | None = None) -> Column:
    """Parse the ``current_load`` string as kW, returning null or ``default`` if it is not a finite number."""
    load = parse_number(F.col("current_load"))
    return (load if default is None else fill_null(load, default)).alias("load_kw")


def attributable_loads(readings: DataFrame) -> DataFrame:
    """Select ``reading_id``, ``meter_id``, ``ts`` and ``load_kw`` from attributable readings, keeping duplicates."""
    return attributable(readings).select("reading_id", "meter_id", "ts", load_kw())


def get_meter_loads(
    readings: DataFrame, *columns: str, default: float | None = None
) -> DataFrame:
    """Deduplicate attributable readings and select ``reading_id``, ``meter_id``, ``ts``, ``load_kw``, ``columns``."""
    deduped = deduplicate_readings(
        attributable(readings), "meter_id", "ts", "current_load", *columns
    )
    return deduped.select("reading_id", "meter_id", "ts", load_kw(default), *columns)


def has_position() -> Column:
    """Check that neither ``lat`` nor ``lng`` is null or NaN; they may still be out of range."""
    return nan_to_null("lat").isNotNull() & nan_to_null("lng").isNotNull()
