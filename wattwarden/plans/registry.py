"""Lookup joins against the meter registry."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattwarden.functions.display import UNKNOWN
from wattwarden.functions.numbers import fill_null
from wattwarden.operators.skew import salted_lookup_join


def with_meter_city(
    df: DataFrame, meters_df: DataFrame, *, spread_by: str | None = None
) -> DataFrame:
    """Add the ``city`` of each row's meter, defaulting to ``Unknown`` if the meter or its city is missing.

    If ``meter_id`` may be skewed, set ``spread_by`` to the row ID column to salt the join.
    """
    cities_df = meters_df.select("meter_id", "city")
    if spread_by:
        joined_df = salted_lookup_join(df, cities_df, "meter_id", spread_by=spread_by)
    else:
        joined_df = df.join(cities_df, "meter_id", "left")
    return joined_df.withColumn("city", fill_null("city", UNKNOWN))
