"""Geospatial views of readings: map pins, zone assignment and theft hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.display import UNKNOWN, pin_colour
from wattwarden.functions.numbers import fill_null
from wattwarden.functions.rules import THEFT
from wattwarden.operators.regions import with_region
from wattwarden.operators.zones import with_zone
from wattwarden.plans.feed.readings import deduplicate_readings, has_position
from wattwarden.session import materialize
from wattwarden.sources.tables import READINGS, ZONES

# A hotspot cell is a thousandth of a degree wide, about 110 metres.
CELLS_PER_DEGREE = 1000


def pins(readings: DataFrame, *, are_distinct: bool = False) -> DataFrame:
    """Build a coloured, captioned map pin for each reading with coordinates, showing the raw load value.

    Set ``are_distinct`` if the readings are already deduplicated to avoid a shuffle.
    """
    geolocated = readings.where(has_position())
    if not are_distinct:
        geolocated = deduplicate_readings(
            geolocated, "lat", "lng", "status", "meter_id", "current_load"
        )
    return geolocated.select(
        "reading_id",
        "lat",
        "lng",
        pin_colour(F.col("status")).alias("colour"),
        F.concat(F.lit("Meter: "), fill_null("meter_id", UNKNOWN)).alias("title"),
        F.concat(F.lit("Load: "), fill_null("current_load", "0"), F.lit(" kW")).alias(
            "snippet"
        ),
    )


def assign_zones(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Assign each reading a city and area, and check its meter ID against the zone's prefix."""
    return with_zone(
        deduplicate_readings(readings, "meter_id", "lat", "lng"), zones
    ).select(
        "reading_id",
        "meter_id",
        "zone.city",
        "zone.area",
        F.startswith("meter_id", "zone.id_prefix").alias("prefix_matches"),
    )


def find_hotspots(readings: DataFrame) -> DataFrame:
    """Return map cells with an above-average theft rate, each labelled with its hotspot."""
    in_bounds = readings.where(
        F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180)
    )
    cell_keys = (
        F.floor(F.col(axis) * CELLS_PER_DEGREE).cast("int").alias(f"cell_{axis}")
        for axis in ("lat", "lng")
    )
    cells = materialize(
        deduplicate_readings(
            in_bounds, *cell_keys, (F.col("status") == THEFT).alias("is_theft")
        )
        .groupBy("cell_lat", "cell_lng")
        .agg(
            F.count("*").alias("readings"),
            F.count_if("is_theft").alias("theft_readings"),
        )
    )
    # Compare rates by cross-multiplying integer counts so rounding errors can't make equal rates differ.
    total_readings, total_theft = (
        F.lit(total).cast("decimal(18,0)")
        for total in cells.agg(F.sum("readings"), F.sum("theft_readings")).first()
    )
    hotspot_cells = cells.where(
        F.col("theft_readings") * total_readings > F.col("readings") * total_theft
    )
    return with_region(hotspot_cells, "cell_lat", "cell_lng").withColumnsRenamed(
        {
            "region_row": "hotspot_lat",
            "region_column": "hotspot_lng",
            "region_cells": "hotspot_cells",
        }
    )


@query
def map_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a map pin for each reading with coordinates."""
    return pins(READINGS.load(spark, data_dir))


@query
def reading_zone_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each reading's city by its coordinates and check it against the meter ID prefix."""
    return assign_zones(READINGS.load(spark, data_dir), ZONES.load(spark, data_dir))


@query
def theft_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent map cells with above-average theft rates into hotspots."""
    return find_hotspots(READINGS.load(spark, data_dir))
