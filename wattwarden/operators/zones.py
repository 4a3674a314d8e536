"""Assign points to city zones by bounding box."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to this many bounding boxes are inlined as a single CASE expression, which avoids a join.
MAX_INLINE_ZONES = 64

_FIELDS = ("city", "area", "id_prefix")


def with_zone(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a ``zone`` struct (city, area, id_prefix) for the bounding box that contains ``lat`` and ``lng``.

    Bounds are inclusive, overlaps resolve to the city name that sorts first, and ``zone`` is null if no box
    matches. No rows are dropped or duplicated, and ``points`` may be a streaming DataFrame.
    """
    boxes = zones.limit(MAX_INLINE_ZONES + 1).collect()
    if len(boxes) > MAX_INLINE_ZONES or not boxes:
        return _join_by_grid_cell(points, zones)
    lat, lng = F.col("lat"), F.col("lng")
    matches = (
        F.when(
            lat.between(box.lat_min, box.lat_max)
            & lng.between(box.lng_min, box.lng_max),
            F.struct(*(F.lit(box[name]).alias(name) for name in _FIELDS)),
        )
        for box in sorted(boxes, key=lambda box: box.city)
    )
    return points.withColumn("zone", F.coalesce(*matches))


def zone_address() -> Column:
    """Format a row's zone as ``area, city``, or return null if it has no zone."""
    return F.concat("zone.area", F.lit(", "), "zone.city")


def _join_by_grid_cell(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Index boxes by the one-degree grid cells they overlap and join points on their cell. Used for many boxes."""
    boxes_by_cell = (
        zones.withColumn(
            "_lat",
            F.explode(F.sequence(_grid_index("lat_min"), _grid_index("lat_max"))),
        )
        .withColumn(
            "_lng",
            F.explode(F.sequence(_grid_index("lng_min"), _grid_index("lng_max"))),
        )
        .groupBy("_lat", "_lng")
        .agg(
            F.collect_list(
                F.struct(*_FIELDS, "lat_min", "lat_max", "lng_min", "lng_max")
            ).alias("_boxes")
        )
        .withColumn("_boxes", F.sort_array("_boxes"))
    )
    # A large city's cell contains much of the feed, so salt every cell to spread it across several tasks.
    num_salts = points.sparkSession.sparkContext.defaultParallelism
    boxes_by_cell = boxes_by_cell.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    join_keys = {
        "_lat": _grid_index("lat"),
        "_lng": _grid_index("lng"),
        "_salt": F.pmod(F.hash("*"), F.lit(num_salts)),
    }

    def contains_point(box: Column) -> Column:
        return F.col("lat").between(box.lat_min, box.lat_max) & F.col("lng").between(
            box.lng_min, box.lng_max
        )

    first_box = F.get(F.filter("_boxes", contains_point), 0)
    return (
        points.withColumns(join_keys)
        .join(boxes_by_cell, list(join_keys), "left")
        .select(
            *points.columns,
            first_box.dropFields("lat_min", "lat_max", "lng_min", "lng_max").alias(
                "zone"
            ),
        )
    )


def _grid_index(coordinate: str) -> Column:
    return F.floor(F.greatest(F.least(coordinate, F.lit(180.0)), F.lit(-180.0)))
