"""Test nearest-neighbour search, region labelling and zone assignment against brute force."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.tables import make_df, collect_sorted_rows
from wattwarden.operators import zones
from wattwarden.operators.regions import with_region
from wattwarden.session import materialize
from wattwarden.sources.tables import ZONES


def brute_force_knn(vectors, k=5):
    for i, vector in enumerate(vectors):
        distances = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
        nearest = [j for j in np.argsort(distances, kind="stable")[: k + 1] if j != i][
            :k
        ]
        yield [(pytest.approx(distances[j]), j) for j in nearest]


def noisy_series(count):
    """Generate series of widely varying scale that differ mostly by noise, which projections cannot capture."""
    rng = np.random.default_rng(count)
    return rng.lognormal(sigma=0.5, size=(count, 1)) * rng.lognormal(
        sigma=0.25, size=(count, 182)
    )


def test_regions_match_flood_fill(spark, no_broadcasts):
    rng = random.Random(3)
    cells = {(step, 9000 - step) for step in range(-300, 4500)}
    for row, column in [
        (0, 0),
        (256, -512),
        (-4096, 8192),
        (65536, -131072),
        (89980, 179980),
    ]:
        cells |= {
            (row + rng.randint(-20, 20), column + rng.randint(-20, 20))
            for _ in range(750)
        }

    expected, unvisited = [], set(cells)
    for seed_cell in sorted(cells):
        region = [seed_cell] if seed_cell in unvisited else []
        unvisited.discard(seed_cell)
        for row, column in region:
            adjacent = {
                (row + dy, column + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
            } & unvisited
            unvisited -= adjacent
            region += adjacent
        expected += [(*cell, *seed_cell, len(region)) for cell in region]

    result = with_region(
        spark.createDataFrame(list(cells), "north int, east int"), "north", "east"
    )
    assert collect_sorted_rows(result) == sorted(expected)


@pytest.mark.parametrize("count", [0, 12, zones.MAX_INLINE_ZONES + 30])
def test_inline_and_join_zone_lookups_match_brute_force(spark, no_broadcasts, count):
    rng = random.Random(count)
    boxes = []
    for i in range(count):
        lat, lng = rng.randint(-12, 12) / 4, rng.randint(-12, 12) / 4
        height = rng.randint(0, 6) / 4
        width = rng.randint(0, 6) / 4
        bounds = dict(
            lat_min=lat, lat_max=lat + height, lng_min=lng, lng_max=lng + width
        )
        boxes.append(
            dict(city=f"{rng.choice('ZaÉ')}{i}", id_prefix="p", area=str(i), **bounds)
        )
    coordinates = [step / 4 for step in range(-16, 17)] + [
        math.nan,
        math.inf,
        -1e300,
        None,
    ]
    points = [(i, rng.choice(coordinates), rng.choice(coordinates)) for i in range(600)]

    def find_city(lat, lng):
        if lat is None or lng is None:
            return None
        lat_matches = [box for box in boxes if box["lat_min"] <= lat <= box["lat_max"]]
        return min(
            (
                box["city"]
                for box in lat_matches
                if box["lng_min"] <= lng <= box["lng_max"]
            ),
            default=None,
        )

    points_df = spark.createDataFrame(points, "id int, lat double, lng double")
    result = zones.with_zone(points_df, make_df(spark, ZONES, boxes))
    assert collect_sorted_rows(result, "id", "zone.city") == [
        (i, find_city(lat, lng)) for i, lat, lng in points
    ]
