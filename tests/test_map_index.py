"""Tests for the persisted map index, validated against a brute-force search."""

import math
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import way
from tests.support import make_df, collect_rows, settings, corrupt_parquet_rows
from waypulse.functions.geo import METRES_PER_DEGREE
from waypulse.sources import map_index
from waypulse.sources.map_index import MapIndex

RUNS_SCHEMA = "run_id bigint, lat double, lon double, radius_m double"
TEST_LOCATIONS = [
    (0.0, 0.0),
    (28.6, 77.4),
    (-17.0, 180.0),
    (70.0, 22.5),
    (89.99, 10.0),
    (-90.0, 0.0),
    (28.6, 74.0),
]


def near(
    rng: random.Random, lat: float, lon: float, max_offset_deg: float
) -> tuple[float, float]:
    lat, lon = (
        value + rng.uniform(-max_offset_deg, max_offset_deg) for value in (lat, lon)
    )
    return max(-90.0, min(90.0, lat)), (lon + 180) % 360 - 180


def brute_force_radius_search(runs: list[tuple], endpoints: np.ndarray) -> list[tuple]:
    matches = []
    for run_id, lat, lon, radius_m in runs:
        lon_scale = math.cos(math.radians(lat)) if abs(lat) < 90 else 0.0
        x, dx = (
            ((dlon + 540) % 360 - 180) * lon_scale
            for dlon in (endpoints[:, 1] - lon, endpoints[:, 3] - endpoints[:, 1])
        )
        y = endpoints[:, 0] - lat
        dy = endpoints[:, 2] - endpoints[:, 0]
        fraction = np.clip(
            -(x * dx + y * dy) / np.maximum(dx * dx + dy * dy, 1e-300), 0, 1
        )
        distances = np.hypot(x + fraction * dx, y + fraction * dy) * METRES_PER_DEGREE
        matches += [
            (run_id, i, pytest.approx(distances[i], abs=1e-4))
            for i in np.flatnonzero(distances <= radius_m)
        ]
    return matches


@pytest.fixture
def indexed(spark, output):
    """Return an index of segments from a metre to thousands of kilometres long, and their endpoints."""
    rng = random.Random(4)
    starts = [
        near(rng, *TEST_LOCATIONS[i % len(TEST_LOCATIONS)], 0.05) for i in range(2800)
    ]
    endpoints = [
        (*start, *near(rng, *start, 10 ** rng.uniform(-5, -1.5))) for start in starts
    ]
    endpoints += [
        (*start, *near(rng, *start, 10 ** rng.uniform(-1, 2))) for start in starts[:70]
    ]
    nodes = [
        (2 * i + side, *coords[2 * side : 2 * side + 2])
        for i, coords in enumerate(endpoints)
        for side in (0, 1)
    ]
    ways = [way(i, [2 * i, 2 * i + 1]) for i in range(len(endpoints))]
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "40"}):
        index = MapIndex(spark, output).build(
            make_df(spark, "map_ways", ways), make_df(spark, "map_nodes", nodes)
        )
    return index, np.array(endpoints)


def test_index_has_no_duplicate_segments_and_matches_brute_force(
    spark, indexed, monkeypatch
):
    (index, endpoints), rng = indexed, random.Random(5)
    assert spark.read.parquet(index.path).count() == len(endpoints)
    points = (
        [near(rng, *location, 0.04) for location in TEST_LOCATIONS * 12]
        + TEST_LOCATIONS
        + [(90.0, 0.0), tuple(endpoints[0, :2])]
    )
    runs = [
        (i, *point, [0.0, 40.0, 500.0, 5000.0, 300e3][i % 5])
        for i, point in enumerate(points)
    ]
    runs += [
        (100, 10.0, 10.0, 9e6),
        (101, 0.0, 0.0, math.inf),
        (102, 0.0, 0.0, -1.0),
        (103, *endpoints[0, :2], 0.0),
    ]
    expected = brute_force_radius_search(runs, endpoints)
    assert collect_rows(
        index.ways_within_radius(make_df(spark, RUNS_SCHEMA, runs[:-4]))
    ) == brute_force_radius_search(runs[:-4], endpoints)
    monkeypatch.setattr(map_index, "MAX_LISTED_CELLS", 5)
    assert (
        collect_rows(index.ways_within_radius(make_df(spark, RUNS_SCHEMA, runs)))
        == expected
    )


def test_single_point_search_prunes_unrelated_cells(spark, indexed):
    (index, endpoints), runs, corrupted_count = (
        indexed,
        [(1, *TEST_LOCATIONS[1], 800.0)],
        0,
    )
    for path in Path(index.path).rglob("*.parquet"):
        segments = pq.ParquetFile(path).read().to_pandas()
        if (
            segments.level.min() > 12
            and not segments.a_lon.between(77, 78).any()
            and segments.level.nunique() == 1
        ):
            corrupt_parquet_rows(path)
            corrupted_count += len(segments)
    assert corrupted_count > len(endpoints) / 3
    assert (
        collect_rows(index.ways_within_radius(make_df(spark, RUNS_SCHEMA, runs)))
        == brute_force_radius_search(runs, endpoints)
        != []
    )
