"""Tests for radius search, road networks and routing on a stored map, using brute-force references."""

import math
import random

import pytest

from tests.builders import reading, way
from tests.support import at, run_duckdb_query, make_df, collect_rows, settings
from waypulse.operators.detours import recommend_routes
from waypulse.operators.networks import find_road_networks
from waypulse.operators.spatial import build_way_segments, ways_within_radius
from waypulse.plans.roads.queries import road_network_components
from waypulse.plans.traffic.queries import trip_route_recommendation

TEST_LOCATIONS = [(28.6, 77.4), (0.0, 0.0), (-16.8, 180.0), (70.0, 20.0), (89.99, 0.0)]
TRIPS_SCHEMA = "start_node bigint, start_lat double, start_lon double, end_node bigint, end_lat double, end_lon double"
AXES = {"lat": "div", "lon": "%"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def wrap_longitude(degrees):
    return (degrees + 180) % 360 - 180


def near(rng, location, max_offset_deg):
    return min(
        90.0, location[0] + rng.uniform(-max_offset_deg, max_offset_deg)
    ), wrap_longitude(location[1] + rng.uniform(-max_offset_deg, max_offset_deg))


def planar_segment_distance(point, a, b):
    lon_scale = math.cos(math.radians(point[0])) if abs(point[0]) < 90 else 0.0
    dx = wrap_longitude(b[1] - a[1]) * lon_scale
    dy = b[0] - a[0]
    distances = []
    for lon_offset in (-360, 0, 360):
        x = (wrap_longitude(a[1] - point[1]) + lon_offset) * lon_scale
        y = a[0] - point[0]
        fraction = (
            min(1, max(0, -(x * dx + y * dy) / (dx * dx + dy * dy))) if dx or dy else 0
        )
        distances.append(math.hypot(x + fraction * dx, y + fraction * dy) * 111195)
    return min(distances)


def reference_path_costs(steps, start, max_cost):
    """Return the shortest-path cost from ``start`` to every node reachable within ``max_cost``."""
    costs, queue = {start: 0.0}, [start]
    for node in queue:
        for neighbour, edge_cost in steps.get(node, []):
            if costs[node] + edge_cost < costs.get(
                neighbour, math.nextafter(max_cost, math.inf)
            ):
                costs[neighbour] = costs[node] + edge_cost
                queue.append(neighbour)
    return costs


def build_edges(segments_df):
    adjacency = {}
    for a, b, length in collect_rows(
        segments_df.select("a_node", "b_node", "length_m")
    ):
        adjacency.setdefault(a, []).append((b, length))
        adjacency.setdefault(b, []).append((a, length))
    return adjacency


def reference_networks(ways):
    networks = []
    for way_id, nodes in ways:
        way_ids, node_ids = {way_id}, set(nodes) - {None}
        for other in [network for network in networks if network[1] & node_ids]:
            networks.remove(other)
            way_ids, node_ids = way_ids | other[0], node_ids | other[1]
        if node_ids:
            networks.append((way_ids, node_ids))
    return sorted(
        (way_id, min(way_ids), len(way_ids))
        for way_ids, _ in networks
        for way_id in way_ids
    )


def test_radius_search_matches_brute_force_at_poles_antimeridian_and_any_radius(spark):
    rng = random.Random(5)
    nodes = dict(
        enumerate(
            near(rng, location, 0.05) for location in TEST_LOCATIONS for _ in range(40)
        )
    )
    node_lists = [
        [offset + rng.randrange(40) for _ in range(3)]
        for offset in range(0, 200, 40)
        for _ in range(12)
    ]
    node_lists += [
        [0, 45],
        [85, 125],
        [125, 165],
        [3, 999, 4],
        [7],
        [8, 8],
        [9, None, 10],
    ]
    radii = [0.0, 100.0, 500.0, 5000.0, 80_000.0, 3e6, math.inf, -1.0, math.nan]
    points = [
        near(rng, location, 0.04) for location in TEST_LOCATIONS for _ in range(3)
    ] + [(90.0, 10.0), (-90.0, 0.0), nodes[8]]
    runs = [(*point, radius) for point in points for radius in radii] * 2

    expected = {}
    for run_id, (lat, lon, radius) in enumerate(runs):
        for way_id, node_ids in enumerate(node_lists):
            distances = [
                planar_segment_distance((lat, lon), nodes[a], nodes[b])
                for a, b in zip(node_ids, node_ids[1:])
                if {a, b} <= set(nodes)
            ]
            if distances and min(distances) <= radius:
                expected[run_id, way_id] = min(distances)

    matches_df = ways_within_radius(
        make_df(
            spark,
            "run_id bigint, lat double, lon double, radius_m double",
            [(i, *run) for i, run in enumerate(runs)],
        ),
        make_df(
            spark,
            "map_ways",
            [way(i, node_ids) for i, node_ids in enumerate(node_lists)],
        ),
        make_df(spark, "map_nodes", [(i, *position) for i, position in nodes.items()]),
    )
    rows = collect_rows(matches_df)
    assert [row[:2] for row in rows] == sorted(expected)
    assert {row[:2]: row[2] for row in rows} == pytest.approx(expected, abs=1e-5)


def test_networks_converge_on_long_chains_and_hubs_across_partitions(spark):
    rng = random.Random(2)
    node_lists = [[i, i + 1] for i in range(300)] + [[-1, 1000 + i] for i in range(100)]
    node_lists += [
        [rng.randrange(2000, 2300) for _ in range(2)] for _ in range(120)
    ] + [[5000, None], [None], []]
    way_ids = list(range(150)) + rng.sample(range(150, 10_000), len(node_lists) - 150)
    ways = make_df(
        spark,
        "map_ways",
        [*map(way, way_ids, node_lists), (-7, [0, 1000], {"waterway": "canal"})],
    )
    with settings(spark, NO_COALESCE_CONF):
        assert collect_rows(find_road_networks(ways)) == reference_networks(
            zip(way_ids, node_lists)
        )


def test_stored_map_networks_match_reference(spark, data_dir):
    ways = run_duckdb_query(
        data_dir,
        "SELECT way_id, nodes FROM map_ways WHERE map_contains(tags, 'highway') AND len(nodes) > 0",
    )
    assert collect_rows(road_network_components(spark, data_dir)) == reference_networks(
        collect_rows(ways)
    )


def test_recommends_detour_only_while_adverse_weather_report_is_fresh(spark):
    positions = [
        (0.001, 0.001),
        (0.001, 0.008),
        (0.014, 0.008),
        (0.014, 0.001),
        (0.0055, 0.001),
        (0.0095, 0.001),
    ]
    positions += [(-1.0, 0.001), (3.0, 3.0), (3.001, 3.0)]
    nodes = make_df(
        spark, "map_nodes", [(i, *position) for i, position in enumerate(positions, 1)]
    )
    ways = [way(1, [1, 5, 6, 4]), way(2, [1, 2, 3, 4]), way(3, [1, 7]), way(4, [8, 9])]
    direct_point = {"latitude": 0.007, "longitude": 0.001}
    detour_point = {"latitude": 0.001, "longitude": 0.008}
    traffic = [
        reading(
            i, condition="Severe", current_speed=3, weather_id="wet", **direct_point
        )
        for i in range(20)
    ]
    traffic += [
        reading(i, current_speed=50, weather_id="wet", **detour_point)
        for i in range(20, 220)
    ]
    traffic += [
        reading(i, current_speed=50, weather_id="dry", **direct_point)
        for i in range(220, 240)
    ]
    reports = [
        ("wet", "heavy rain ", -2),
        ("dry", "Sunny", -1),
        ("now", "Heavy rain", 0),
        ("future", "Fog", 1),
    ]
    weather = [
        (weather_id, 0.007, 0.001, conditions, 9.0, 9.0, at(days=day))
        for weather_id, conditions, day in reports
    ]
    destinations = [
        (0.0141, 0.001, departure)
        for departure in (at(hours=3), at(hours=3, seconds=1), at(days=-1))
    ]
    destinations += [
        (*point, at())
        for point in [
            (-1.0, 0.0),
            (3.0, 3.0),
            (5.0, 0.0),
            (None, 200.0),
            (0.001, 0.001),
        ]
    ]
    recommendations = recommend_routes(
        make_df(
            spark,
            "trips",
            [
                (i, 0.0011, 0.0009, *destination)
                for i, destination in enumerate(destinations)
            ],
        ),
        build_way_segments(make_df(spark, "map_ways", ways), nodes),
        make_df(spark, "traffic_data", traffic),
        make_df(spark, "weather_data", weather),
    )
    assert collect_rows(
        recommendations, "trip_id", "advice", "route_nodes", "weather", "weather_at"
    ) == [
        (0, "detour", "1,2,3,4", "heavy rain", at()),
        (1, "direct", "1,5,6,4", "unknown", None),
        (2, "direct", "1,5,6,4", "sunny", at(days=-1)),
        (3, "direct", "1,7", "heavy rain", at()),
        (4, "no_route", None, "heavy rain", at()),
        (5, "off_map", None, "heavy rain", at()),
        (6, "off_map", None, "heavy rain", at()),
        (7, "direct", "1", "heavy rain", at()),
    ]
