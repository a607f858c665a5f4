"""Tests for risk zone clustering and severe weather episodes against brute-force reference results."""

import math
import random
from collections import Counter

from tests.builders import reading
from tests.support import (
    assert_same_rows,
    at,
    run_duckdb_query,
    failing_append,
    make_df,
    split_table,
    append_parquet_file,
    collect_rows,
)
from waypulse.functions.geo import to_ecef
from waypulse.operators.zones import find_risk_zones
from waypulse.plans.sql import load_sql
from waypulse.sources.datasets import read_table, stream_table
from waypulse.streaming.weather_alerts import raise_weather_alerts, read_weather_alerts


def brute_force_zones(traffic_df):
    valid_coords_df = traffic_df.filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
    incidents_df = valid_coords_df.filter(
        "road_closure OR traffic_condition = 'Severe'"
    )
    incidents = incidents_df.withColumn(
        "at", to_ecef("latitude", "longitude")
    ).collect()
    site_counts = Counter(
        (row.latitude, row.longitude, tuple(row.at)) for row in incidents
    )
    neighbors = {
        site: [other for other in site_counts if math.dist(site[2], other[2]) <= 500]
        for site in site_counts
    }
    core_sites, zone_stats_by_site = {
        site
        for site in site_counts
        if sum(site_counts[other] for other in neighbors[site]) >= 5
    }, {}
    while core_sites:
        zone = [core_sites.pop()]
        for site in zone:
            zone += core_sites.intersection(neighbors[site])
            core_sites.difference_update(neighbors[site])
        zone_coords = {site[:2] for site in zone}
        zone_incidents = [
            row for row in incidents if (row.latitude, row.longitude) in zone_coords
        ]
        zone_stats = (
            min(row.traffic_id for row in zone_incidents),
            len(zone_incidents),
            len({row.road_id for row in zone_incidents} - {None}),
        )
        zone_stats_by_site |= dict.fromkeys(zone, zone_stats)
    return sorted(
        (*site[:2], count, *zone_stats_by_site.get(site, [None] * 3))
        for site, count in site_counts.items()
    )


def test_zones_match_brute_force_for_dense_polar_and_antimeridian_clusters(
    spark, data_dir
):
    rng, coords = random.Random(1), []
    clusters = [
        (0, 180, 0.04, 250),
        (89.96, 0, 0.03, 60),
        (40, 10, 0.002, 400),
        (70, 20, 0.06, 150),
    ]
    for lat, lon, spread, count in clusters:
        offsets = ((rng.uniform(-spread, spread) for _ in "yx") for _ in range(count))
        coords += [
            (lat + lat_offset, (lon + lon_offset + 180) % 360 - 180)
            for lat_offset, lon_offset in offsets
        ]
    coords += [(None, 0.0), (91.0, 0.0), *[(5.0, 5.0)] * 5, *[(6.0, 6.0)] * 4]
    synthetic_readings = [
        reading(
            -i,
            road_closure=True,
            road_id=rng.choice([None, 1, 2]),
            latitude=lat,
            longitude=lon,
        )
        for i, (lat, lon) in enumerate(coords)
    ]
    traffic_df = read_table(spark, data_dir, "traffic_data").union(
        make_df(spark, "traffic_data", synthetic_readings)
    )
    assert collect_rows(find_risk_zones(traffic_df)) == brute_force_zones(traffic_df)


def run_weather_alerts(spark, inputs, output, weather, traffic):
    append_parquet_file(inputs, "weather_data", weather)
    append_parquet_file(inputs, "traffic_data", traffic)
    streams = (
        stream_table(spark, inputs, name) for name in ("weather_data", "traffic_data")
    )
    raise_weather_alerts(*streams, output).awaitTermination()
    return read_weather_alerts(spark, output)


def test_late_rows_from_either_stream_extend_and_merge_episodes(
    spark, inputs, output, long_history
):
    def make_report(weather_id, conditions):
        return {
            "weather_id": weather_id,
            "weather_conditions": conditions,
            "recorded_at": at(days=-9),
        }

    weather_id_by_minute = {0: "fog", 60: "late", 120: "fog", 130: "sun", 181: "fog"}
    readings = [
        reading(i, at(minutes=i), weather_id=weather_id, current_speed=i or None)
        for i, weather_id in weather_id_by_minute.items()
    ]
    assert collect_rows(
        run_weather_alerts(
            spark,
            inputs,
            output,
            [make_report("fog", " FOGgy"), make_report("sun", None)],
            readings,
        )
    ) == [
        (1, at(minutes=minute), at(minutes=minute), 1, minute or None)
        for minute in (0, 120, 181)
    ]
    late_reading = reading(999, at(minutes=-5), weather_id="fog", current_speed=70)
    assert collect_rows(
        run_weather_alerts(
            spark, inputs, output, [make_report("late", "Heavy rain")], [late_reading]
        )
    ) == [
        (1, at(minutes=-5), at(minutes=120), 4, 60),
        (1, at(minutes=181), at(minutes=181), 1, 181),
    ]


def test_alerts_are_independent_of_arrival_order_and_restarts(
    spark, data_dir, inputs, output
):
    weather_batches, traffic_batches = (
        split_table(data_dir, f"{kind}_data", f"hash({kind}_id)", 2)
        for kind in ("weather", "traffic")
    )
    run_weather_alerts(spark, inputs, output, weather_batches[0], traffic_batches[0])
    with failing_append("weather_alerts"):
        run_weather_alerts(
            spark, inputs, output, weather_batches[1], traffic_batches[1]
        )
    expected = run_duckdb_query(data_dir, load_sql("severe_weather_alert_stream"))
    assert_same_rows(run_weather_alerts(spark, inputs, output, [], []), expected)
