"""Tests for the bucketed copy of the traffic and weather tables."""

import re
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import reading, road
from tests.support import (
    assert_same_rows,
    at,
    executed_plans,
    make_df,
    append_parquet_file,
    settings,
)
from waypulse.jobs.changes import delete_rows
from waypulse.operators.quality import find_orphans
from waypulse.sources.buckets import BucketedLinks
from waypulse.sources.store import Store


def make_weather_rows(*weather_ids):
    return [
        {"weather_id": weather_id, "recorded_at": at()} for weather_id in weather_ids
    ]


def test_finds_orphans_without_shuffle_after_appends_and_deletes(spark, inputs, output):
    def assert_orphans_match_without_shuffle():
        orphans_df = links.catch_up().find_orphans()
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ), executed_plans(spark) as plans:
            actual = orphans_df.toArrow()
        assert "SortMergeJoin" in plans[-1] and not re.search(r"\bExchange", plans[-1])
        assert_same_rows(
            actual,
            find_orphans(
                store.traffic.read(), store.roads.read(), store.weather.read()
            ),
        )

    def list_bucket_files():
        return set(Path(links.location).glob("traffic_data.parquet/**/*.parquet"))

    append_parquet_file(inputs, "roads", [road(0), road(1)])
    append_parquet_file(
        inputs, "weather_data", make_weather_rows("hot", *map(str, range(0, 2000, 8)))
    )
    foreign_keys = [
        (i % 3, [str(i), None, "hot", "hot and gone"][i % 4]) for i in range(2000)
    ]
    append_parquet_file(
        inputs,
        "traffic_data",
        [
            reading(i, road_id=road_id, weather_id=weather_id)
            for i, (road_id, weather_id) in enumerate(foreign_keys)
        ],
    )
    store = Store(spark, f"{output}/store", base=inputs)
    links = BucketedLinks(store, f"{output}/buckets", buckets=5)
    assert_orphans_match_without_shuffle()
    initial_files = list_bucket_files()
    assert max(pq.read_metadata(path).num_rows for path in initial_files) < 2000 / 4

    store.weather.append(make_df(spark, "weather_data", make_weather_rows("4")))
    store.traffic.append(
        make_df(
            spark,
            "traffic_data",
            [reading(2000, road_id=None, weather_id="hot and gone")],
        )
    )
    assert_orphans_match_without_shuffle()
    assert (
        len(list_bucket_files() - initial_files) == 1
        and initial_files < list_bucket_files()
    )
    delete_rows(store, "roads", make_df(spark, "roads", [road(1)]))
    assert_orphans_match_without_shuffle()
