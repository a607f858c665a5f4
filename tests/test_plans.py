"""Tests for physical plans: predicate pushdown, column pruning, shuffle counts and skew joins."""

import re
from datetime import timedelta
from functools import partial

import pytest

from tests.support import NOON, executed_plans, settings
from waypulse.operators.congestion import with_weather
from waypulse.operators.loading import cascade_delete
from waypulse.operators.quality import find_orphans
from waypulse.operators.views import View
from waypulse.plans.dashboards.queries import (
    dag_error_gauge,
    error_rate_series,
    errors_by_stage,
    volume_by_component,
)
from waypulse.plans.logs.queries import latest_logs, log_fields_table, log_search
from waypulse.plans.roads.queries import map_elements_split, road_name_conflicts
from waypulse.plans.sampling.queries import flow_classification, route_thinning
from waypulse.plans.traffic.queries import road_congestion_hourly

FULL_SCAN_METADATA_CONF = {"spark.sql.maxMetadataStringLength": "10000"}
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query):
        with settings(spark, FULL_SCAN_METADATA_CONF):
            query(spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query, pushed",
    [
        (flow_classification, "EqualTo(kind,flow)"),
        (route_thinning, "EqualTo(status,200)"),
        (log_search, "GreaterThanOrEqual(ts,"),
        (dag_error_gauge, "GreaterThan(ts,"),
    ],
)
def test_filters_are_pushed_down(plan_of, query, pushed):
    assert pushed in plan_of(query)


@pytest.mark.parametrize(
    "query, unused",
    [
        (volume_by_component, "line"),
        (flow_classification, "url"),
        (road_congestion_hourly, "mapurl"),
    ],
)
def test_unused_columns_are_pruned(plan_of, query, unused):
    [schema] = re.findall("ReadSchema: (.*)", plan_of(query))
    assert f"{unused}:" not in schema


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (log_search, 0),
        (log_fields_table, 0),
        (flow_classification, 1),
        (map_elements_split, 1),
        (road_congestion_hourly, 1),
    ],
)
def test_no_unnecessary_shuffles(plan_of, query, shuffles):
    assert plan_of(query).count("Exchange") == shuffles


def test_payload_is_parsed_once_despite_downstream_filters(plan_of):
    assert plan_of(road_name_conflicts).count("parseJson") == 1


def test_aqe_handles_skewed_weather_join_key(spark):
    traffic = spark.range(60_000, numPartitions=8).selectExpr(
        "id AS traffic_id",
        "string(if(id % 2 = 0, 0, id)) AS weather_id",
        "md5(string(id)) AS mapurl",
    )
    weather = spark.range(60_000).selectExpr(
        "string(id) AS weather_id",
        "'Fog' AS weather_conditions",
        "1D AS temperature",
        "1D AS humidity",
    )
    with settings(spark, LARGE_TABLE_CONF), executed_plans(spark) as plans:
        with_weather(traffic, weather).toArrow()
    assert "SortMergeJoin(skew=true)" in plans[-1]


def test_aqe_handles_skewed_road_id_in_cascade_delete(spark):
    traffic = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS road_id", "md5(string(id))"
    )
    roads = spark.range(60_000).toDF("road_id")
    with settings(spark, LARGE_TABLE_CONF), executed_plans(spark) as plans:
        cascade_delete(roads, traffic, roads.filter("road_id > 50000"))[1].toArrow()
    assert "SortMergeJoin(skew=true)" in plans[-1]


def test_aqe_handles_skewed_road_id_in_find_orphans(spark):
    traffic = spark.range(120_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS traffic_id",
        "if(id % 2 = 0, 0, id) AS road_id",
        "NULL AS weather_id",
        "id AS recorded_at",
    )
    with settings(spark, LARGE_TABLE_CONF), executed_plans(spark) as plans:
        find_orphans(
            traffic,
            spark.range(120_000).toDF("road_id"),
            spark.range(1).toDF("weather_id"),
        ).toArrow()
    assert "SortMergeJoin(skew=true)" in plans[-1]


@pytest.mark.parametrize("query", [errors_by_stage, volume_by_component, latest_logs])
def test_view_time_range_is_pushed_down(plan_of, query):
    plan = plan_of(
        partial(
            query, view=View(job="road_ingest", as_of=NOON, period=timedelta(hours=1))
        )
    )
    [pushed_filters] = re.findall("PushedFilters: (.*)", plan)
    assert (
        re.search(r"GreaterThan\w*\(ts,", pushed_filters)
        and "LessThanOrEqual(ts," in pushed_filters
    )


def test_error_rate_series_scans_logs_once(plan_of):
    assert plan_of(error_rate_series).count("FileScan") == 1
