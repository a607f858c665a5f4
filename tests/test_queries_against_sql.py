"""Tests that compare each registered query with its SQL equivalent."""

import re
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from tests.rough_data import write_fuzzed_copy
from tests.support import executed_plans, append_parquet_file, settings
from waypulse.plans.registry import discover_queries
from waypulse.plans.sql import has_sql
from waypulse.sources.schemas import TABLE_SCHEMAS

QUERIES = discover_queries()

# Maps queries that generate IDs or cluster labels to the SQL for their remaining, deterministic columns.
DETERMINISTIC_COLUMNS_SQL = {
    "road_ingest_stream": "ingested_roads",
    "road_onboarding_job": "onboarded_roads",
    "weather_insert_ignore": "resolved_weather",
    "traffic_ingest_stream": "ingested_traffic",
    "road_profile_clusters": "road_speed_profiles",
}
SQL_NAME_BY_QUERY = {
    name: name for name in QUERIES if has_sql(name)
} | DETERMINISTIC_COLUMNS_SQL

# Operators that only scale on bounded input. Plans are checked for these with automatic broadcast joins disabled.
RESTRICTED_OPERATORS = {
    "ArrowEvalPython",
    "BatchEvalPython",
    "BroadcastExchange",
    "BroadcastNestedLoopJoin",
    "CartesianProduct",
    "FlatMapCoGroupsInArrow",
    "FlatMapGroupsInPandas",
    "MapInArrow",
    "MapInPandas",
}
ALLOWED_OPERATORS_BY_QUERY = {
    "api_daily_status": {"BroadcastExchange"},
    "api_status_stream": {"BroadcastExchange", "MapInArrow"},
    "log_metrics_stream": {"MapInArrow"},
    "bucketed_orphan_audit": {"BroadcastExchange"},
    "road_network_components": {"MapInPandas"},
    "traffic_risk_zones": {"MapInPandas"},
    "log_key_scrub": {"MapInArrow"},
    "weather_route_recommendation": {
        "FlatMapCoGroupsInArrow",
        "BroadcastExchange",
        "MapInPandas",
    },
    "trip_route_recommendation": {
        "FlatMapCoGroupsInArrow",
        "BroadcastExchange",
        "MapInPandas",
    },
}

EMPTY_INPUT_ROW_COUNTS = {
    "table_health_check": 2,
    "store_bootstrap_job": 3,
    "store_constraint_audit": 13,
    "dashboard_refresh_job": 12,
}


def run_queries(spark, data_dir, names):
    """Return a completed future per query. Queries run concurrently because they mostly wait on small tables."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }


def run_without_broadcasts(spark, data_dir, names):
    """Call ``run_queries`` with automatic broadcasts disabled to get the plans large tables would use.

    Return the futures and the names of all physical operators used.
    """
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), executed_plans(spark) as plans:
        results = run_queries(spark, data_dir, names)
    return results, set(re.findall(r"^\(\d+\) (\w+)", "\n".join(plans), re.MULTILINE))


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_queries(spark, data_dir, SQL_NAME_BY_QUERY)


@pytest.fixture(scope="module")
def empty_results(spark, tmp_path_factory):
    empty_dir = str(tmp_path_factory.mktemp("empty"))
    for table in TABLE_SCHEMAS:
        append_parquet_file(empty_dir, table, [])
    return run_queries(spark, empty_dir, QUERIES)


@pytest.fixture(scope="module")
def rough(spark, data_dir, tmp_path_factory):
    """Run all queries on fuzzed data and return its ``data_dir``, the ``results`` and the physical ``operators``.

    Operators are collected separately for each allowlisted query and as one group for all others.
    """
    fuzzed_dir = str(tmp_path_factory.mktemp("rough"))
    write_fuzzed_copy(data_dir, fuzzed_dir)
    run = SimpleNamespace(data_dir=fuzzed_dir, results={}, operators={})
    groups = {name: [name] for name in ALLOWED_OPERATORS_BY_QUERY}
    groups["all others"] = [name for name in QUERIES if name not in groups]
    for group, names in groups.items():
        futures, run.operators[group] = run_without_broadcasts(spark, fuzzed_dir, names)
        run.results.update(futures)
    return run


def test_plans_use_restricted_operators_only_where_allowed(rough):
    assert "SortMergeJoin" in rough.operators["all others"]
    restricted_by_group = {
        group: operators & RESTRICTED_OPERATORS
        for group, operators in rough.operators.items()
    }
    assert restricted_by_group == {"all others": set(), **ALLOWED_OPERATORS_BY_QUERY}


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(empty_results, name):
    assert empty_results[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
