"""Tests for label searches and live dashboard refreshes against the log store."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import log_entry
from tests.support import (
    assert_same_rows,
    at,
    run_duckdb_query,
    executed_plans,
    make_df,
    split_table,
    append_parquet_file,
    collect_rows,
)
from waypulse.cli import main
from waypulse.jobs.logs import refresh_live
from waypulse.operators.live_view import application_panels
from waypulse.operators.log_search import LogFilter, filter_logs
from waypulse.operators.panels import extract_log_facts
from waypulse.operators.series import Steps
from waypulse.plans.sql import load_sql
from waypulse.sources.datasets import read_table
from waypulse.sources.log_store import log_table, read_logs
from waypulse.sources.tables import Snapshots


def corrupt_files(location: str, should_keep) -> int:
    """Corrupt store files whose first entry fails ``should_keep``, making them unreadable, and return the count."""
    files = Path(location).glob("log_entries.parquet/*/utc_day=*/*/*.parquet")
    target_paths = [
        path
        for path in files
        if not should_keep(pq.ParquetFile(path).read().slice(0, 1).to_pylist()[0])
    ]
    for path in target_paths:
        path.write_bytes(bytes(path.stat().st_size))
    return len(target_paths)


@pytest.fixture
def stored(spark, small_data_dir, inputs, output):
    """Stream the last few days of entries into the store at ``output`` in two batches and return the source entries."""
    append_parquet_file(
        f"{inputs}/all",
        "log_entries",
        run_duckdb_query(small_data_dir, "FROM log_entries WHERE ts > '2025-04-11'"),
    )
    for batch in split_table(f"{inputs}/all", "log_entries", "ingested_at", 2):
        append_parquet_file(inputs, "log_entries", batch)
    assert (
        main(
            f"store-logs --data {inputs} --output {output} --batch-size 1".split(),
            spark,
        )
        == 0
    )
    return read_table(spark, inputs, "log_entries")


def test_label_search_prunes_partitions_of_other_jobs(spark, stored, output):
    assert_same_rows(read_table(spark, output, "log_entries"), stored)
    for log_filter in (
        LogFilter(),
        LogFilter({"stage": ""}),
        LogFilter({"service_name": "worker"}, {"level": "ERR.*"}),
    ):
        assert_same_rows(
            read_logs(spark, output, log_filter), filter_logs(stored, log_filter)
        )
    assert corrupt_files(output, lambda entry: entry["label_job"] == "airflow") > 10
    for log_filter in (
        LogFilter({"job": "airflow"}, contains=["e"]),
        LogFilter(label_patterns={"job": "air.*", "dag_id": ".+"}),
        LogFilter({"log_level": "ERROR"}, {"job": ".+"}),
    ):
        with executed_plans(spark) as plans:
            actual = read_logs(spark, output, log_filter).toArrow()
        assert len(actual) > 0 and "dynamicpruning" in plans[-1]
        assert_same_rows(actual, filter_logs(stored, log_filter))
    assert "EqualTo(label_log_level,ERROR)" in plans[-1]


def test_refresh_reads_only_its_job_and_day_and_matches_full_scan(
    spark, stored, inputs, output
):
    busiest_refresh_sql = f"SELECT job, refresh_at FROM ({load_sql('dashboard_live_refresh')}) ORDER BY entries DESC, 1, 2 LIMIT 1"
    [(job, as_of)] = collect_rows(run_duckdb_query(inputs, busiest_refresh_sql))
    corrupt_files(
        output,
        lambda entry: entry["label_job"] == job and entry["ts"].date() == as_of.date(),
    )
    panels = refresh_live(log_table(spark, output), as_of, job=job)
    expected_sql = f"FROM ({load_sql('dashboard_live_refresh')}) WHERE job = '{job}' AND refresh_at = '{as_of}'"
    assert panels["stages"].count() > 0
    assert_same_rows(panels["stages"], run_duckdb_query(inputs, expected_sql))
    facts_df = extract_log_facts(
        filter_logs(stored, LogFilter({"job": job})).filter(f"ingested_at <= '{as_of}'")
    )
    for name, build_panel in application_panels(
        Steps(as_of - timedelta(minutes=5), as_of, origin=as_of)
    ).items():
        # The full history also includes long-idle stages with all-zero series, so compare only nonzero rows.
        nonzero_filters = {
            "error_rate_series": "value > 0",
            "error_rate_summary": "start_value + end_value > 0",
        }
        assert_same_rows(
            *(
                df.filter(nonzero_filters.get(name, "entries > 0"))
                for df in (panels[name], build_panel(facts_df))
            )
        )


def test_late_entry_appears_after_ingestion_unless_too_late(spark, tmp_path, output):
    entries = [
        log_entry(at(minutes=-5)),
        log_entry(at(minutes=-4), level="ERROR"),
        log_entry(at(minutes=-1), ingested_at=at(seconds=1)),
        log_entry(at(minutes=-2), ingested_at=at(minutes=3)),
        log_entry(at(), component="other"),
    ]
    log_table(spark, output).append(make_df(spark, "log_entries", entries))
    ids = [entry["entry_id"] for entry in entries]
    views_dir = tmp_path / "views"
    for as_of, expected in {
        at(): (1, 1, ids[1]),
        at(seconds=5): (2, 1, ids[2]),
        at(minutes=3): (1, 0, ids[2]),
    }.items():
        stages_df = refresh_live(log_table(spark, output), as_of, component="consumer")[
            "stages"
        ]
        assert collect_rows(stages_df, "entries", "errors", "newest_entry_id") == [
            expected
        ]
    assert (
        main(
            f"refresh-live --data {output} --output {views_dir} --as-of {at().isoformat()}".split(),
            spark,
        )
        == 0
    )
    assert (
        spark.read.parquet(
            f"{Snapshots(spark, str(views_dir)).current()}/stages.parquet"
        ).count()
        == 2
    )
