"""Tests for the CLI, including an end-to-end pipeline whose stages are chained through directories."""

import json
import re
import shutil
from datetime import timedelta
from pathlib import Path

import pytest

from tests.builders import (
    flow,
    log_entry,
    poll,
    reading,
    response,
    road,
    route,
    weather,
)
from tests.support import (
    at,
    append_parquet_file,
    collect_rows,
    settings,
    collect_values,
)
from waypulse.cli import build_parser, main, parse_bound
from waypulse.commands import COMMANDS
from waypulse.operators.messages import decode_polls
from waypulse.plans.registry import discover_queries
from waypulse.session import compute_partition_count, tune_shuffle_partitions
from waypulse.sources.datasets import read_table
from waypulse.workspace import unique_name


@pytest.fixture
def run(spark):
    def run_command(command_line, *extra_args):
        return main([*command_line.split(), *extra_args], spark)

    return run_command


def test_every_command_and_query_is_documented(capsys):
    assert all(
        name in build_parser().format_help() and command.__doc__
        for name, command in COMMANDS.items()
    )
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())


def test_parse_bound_accepts_timestamp_or_duration():
    assert parse_bound("15m") == timedelta(minutes=15)
    assert (
        parse_bound("2025-04-13T12:00") == parse_bound("2025-04-13T17:30+05:30") == at()
    )


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark, data_dir):
    assert [
        compute_partition_count(size, 4000) for size in (0, 2**40, 100 * 2**40)
    ] == [4000, 16_384, 100_000]
    with settings(spark, {"spark.sql.shuffle.partitions": "777"}):
        tune_shuffle_partitions(spark, data_dir)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "777"
        spark.conf.unset("spark.sql.shuffle.partitions")
        tune_shuffle_partitions(spark, data_dir)
        assert (
            int(spark.conf.get("spark.sql.shuffle.partitions"))
            == spark.sparkContext.defaultParallelism
        )


def test_pipeline_runs_end_to_end_from_discovery_to_export(
    spark, run, inputs, output, capsys
):
    elements = [
        {"type": "node", "id": 1, "lat": 0, "lon": 0},
        {"type": "way", "nodes": [1], "tags": {"highway": "", "ref": "9"}},
    ]
    append_parquet_file(inputs, "discovery_runs", [(1, at())])
    append_parquet_file(
        inputs,
        "provider_responses",
        [response("map", {"elements": elements}, run_id=1)],
    )
    store_dir = f"{output}/store"
    assert run(f"discover --data {inputs} --output {inputs}") == 0
    assert run(f"ingest-roads --data {inputs} --store {store_dir}") == 0
    assert (
        run(
            f"publish-polls --data {store_dir} --output {inputs} --as-of 2025-04-13T12:05"
        )
        == 0
    )
    [(poll_id, road_id)] = collect_rows(
        decode_polls(read_table(spark, inputs, "topic_messages")), "poll_id", "road_id"
    )
    append_parquet_file(
        inputs,
        "provider_responses",
        [route(road_id), flow(poll_id, speed=5), weather(poll_id)],
    )
    assert run(f"ingest-traffic --data {inputs} --store {store_dir}") == 0

    assert run(f"health --data {store_dir} --as-of 2025-04-13T12:10") == 0
    assert run(f"health --data {store_dir}") == 1
    assert (
        run(
            f"export traffic_data --data {store_dir} --output {output}/export --file-format json"
        )
        == 0
    )
    [record] = [
        json.loads(line)
        for path in Path(output).glob("export/part-*")
        for line in path.read_text().splitlines()
    ]
    assert (record["road_name"], record["traffic_condition"]) == ("Highway 9", "Severe")
    assert run(f"query congestion_by_weather --data {store_dir}") == 0
    assert "sunny" in capsys.readouterr().out

    assert (
        run(
            f"rewrite --store {store_dir} --output {output}/trimmed --road-ids {road_id}"
        )
        == 0
    )
    assert read_table(spark, f"{output}/trimmed", "traffic_data").isEmpty()


def test_sql_command_runs_statements_in_order_and_reports_errors(run, output, capsys):
    sql_command = f"sql --store {output} --schema {unique_name('console')}"
    assert (
        run(
            sql_command,
            "INSERT INTO roads VALUES (1, 'Ring', 0, 0, 0, 0, DEFAULT)",
            "SELECT * FROM roads",
        )
        == 0
    )
    assert "Ring" in capsys.readouterr().out
    assert run(sql_command, "SELECT nothing FROM roads") == 2
    assert "nothing" in capsys.readouterr().err
    assert run(sql_command, "SELECT 1 / start_lat FROM roads") == 2


def test_log_search_accepts_relative_time_range(spark, run, inputs, output):
    append_parquet_file(
        inputs,
        "log_entries",
        [
            log_entry(at(hours=-2), "a=1"),
            log_entry(at(minutes=-5), "a=2"),
            log_entry(job="other"),
        ],
    )
    options = "--labels job=road_ingest --label-patterns stage=l.+ --contains a= --start 1h --as-of 2025-04-13T12:01"
    assert run(f"search-logs --data {inputs} {options} --output {output}") == 0
    assert collect_values(spark.read.parquet(output), "line") == ["a=2"]


def test_tail_from_latest_skips_existing_messages_only_on_first_run(
    run, inputs, output, capsys
):
    for poll_id in (101, 102):
        append_parquet_file(inputs, "topic_messages", [poll(poll_id, 1)])
        assert run(f"tail --data {inputs} --output {output} --from-latest") == 0
    stdout = capsys.readouterr().out
    assert "102" in stdout and "101" not in stdout


def test_backlog_is_processed_in_bounded_batches(run, inputs, output):
    for traffic_id in (1, 2):
        append_parquet_file(inputs, "traffic_data", [reading(traffic_id)])
    append_parquet_file(inputs, "weather_data", [])
    assert run(f"track-spots --data {inputs} --output {output} --batch-size 1") == 0
    assert len(list(Path(output).glob("road_state.parquet/load=*"))) == 2


def test_query_accepts_only_declared_parameters(spark, run, inputs, output, capsys):
    append_parquet_file(
        inputs, "log_entries", [log_entry(at(seconds=second)) for second in range(5)]
    )
    assert (
        run(f"query latest_logs --data {inputs} --output {output} --parameters n=2")
        == 0
    )
    assert collect_values(spark.read.parquet(output), "recency") == [1, 2]
    assert run(f"query latest_logs --data {inputs} --parameters colour=x") == 2
    assert "no parameter colour" in capsys.readouterr().err


def test_panel_accepts_view_parameters_from_cli(spark, run, inputs, output):
    append_parquet_file(
        inputs,
        "log_entries",
        [log_entry(), log_entry(job="other"), log_entry(at(hours=-3))],
    )
    view_params = "job=road_.+ as_of=2025-04-13T12:07 period=1h step=30m window=10m"
    assert (
        run(
            f"query activity_by_stage --data {inputs} --output {output}/query --parameters {view_params}"
        )
        == 0
    )
    options = "--" + view_params.replace(" ", " --").replace("as_of", "as-of")
    assert (
        run(f"panel --data {inputs} --output {output}/panel --by stage {options}") == 0
    )
    for name in ("query", "panel"):
        assert collect_rows(
            spark.read.parquet(f"{output}/{name}"), "step_ts", "entries"
        ) == [(at(minutes=7), 1)]


def test_readme_pipeline_runs_on_single_file_tables(
    run, small_data_dir, output, capsys
):
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    pipeline_script = (
        readme.split("## The pipeline")[1].split("```bash\n")[1].split("```")[0]
    )
    shutil.copytree(small_data_dir, f"{output}/DATA", copy_function=shutil.copyfile)
    for line in re.sub("[A-Z]{4,}", rf"{output}/\g<0>", pipeline_script).splitlines():
        assert run(line.removeprefix("python -m waypulse")) == 0
    assert any(Path(output).glob("STORE/traffic_data.parquet/load=*"))
    assert (
        run(
            f"publish-polls --data {output}/DATA --output {output}/DATA --as-of 2025-04-14"
        )
        == 2
    )
    assert "single file" in capsys.readouterr().err


def test_existing_output_is_not_overwritten(run, inputs, capsys):
    append_parquet_file(inputs, "roads", [road(1)])
    append_parquet_file(inputs, "traffic_data", [reading(1)])
    assert run(f"export roads --data {inputs} --output {inputs}") == 2
    assert run(f"preview roads --data {inputs}") == 0
    assert "Road 1" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "onboard --store {output} --base {data}",
        "backfill --store {output} --base {data}",
        "bootstrap --store {output} --schema bootstrapped",
        "sample --output {output}",
        "archive --output {output}",
        "ship-logs --output {output}",
        "file-logs --output {output}",
        "refresh-dashboards --output {output} --start 2025-04-13T23:00 --end 2025-04-14",
        "learn-class --output {output} --score-from 2025-04-07",
        "learn-speed --output {output} --score-from 2025-04-07",
        "track-apis --output {output}",
        "track-spots --output {output}",
        "raise-alerts --output {output}",
        "raise-weather-alerts --output {output}",
        "ingest-pushes --output {output}",
        "ingest-task-logs --output {output}",
        "track-log-metrics --output {output}",
        "query road_freshness --output {output} --file-format csv --parameters as_of=2025-04-01",
    ],
)
def test_command_writes_to_the_given_location(run, small_data_dir, output, line):
    assert (
        run(f"{line} --data {{data}}".format(data=small_data_dir, output=output)) == 0
    )
    assert any(Path(output).rglob("part-*"))
