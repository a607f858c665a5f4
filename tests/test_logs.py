"""Tests for log shipping, ingestion, parsing and search. Malformed payloads and lines are synthetic."""

import json
import os
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import functions as F

from tests.builders import log_entry
from tests.support import (
    to_json_text,
    assert_same_rows,
    at,
    run_duckdb_query,
    failing_append,
    make_df,
    split_table,
    append_parquet_file,
    collect_rows,
    collect_values,
)
from waypulse.functions.time import micros
from waypulse.jobs.logs import file_logs, ship_logs, split_job_messages
from waypulse.operators.log_payloads import extract_nested_events, parse_viewer_entries
from waypulse.operators.log_records import encode_push_payloads, decode_shipped_entries
from waypulse.operators.log_search import (
    LogFilter,
    fields_table,
    find_frequent_errors,
    logs_in_range,
    filter_logs,
)
from waypulse.operators.task_logs import parse_task_logs, search_lines
from waypulse.plans.logs.queries import (
    frequent_errors_approx,
    log_stream_cardinality_approx,
    task_log_labels_table,
)
from waypulse.plans.sql import load_sql
from waypulse.sources.datasets import stream_table
from waypulse.sources.log_files import (
    read_log_folder,
    read_text_logs,
    stream_log_folder,
)
from waypulse.sources.store import Quarantine
from waypulse.streaming.logs import (
    ingest_pushes,
    ingest_task_logs,
    pushed_entry_table,
    read_deliveries,
    task_entry_table,
)

TASK_PATH = (
    "dag_id=d/run_id=manual 12:00+05:30 100%/task_id=t/map_index=3/attempt=2.log"
)


def record(record_id, message, level="info", job=None):
    return record_id, at(microseconds=7999), level, job, None, None, None, message


def to_nanos_string(timestamp):
    return str(micros(timestamp) * 1000)


def push(payload_id, labels, *pairs, received_at=at()):
    return (
        payload_id,
        "push",
        None,
        received_at,
        json.dumps({"streams": [{"stream": labels, "values": pairs}]}),
    )


def answer(job, *lines):
    return (
        1,
        "query",
        job,
        at(),
        json.dumps(
            {
                "data": {
                    "result": [
                        {},
                        {"values": [["1", to_json_text(line)] for line in lines]},
                    ]
                }
            }
        ),
    )


def test_shipping_sends_each_record_once_and_preserves_null_message(
    spark, inputs, output
):
    append_parquet_file(inputs, "log_records", [record(1, "kept as null", "notice")])
    [body] = collect_values(ship_logs(spark, inputs, output).read(), "body")
    [stream] = json.loads(body)["streams"]
    [(timestamp_ns, line)] = stream["values"]
    assert sorted(stream["stream"]) == [
        "component",
        "job",
        "level",
        "service_name",
        "stage",
    ]
    assert timestamp_ns == to_nanos_string(at(microseconds=7999))
    assert json.loads(line) == {
        "level": "NOTICE",
        "message": None,
        "timestamp": "2025-04-13 12:00:00",
        "stage": "unknown",
    }

    append_parquet_file(
        inputs,
        "log_records",
        [
            record(2, ' a - "é"\r\nb'),
            record(3, None),
            record(4, "x - ERROR - y", "trace"),
            record(5, ""),
        ],
    )
    assert collect_values(
        decode_shipped_entries(ship_logs(spark, inputs, output).read()), "message"
    ) == [
        None,
        "",
        "None",
        'a - "é"',
        "y",
    ]


def test_high_volume_label_set_is_batched_into_bounded_payloads(spark):
    payloads_df = encode_push_payloads(
        make_df(spark, "log_records", [record(i, "same") for i in range(500)]), 20
    )
    id_batches = collect_values(payloads_df, "record_ids")
    assert max(map(len, id_batches)) == 20 and sorted(sum(id_batches, [])) == list(
        range(500)
    )


def test_text_log_lines_are_written_exactly_once_across_crashes_and_reruns(
    spark, inputs, output
):
    append_parquet_file(
        inputs,
        "log_records",
        [
            record(1, "a\r\n\nb\ré", job="a/b é+%"),
            record(2, None, job=""),
            record(3, "n", job="007"),
        ],
    )
    log_dir = Path(file_logs(spark, inputs, output))
    # Simulate a crash after the ledger is written but before the text files are committed.
    next(log_dir.glob("load=*")).rename(log_dir / "_unfinished")
    append_parquet_file(inputs, "log_records", [record(4, "later")])
    for _ in range(2):
        file_logs(spark, inputs, output)
    prefix = "2025-04-13 12:00:00,007 - INFO - "
    assert collect_rows(read_text_logs(spark, str(log_dir)), "job", "line") == [
        ("", f"{prefix}None"),
        ("007", f"{prefix}n"),
        *(("a/b é+%", line) for line in ["", f"{prefix}a", "b", "é"]),
        ("default_job", f"{prefix}later"),
    ]


def test_long_and_non_ascii_job_names_get_distinct_directories(spark, inputs, output):
    jobs = ["路" * 300, "路" * 299 + "口", "plain", "Plain", "x" * 300]
    append_parquet_file(
        inputs,
        "log_records",
        [record(i, str(i), job=job) for i, job in enumerate(jobs)],
    )
    log_dir = file_logs(spark, inputs, output)
    assert [
        job for _, job in collect_rows(read_text_logs(spark, log_dir), "line", "job")
    ] == jobs
    assert len(list(Path(log_dir).glob("*/job=*"))) == 5 and any(
        Path(log_dir).glob("*/job=plain")
    )


def test_pushes_are_deduplicated_and_age_is_checked_at_first_arrival(
    spark, inputs, output
):
    def ingest():
        ingest_pushes(
            stream_table(spark, inputs, "log_payloads"), output
        ).awaitTermination()

    cutoff_ns = to_nanos_string(at(hours=-168))
    pairs = [
        [cutoff_ns, "just in time"],
        [str(int(cutoff_ns) - 1), "too old"],
        ["-5", "x"],
        ["9" * 20, "x"],
        ["5"],
    ]
    append_parquet_file(
        inputs,
        "log_payloads",
        [
            push(1, {"b": "2", "a": "1"}, *pairs),
            (2, "push", None, at(), '{"streams": ['),
        ],
    )
    for table in ("log_deliveries", "log_entries"):
        with failing_append(table):
            ingest()
    ingest()
    retry = push(3, {"a": "1", "c": "", "b": "2"}, pairs[0], received_at=at(hours=1))
    append_parquet_file(
        inputs, "log_payloads", [retry, push(4, None, [str(2**63 - 1), "far ahead"])]
    )
    ingest()

    assert collect_rows(
        read_deliveries(spark, output),
        "line",
        "label_set",
        "deliveries",
        "received_at",
        "status",
    ) == [
        ("far ahead", "", 1, at(), "accepted"),
        ("just in time", "a=1,b=2", 2, at(), "accepted"),
        ("too old", "a=1,b=2", 1, at(), "too_old"),
    ]
    stored_rows = collect_rows(
        pushed_entry_table(spark, output).read(), "line", "labels"
    )
    assert stored_rows == [
        ("far ahead", []),
        ("just in time", [("a", "1"), ("b", "2")]),
    ]
    assert collect_values(Quarantine(spark, output).read(), "reason") == [
        *["bad_pair"] * 3,
        "too_old",
        "unreadable_body",
    ]


def test_incremental_push_ingestion_matches_single_batch(
    spark, data_dir, inputs, output
):
    for batch in split_table(data_dir, "log_payloads", "received_at"):
        append_parquet_file(inputs, "log_payloads", batch)
        ingest_pushes(
            stream_table(spark, inputs, "log_payloads"), output
        ).awaitTermination()
    expected_sql = load_sql("log_push_ingest_stream")
    assert_same_rows(
        read_deliveries(spark, output), run_duckdb_query(data_dir, expected_sql)
    )
    accepted = run_duckdb_query(
        data_dir,
        f"SELECT label_set, ts_ns, line FROM ({expected_sql}) WHERE status = 'accepted'",
    )
    assert_same_rows(pushed_entry_table(spark, output).read(), accepted)


def test_task_log_parsing_falls_back_to_raw_line_and_file_timestamp(spark):
    lines = [
        "[2025-04-12T15:55:36.766+0530] {my task.py:12} INFO -  a - b\r ",
        "[2025-02-30T00:00:00.000+0000] {t} ERROR - no such day",
        "[2025-04-12T15:55:36] {t} WARNING - ",
        "[2025-04-12T15:55:36.766+0530] {t} Info - mixed case",
        "",
    ]
    files = [
        (TASK_PATH, at(), "\r\n".join(lines) + "\n"),
        ("x.LOG", at(), "a"),
        ("empty.log", at(), ""),
        ("null.log", at()),
    ]
    entries_df = parse_task_logs(make_df(spark, "task_log_files", files))
    assert collect_rows(entries_df, "line_no", "ts", "log_level", "message") == [
        (
            1,
            datetime(2025, 4, 12, 10, 25, 36, 766000, timezone.utc),
            "INFO",
            " a - b\r ",
        ),
        (2, at(), "ERROR", "no such day"),
        (3, at(), "WARNING", ""),
        (4, at(), None, lines[3]),
        (5, at(), None, ""),
    ]
    assert set(collect_rows(entries_df, "dag_id", "run_id", "task_id", "attempt")) == {
        ("d", "manual 12:00+05:30 100%", "t", 2)
    }


def test_directory_tree_is_ingested_incrementally_and_searchable(
    spark, tmp_path, output
):
    root = tmp_path / "task logs"

    def write_file(name, content):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)

    def ingest():
        ingest_task_logs(stream_log_folder(spark, str(root)), output).awaitTermination()

    write_file(TASK_PATH, b"same\nsame\n")
    write_file("notes.TXT", b"one\r\tTimeout \rtimeout")
    ingest()
    write_file("planner/old.log", b"not UTF-8: \xff")
    os.utime(root / "planner/old.log", (1e9, 1e9))
    with failing_append("log_entries"):
        ingest()
    ingest()

    entries_df = (
        task_entry_table(spark, output)
        .read()
        .select("*", F.col("labels")["filename"].alias("filename"))
    )
    assert collect_rows(entries_df, "filename", "line_no", "line") == [
        (TASK_PATH, 1, "same"),
        (TASK_PATH, 2, "same"),
        ("planner/old.log", 1, "not UTF-8: �"),
    ]
    assert collect_values(task_log_labels_table(spark, output), "dag_id") == [
        None,
        "d",
        "d",
    ]
    matches_df = search_lines(read_log_folder(spark, str(root)), "Timeout", [".txt"])
    assert collect_rows(matches_df) == [("notes.TXT", 2, "Timeout")]


def test_nested_events_get_defaults_and_keep_their_position(spark):
    lines = [
        "12 plain words",
        {
            "message": 't - INFO - {"user_id": 1, "product_id": "2", "amount": 3, "status": null}'
        },
        {"level": "INFO", "message": 't - INFO - {"status": "a - b"}'},
        {"level": "", "message": '{"random_string": ""}'},
        {"message": {"user_id": 1}},
    ]
    assert collect_rows(
        extract_nested_events(
            parse_viewer_entries(
                make_df(spark, "log_payloads", [answer("feed", *lines)])
            )
        )
    ) == [
        (1, 2, 2, "1", "UNKNOWN", 1, None, 3.0, "N/A", "N/A"),
        (1, 2, 4, "1", "", None, None, None, "N/A", ""),
    ]


def test_messages_with_too_few_fields_are_quarantined(spark, inputs, output):
    append_parquet_file(
        inputs,
        "log_payloads",
        [answer("db", {"message": "t\t - ERROR -  a - b"}, {"message": "plain"})],
    )
    assert collect_rows(split_job_messages(spark, inputs, output, "db")) == [
        (1, 2, 1, "1", "t", "ERROR", "a")
    ]
    assert collect_rows(Quarantine(spark, output).read(), "record_key", "reason") == [
        ("1/2/2", "too_few_pieces")
    ]


def test_label_patterns_match_full_values_and_line_patterns_match_substrings(spark):
    entries = [
        log_entry(line="a timed out"),
        log_entry(line="b timed out", job="road_ingest_trial"),
        log_entry(line="TIMED OUT"),
    ]
    log_filter = LogFilter(
        {"zone": ""},
        {"job": "(road|traffic)_ingest", "absent": "(x)?"},
        [""],
        ["timed? out"],
    )
    assert collect_values(
        filter_logs(make_df(spark, "log_entries", entries), log_filter), "line"
    ) == ["a timed out"]


def test_time_range_is_end_exclusive_and_clamped_to_lookback(spark):
    timestamps = [at(days=-30, microseconds=-1), at(days=-30), at(hours=-1), at()]
    entries_df = make_df(spark, "log_entries", map(log_entry, timestamps))
    assert (
        collect_values(logs_in_range(entries_df, at(), start=at(days=-90)), "ts")
        == timestamps[1:3]
    )
    assert (
        collect_values(
            logs_in_range(entries_df, at(), timedelta(hours=1), at(seconds=1)), "ts"
        )
        == timestamps[2:]
    )


def test_fields_table_filters_by_component_and_sorts_newest_first(spark):
    entries = [
        log_entry(at(), '{"level": 5, "message": "", "stage": "s"}'),
        log_entry(at(seconds=1), '{"message": "cut'),
        log_entry(at(seconds=2), component="other"),
    ]
    fields_df = fields_table(
        make_df(spark, "log_entries", entries), "road_ingest", "consumer"
    )
    assert fields_df.select("is_json", "stage", "level", "message").collect() == [
        (False, None, None, None),
        (True, "s", None, ""),
    ]


def test_stream_cardinality_is_close_to_the_exact_count(spark, data_dir):
    estimated = collect_rows(log_stream_cardinality_approx(spark, data_dir))
    exact = collect_rows(
        run_duckdb_query(data_dir, load_sql("exact_stream_cardinality"))
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(actual[3] - expected[3]) <= max(2, 0.05 * expected[3])
        for actual, expected in zip(estimated, exact)
    )


def assert_heavy_hitters(actual_rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {message: estimate for message, estimate, _ in actual_rows}
    assert {row[2] for row in actual_rows} == {total}
    assert {
        message for message, count in exact_counts.items() if count >= 0.02 * total
    } <= set(estimates)
    for message, estimate in estimates.items():
        assert (
            exact_counts[message] >= 0.01 * total
            and abs(estimate - exact_counts[message]) <= 0.005 * total
        )


def test_frequent_error_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_counts = dict(
        collect_rows(run_duckdb_query(data_dir, load_sql("exact_error_counts")))
    )
    assert_heavy_hitters(
        collect_rows(frequent_errors_approx(spark, data_dir)), exact_counts
    )


def test_finds_frequent_errors_when_cardinality_exceeds_sketch_capacity(spark):
    line_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 30 = 1 THEN '' WHEN id % 120 = 2 THEN 'rare' ELSE string(id) END"
    entries_df = spark.range(60_000, numPartitions=6).selectExpr(
        "map('level', 'ERROR') AS labels", f"{line_expr} AS line"
    )
    assert_heavy_hitters(
        collect_rows(find_frequent_errors(entries_df)),
        dict(collect_rows(entries_df.groupBy("line").count())),
    )
