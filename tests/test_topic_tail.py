"""Tests for the materialized view of the latest messages per topic."""

from tests.builders import message
from tests.support import at, append_parquet_file, collect_rows
from waypulse.sources.datasets import stream_table
from waypulse.streaming.topic_tail import read_tail, tail_topics


def test_tail_keeps_latest_n_with_late_and_duplicate_messages(spark, inputs, output):
    def run_stream(*messages):
        append_parquet_file(inputs, "topic_messages", messages)
        tail_topics(
            stream_table(spark, inputs, "topic_messages"), output, n=3
        ).awaitTermination()
        return collect_rows(read_tail(spark, output), "topic", "recency", "message_id")

    initial_messages = [message(i, "a", None, at(minutes=i)) for i in range(1, 5)]
    assert run_stream(*initial_messages, message(5, "b", "x")) == [
        ("a", 1, 4),
        ("a", 2, 3),
        ("a", 3, 2),
        ("b", 1, 5),
    ]
    late_messages = [
        message(6, "a", "{", at(days=-30)),
        message(7, "a", "", at(minutes=3), partition=1),
    ]
    assert run_stream(*initial_messages, *late_messages) == [
        ("a", 1, 4),
        ("a", 2, 7),
        ("a", 3, 3),
        ("b", 1, 5),
    ]
