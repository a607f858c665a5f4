"""Tests for the column expression helpers."""

import random
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import at, make_df, collect_rows, collect_values
from waypulse.functions import geo, text, time
from waypulse.functions.json import (
    is_json_object,
    with_json_variant,
    with_numeric_json_struct,
    with_json_struct,
)
from waypulse.functions.labels import get_label, format_labels, sorted_labels


def evaluate(spark, column_type, inputs, expression):
    """Evaluate ``expression`` with ``inputs`` as column ``x`` and return the results in input order."""
    df = make_df(spark, f"position int, x {column_type}", enumerate(inputs))
    return [
        value
        for _, value in collect_rows(df.select("position", expression.alias("value")))
    ]


def test_parses_only_complete_json_values(spark):
    valid = ['{"a": 1}', " [1]\n", '"text"', "3", "null"]
    # Synthetic malformed inputs: trailing text, multiple values, truncated and non-standard JSON.
    malformed = [
        '{"a": 1} trailing',
        "3 rows",
        "1,2",
        '{"a": 1}]',
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        "",
        " ",
        None,
    ]
    parsed_df = with_json_variant(
        make_df(spark, "text string", [(value,) for value in valid + malformed]),
        "document",
        "text",
    )
    assert collect_values(
        parsed_df.filter(F.isnotnull("document")).drop("document"), "text"
    ) == sorted(valid)
    assert collect_values(
        parsed_df.filter(is_json_object("document")).drop("document"), "text"
    ) == ['{"a": 1}']


def test_json_fields_are_null_on_type_mismatch(spark):
    expected = {
        "7": (None, 7, 7.0, None),
        "7.0": (None, None, 7.0, None),
        "1e2": (None, None, 100.0, None),
        "9223372036854775808": (None, None, 2.0**63, None),
        '"7"': ("7", None, None, None),
        '"true"': ("true", None, None, None),
        "true": (None, None, None, True),
        "null": (None, None, None, None),
        "[7]": (None, None, None, None),
    }
    rows = [
        (value, f'{{"s": {value}, "i": {value}, "d": {value}, "b": {value}}}')
        for value in expected
    ]
    parsed_df = with_json_variant(
        make_df(spark, "value string, text string", rows), "document", "text"
    )
    typed_df = with_json_struct(
        parsed_df, "record", "document", "s string, i bigint, d double, b boolean"
    )
    assert {
        row[0]: row[1:] for row in collect_rows(typed_df.select("value", "record.*"))
    } == expected


def test_fast_parser_matches_strict_parser_on_malformed_json(spark):
    rng = random.Random(6)
    valid = '{"a": {"n": 12, "on": true}, "x": "y", "list": [{"d": 1.5}, {"d": 2}]}'
    mutations = [
        "",
        ".0",
        "e1",
        '"',
        "'",
        ",",
        "}",
        "]",
        "{",
        "[",
        "null",
        "NaN",
        "0",
        "9" * 12,
        '"7"',
        "[1]",
        "{}",
        " ",
    ]
    payloads = [
        valid,
        None,
        "",
        "null",
        "{}",
        f"[{valid}]",
        f"{valid},{valid}",
        f"{valid}]}}",
    ]
    for _ in range(5000):
        start = rng.randrange(len(valid) + 1)
        payloads.append(
            valid[:start]
            + rng.choice(mutations)
            + valid[start + rng.choice([0, 1, 2, 3, 4, 10]) :]
        )

    schema = "a struct<n: int, on: boolean>, list array<struct<d: double>>"
    fast_df = with_numeric_json_struct(
        make_df(spark, "text string", [(payload,) for payload in payloads]),
        "fast",
        "text",
        schema,
    )
    comparison_df = with_json_struct(
        with_json_variant(fast_df, "strict", "text"), "strict", "strict", schema
    )
    assert comparison_df.filter("strict IS NOT NULL").count() > 300
    assert comparison_df.filter("fast IS DISTINCT FROM strict").collect() == []


def test_format_decimal_returns_shortest_string_without_exponent(spark):
    rng = random.Random(1)
    numbers = [500.0, 0.00005, -0.0001234, 0.0, 1e7, 1.5e-30, 28.60507059568563]
    numbers += [
        round(rng.uniform(-180, 180), rng.randint(0, 17)) + 0.0 for _ in range(5000)
    ]
    numbers += [rng.uniform(-1e-3, 1e-3) for _ in range(1000)]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert evaluate(spark, "double", numbers, text.format_decimal("x")) == expected


def test_strip_removes_only_ascii_whitespace(spark):
    assert evaluate(spark, "string", ["\t a b\r\n\f\v", " a"], text.strip("x")) == [
        "a b",
        " a",
    ]


def test_full_match_rejects_trailing_newline(spark):
    matches = text.is_full_match(F.col("x"), "a|ab")
    assert evaluate(spark, "string", ["ab", "ab\n", "xab"], matches) == [
        True,
        False,
        False,
    ]


def test_split_lines_ignores_trailing_newline(spark):
    contents = ["a\r\n\nb\n", "a\rb", "\n", "a\n\n", "", None]
    expected = [["a", "", "b"], ["a\rb"], [""], ["a", ""], None, None]
    assert evaluate(spark, "string", contents, text.split_lines("x")) == expected


def test_calendar_fields_are_utc(spark):
    # The first timestamp falls in the session time zone's daylight saving time gap.
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 999999, timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 5, timezone.utc),
    ]
    assert evaluate(spark, "timestamp", timestamps, time.format_utc("x")) == [
        "2025-03-09 02:30:00",
        "1969-12-31 23:59:59",
    ]
    assert evaluate(spark, "timestamp", timestamps, time.utc_day("x")) == [
        date(2025, 3, 9),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, "timestamp", timestamps, time.utc_hour("x")) == [2, 23]


def test_ceil_and_floor_preserve_timestamps_on_step_boundary(spark):
    timestamps = [at(), at(microseconds=1), at(microseconds=-1)]
    hour = timedelta(hours=1)
    assert evaluate(spark, "timestamp", timestamps, time.ceil_time("x", hour)) == [
        at(),
        at(hours=1),
        at(),
    ]
    assert evaluate(spark, "timestamp", timestamps, time.floor_time("x", hour)) == [
        at(),
        at(),
        at(hours=-1),
    ]


def test_geodesic_matches_known_distances_in_both_directions(spark):
    known_distances = [
        (0.0, 0.0, 0.001, 0.0, 110.574),
        (0.0, 0.0, 0.0, 0.001, 111.319),
        (0.0, 179.9995, 0.0, -179.9995, 111.319),
        (70.0, 20.0, 70.0, 20.0, 0.0),
        (0.0, 0.0, 0.0, 90.0, 10_018_754.171),
        (0.0, 0.0, 90.0, 0.0, 10_001_965.729),
        # Flinders Peak to Buninyong, the standard reference case for the inverse geodesic problem.
        (
            -37.95103341667,
            144.42486788889,
            -37.65282113889,
            143.92649552778,
            54_972.271,
        ),
    ]
    pairs_df = make_df(
        spark,
        "lat double, lon double, to_lat double, to_lon double, expected double",
        known_distances,
    )
    points_df = pairs_df.withColumns(
        {"a": geo.to_ecef("lat", "lon"), "b": geo.to_ecef("to_lat", "to_lon")}
    )
    distances_df = points_df.withColumns(
        {"there": geo.geodesic_m("a", "b"), "back": geo.geodesic_m("b", "a")}
    )
    for expected, forward, reverse in collect_rows(
        distances_df, "expected", "there", "back"
    ):
        assert forward == pytest.approx(expected, abs=0.001)
        assert reverse == pytest.approx(forward, abs=1e-6)


def test_label_set_is_sorted_by_name_and_skips_empty_values(spark):
    entries_df = make_df(
        spark,
        "labels map<string, string>",
        [({"b": "2", "a-x": "0", "a": "1", "c": "", "d": None},), ({},)],
    )
    formatted_df = entries_df.select(
        format_labels(sorted_labels()).alias("label_set"), get_label("d").alias("d")
    )
    assert collect_rows(formatted_df) == [("", ""), ("a=1,a-x=0,b=2", "")]
