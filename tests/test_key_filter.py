"""The Bloom filter must have no false negatives, few false positives and no effect on results."""

import re

import pytest

from tests.support import (
    assert_same_rows,
    executed_plans,
    make_df,
    collect_rows,
    collect_values,
)
from waypulse.operators import sampling
from waypulse.operators.key_filter import split_by_bloom_filter
from waypulse.operators.messages import decode_polls
from waypulse.operators.readings import first_flow_answers
from waypulse.sources.datasets import read_tables


@pytest.mark.parametrize("words, most_mistaken", [(10**6, 0.01), (125, 0.2)])
def test_filters_without_shuffle_or_false_negatives_and_with_few_false_positives(
    spark, monkeypatch, words, most_mistaken
):
    monkeypatch.setattr("waypulse.operators.key_filter.MAX_FILTER_WORDS", words)
    splits = split_by_bloom_filter(
        spark.range(100_000).selectExpr("int(id) AS id"), spark.range(0, 100_000, 50)
    )
    with executed_plans(spark) as plans:
        candidate_ids, rejected_ids = (collect_values(df, "id") for df in splits)
    assert sorted(candidate_ids + rejected_ids) == list(range(100_000))
    assert (
        set(candidate_ids).issuperset(range(0, 100_000, 50))
        and len(candidate_ids) < 2000 + most_mistaken * 98_000
    )
    assert plans and not any(re.search(r"\bExchange", plan) for plan in plans)


def test_matches_all_rows_when_over_capacity_and_none_when_empty(spark, monkeypatch):
    monkeypatch.setattr("waypulse.operators.key_filter.MAX_FILTER_WORDS", 1)
    assert [
        df.count() for df in split_by_bloom_filter(spark.range(100), spark.range(17))
    ] == [100, 0]
    assert [
        df.count() for df in split_by_bloom_filter(spark.range(100), spark.range(0))
    ] == [0, 100]


def test_matches_null_and_negative_zero_keys(spark):
    df = make_df(
        spark, "name string, lat double", [("null", None), ("zero", 0.0), ("Case", 1.0)]
    )
    keys_df = make_df(
        spark,
        "lat double, name string",
        [(None, "null"), (-0.0, "zero"), (1.0, "case")],
    )
    assert collect_rows(split_by_bloom_filter(df, keys_df).likely) == [
        ("null", None),
        ("zero", 0.0),
    ]


def test_backlog_prefilter_drops_most_unneeded_responses_without_changing_samples(
    spark, data_dir, monkeypatch
):
    def record_response_count(responses):
        flow_df = first_flow_answers(responses)
        response_counts.append(flow_df.count())
        return flow_df

    response_counts = []
    monkeypatch.setattr(sampling, "first_flow_answers", record_response_count)
    messages_df, roads_df, responses_df = read_tables(
        spark, data_dir, "topic_messages", "roads", "provider_responses"
    )
    expected = sampling.sample_polls(
        decode_polls(messages_df), roads_df, responses_df
    ).toArrow()
    monkeypatch.setattr(sampling, "BACKLOG_BYTES", 0)
    assert_same_rows(
        sampling.sample_polls(decode_polls(messages_df), roads_df, responses_df),
        expected,
    )
    assert response_counts[1] < 1.05 * len(expected) < response_counts[0]
