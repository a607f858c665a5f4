"""Tests for Golomb coding, and for exact deduplication against a simple group-by reference."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.llm.corpus import FORCE_SHUFFLE_CONF, documents, run_reference_sql
from tests.support import assert_same_rows, collect_rows, settings, collect_values
from waypulse.llm import exact_dedup
from waypulse.llm.documents import join_ids, lookup_texts
from waypulse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from waypulse.llm.golomb import decode_sorted, encode_sorted
from waypulse.llm.queries import exact_duplicate_groups
from waypulse.workspace import unique_name


@hypothesis_settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2**62) | st.integers(0, 20)))
def test_golomb_coding_round_trips(values):
    assert decode_sorted(
        encode_sorted(np.array(sorted(values), np.int64)), len(values)
    ).tolist() == sorted(values)


def test_golomb_coding_overhead_is_under_two_bits_per_value():
    values = np.sort(np.random.default_rng(1).integers(0, 2**24, 2**14))
    assert 8 * len(encode_sorted(values)) < 12 * len(values)


def test_duplicate_groups_match_reference_sql(spark, data_dir):
    assert_same_rows(
        exact_duplicate_groups(spark, data_dir),
        run_reference_sql(data_dir, "exact_duplicate_groups"),
    )


@pytest.mark.parametrize("spare_bits, broadcast_ids", [(8, 10**6), (-8, 0)])
def test_groups_are_unaffected_by_fingerprint_collisions_or_join_strategy(
    spark, monkeypatch, spare_bits, broadcast_ids
):
    monkeypatch.setattr("waypulse.llm.documents.MAX_BROADCAST_IDS", broadcast_ids)
    rng = random.Random(1)
    long_text = "long " * 500_000
    texts = [f"text {rng.randrange(500)}" for _ in range(400)] + ["Hot", "hOT"] * 100
    texts += [
        None,
        "",
        " ",
        "É",
        "é",
        long_text + "a",
        long_text + "A",
        long_text + "b",
    ]
    rng.shuffle(texts)
    normalized = [(text or "").encode().lower() for text in texts]
    max_id_by_text = {text: doc_id for doc_id, text in enumerate(normalized)}
    docs = documents(
        spark, [*enumerate(texts), *enumerate(texts[:50]), (None, "Hot")]
    ).repartition(7)
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert collect_rows(find_exact_duplicates(docs, spare_bits=spare_bits)) == [
            (
                doc_id,
                max_id_by_text[text],
                normalized.count(text),
                max_id_by_text[text] == doc_id,
                hashlib.sha256(text).hexdigest(),
            )
            for doc_id, text in enumerate(normalized)
        ]


def test_candidate_lookup_fetches_few_false_positives(spark, monkeypatch):
    def spy_join_ids(docs, ids, how):
        fetched_ids.extend(collect_values(ids, "doc_id"))
        return join_ids(docs, ids, how)

    fetched_ids = []
    monkeypatch.setattr(exact_dedup, "join_ids", spy_join_ids)
    find_exact_duplicates(
        spark.range(5000, numPartitions=5).selectExpr(
            "id AS doc_id", "string(id % 4990) AS text"
        )
    )
    assert {*range(10), *range(4990, 5000)} <= set(fetched_ids) and len(
        fetched_ids
    ) < 60


def test_lookup_does_not_shuffle_corpus_bucketed_by_id(spark, monkeypatch, capsys):
    monkeypatch.setattr("waypulse.llm.documents.MAX_BROADCAST_IDS", 0)
    table_name = unique_name("bucketed")
    spark.range(50).selectExpr("id AS doc_id", "'text' AS text").write.bucketBy(
        8, "doc_id"
    ).saveAsTable(table_name)
    with settings(spark, FORCE_SHUFFLE_CONF):
        lookup_texts(spark.table(table_name), spark.range(5).toDF("doc_id")).explain()
    corpus_side_plan, id_side_plan = capsys.readouterr().out.split("FileScan")
    assert "Exchange" not in corpus_side_plan and "Exchange" in id_side_plan


def test_deduplicates_by_text_and_id_and_preserves_schema(spark):
    docs = documents(
        spark,
        [(1, "a"), (2, "A"), (3, "a"), (3, "a"), (4, "one"), (4, "other"), (None, "b")],
    )
    deduped_df = drop_exact_duplicates(docs, ignore_case=False)
    assert deduped_df.dtypes == docs.dtypes and collect_values(
        deduped_df, "doc_id"
    ) == [2, 3, 4]


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
