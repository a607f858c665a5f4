"""Tests that filtering documents by id returns the same rows above and below the broadcast threshold."""

import re

import pytest

from tests.llm.corpus import FORCE_SHUFFLE_CONF, documents
from tests.support import executed_plans, collect_rows, settings, collect_values
from waypulse.llm.documents import drop_documents, join_ids, lookup_texts
from waypulse.workspace import materialize


@pytest.mark.parametrize(
    "broadcast_ids",
    [400, 399, 25, 0],
    ids=["broadcast", "filter", "many mistaken", "shuffle"],
)
def test_lookup_and_drop_are_consistent_across_join_strategies(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr("waypulse.llm.documents.MAX_BROADCAST_IDS", broadcast_ids)
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(20_000)]
    docs = materialize(documents(spark, [*rows, *rows[:60], (None, "no id")]))
    ids = spark.range(0, 20_000, 50)
    assert collect_rows(lookup_texts(docs, ids.toDF("doc_id"))) == rows[::50]
    remaining_df = drop_documents(docs, ids.toDF("doc_id"))
    assert remaining_df.dtypes == docs.dtypes and collect_rows(
        remaining_df, "doc_id", "text"
    ) == [row for row in rows if row[0] % 50]


@pytest.mark.parametrize("how, remainders", [("left_semi", {0}), ("left_anti", {1, 2})])
def test_join_ids_does_not_shuffle_text_at_ten_times_broadcast_threshold(
    spark, monkeypatch, how, remainders
):
    monkeypatch.setattr("waypulse.llm.documents.MAX_BROADCAST_IDS", 1000)
    docs = spark.range(30_000).selectExpr("string(id) AS text", "id AS doc_id")
    with settings(spark, FORCE_SHUFFLE_CONF), executed_plans(spark) as plans:
        actual_ids = collect_values(
            join_ids(docs, spark.range(0, 30_000, 3).toDF("doc_id"), how), "doc_id"
        )
    assert actual_ids == [
        doc_id for doc_id in range(30_000) if doc_id % 3 in remainders
    ]
    assert not re.search(r"\bExchange", plans[-1])
