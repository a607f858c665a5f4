"""Tests for source mixing against a reference implementation of target redistribution."""

from collections import Counter

import pytest

from tests.llm.corpus import documents
from tests.support import executed_plans, collect_rows, collect_values
from waypulse.llm.documents import read_corpus_table
from waypulse.llm.mixing import MixtureConfig, mix_sources, build_mixing_plan
from waypulse.llm.queries import mixture_word_counts


def reference_targets(sizes, weights):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights, capped = {
        source: weights[i % len(weights)] for i, source in enumerate(sources)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            source_weights[s] for s in sources if s not in capped
        )
        targets = {
            source: capped.get(source, scale * source_weights[source])
            for source in sources
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in sources
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= newly_capped


def assert_on_target(rows, plan, weights):
    """Assert that each source's sampled word count is within half its longest document of the target.

    ``rows`` are ``(doc_id, text, source)`` tuples. The ``taken`` column of ``plan`` is each row's sampled word count.
    """
    word_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, text, _ in rows
    }
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_by_source = Counter()
    for doc_id, _, source in rows:
        sizes[source], max_doc_sizes[source] = sizes[source] + word_counts[doc_id], max(
            max_doc_sizes[source], word_counts[doc_id]
        )
    targets = reference_targets(sizes, weights)
    plan_rows = collect_rows(
        plan, "doc_id", "source", "size", "source_size", "target", "taken"
    )
    assert len(plan_rows) == len(rows)
    for doc_id, source, size, source_size, target, sampled_words in plan_rows:
        assert (size, source_size, target) == (
            word_counts[doc_id],
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert sampled_words in (0, size, 2 * size, 3 * size)
        sampled_by_source[source] += sampled_words
    assert all(
        abs(sampled_by_source[source] - targets[source])
        <= max_doc_sizes[source] / 2 + 1e-6
        for source in sizes
    )


def test_sources_are_within_half_a_document_of_target_without_python_udfs(
    spark, data_dir
):
    with executed_plans(spark) as query_plans:
        plan = mixture_word_counts(spark, data_dir).toArrow()
    assert not any(
        node in query_plan
        for query_plan in query_plans
        for node in ("EvalPython", "InArrow", "InPandas", "ExistingRDD")
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    assert_on_target(collect_rows(docs, "doc_id", "text", "source"), plan, (5, 2, 1))


def test_handles_skewed_tiny_null_and_zero_word_sources(spark, monkeypatch):
    monkeypatch.setattr("waypulse.llm.mixing.MAX_BROADCAST_BYTES", 0)
    rows = [(i, "one two", "hot") for i in range(20_000)] + [
        (20_000 + i, "a\x0bb\xa0c", None) for i in range(9000)
    ]
    rows += [
        (-1, None, "Z"),
        (-2, " ", "Z"),
        (-3, "x " * 3000, "\U0001f697"),
        (None, "x", "\uffff"),
    ]
    rows += [(-4, "x", "")] * 2
    plan = build_mixing_plan(documents(spark, rows), MixtureConfig((5, 2, 1)))
    assert_on_target(rows, plan.selectExpr("*", "size * copies AS taken"), (5, 2, 1))


def test_samples_documents_in_hash_order(spark):
    rows = [
        (doc_id, "word " * (1 + doc_id % 9), "abb"[doc_id % 3])
        for doc_id in range(6000)
    ]
    docs = documents(spark, [*rows, (-1, "long " * 500_000, "b")])
    plan = build_mixing_plan(docs, MixtureConfig({"a": 1, "b": 9}, share=0.3, seed=4))
    hashed_df = plan.selectExpr(
        "*", "shiftrightunsigned(xxhash64('mix', 4, doc_id), 4) AS draw"
    )
    cumulative_sizes, expected = Counter(), []
    for _, doc_id, source, size, source_size, target in collect_rows(
        hashed_df, "draw", *plan.columns[:-1]
    ):
        epochs, budget = divmod(target, source_size)
        expected.append(
            (doc_id, epochs + (cumulative_sizes[source] + size / 2 <= budget))
        )
        cumulative_sizes[source] += size
    assert (
        collect_rows(plan, "doc_id", "copies") == sorted(expected)
        and max(collect_values(plan, "size")) == 500_000
    )
    assert build_mixing_plan(documents(spark, []), MixtureConfig((1,))).count() == 0


def test_larger_budget_samples_superset_of_smaller_budget(spark):
    docs = documents(
        spark,
        [(i, "one two three", ["a", None, "unlisted"][i % 3]) for i in range(300)],
    )
    small, large = (
        mix_sources(docs, MixtureConfig({"a": 3, None: 1}, share))
        for share in (0.2, 0.8)
    )
    assert small.dtypes == docs.dtypes
    small, large = Counter(collect_values(small, "doc_id")), Counter(
        collect_values(large, "doc_id")
    )
    assert small <= large and max(large.values()) == 2
    assert Counter(doc_id % 3 for doc_id in large.elements()) == {0: 180, 1: 60}


def test_mixture_config_rejects_invalid_weights():
    for weights in ((), (1, -1), {}):
        with pytest.raises(ValueError):
            MixtureConfig(weights)
