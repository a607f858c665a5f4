"""Tests for top-k inner product search against a brute-force reference."""

import math
import re

import numpy as np
import pytest

from tests.llm.corpus import run_reference_sql
from tests.support import assert_same_rows, executed_plans, make_df, collect_rows
from waypulse.llm.queries import nearest_vectors
from waypulse.llm.vector_search import quantize, top_inner_products

EMBEDDINGS_SCHEMA = (
    "vec_id bigint, embedding array<double>, vector string, block string"
)


def brute_force_top_k(vectors, query_stride, k):
    results = []
    for query_id in range(0, len(vectors), query_stride):
        ranked = sorted(
            (-int(score), vec_id)
            for vec_id, score in enumerate(vectors @ vectors[query_id])
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def test_nearest_vectors_match_reference_sql(spark, data_dir):
    assert_same_rows(
        nearest_vectors(spark, data_dir), run_reference_sql(data_dir, "nearest_vectors")
    )


@pytest.mark.parametrize(
    "shape", ["lengths far apart", "tight clusters and copies", "beyond doubles"]
)
def test_pruned_search_matches_brute_force(spark, monkeypatch, shape):
    monkeypatch.setattr("waypulse.llm.vector_search.MAX_QUERY_BATCH_BYTES", 12_000)
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(3000, 8))
    vectors = {
        "lengths far apart": noise * np.exp(rng.normal(2, 2, (3000, 1))),
        "tight clusters and copies": 200 * np.sign(noise[np.arange(3000) % 7])
        + noise * (np.arange(3000) % 3)[:, None],
        "beyond doubles": 2.0**28 * np.sign(noise[:, :1]) + noise,
    }[shape].astype(np.int64)
    vectors[[0, 1, 20]] = 0
    df = make_df(
        spark, "vec_id bigint, vector array<bigint>", enumerate(vectors.tolist())
    )
    actual = top_inner_products(
        df.filter("vec_id % 20 = 0"),
        df,
        4,
        queries_per_block=60,
        vectors_per_block=1300,
    )
    assert collect_rows(actual) == brute_force_top_k(vectors, 20, 4)


def test_drops_invalid_vectors_and_pads_short_vectors(spark):
    invalid = [None, [1.0, None], [math.nan], [-math.inf]]
    rows = [
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (3, []),
        (None, [1.0]),
        *enumerate(invalid, 4),
    ]
    vectors = quantize(make_df(spark, EMBEDDINGS_SCHEMA, rows), 4)
    assert collect_rows(vectors) == [(1, [4, -1]), (2, [2]), (3, [])]
    assert collect_rows(
        top_inner_products(vectors.filter("vec_id != 2"), vectors, 5)
    ) == [
        (1, 1, 2, 8),
        (1, 2, 3, 0),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]
    assert top_inner_products(vectors, vectors.limit(0), 5).count() == 0
    assert top_inner_products(vectors.limit(0), vectors, 5).count() == 0


def test_accepts_finite_vectors_of_any_magnitude_and_clamps_scores_to_int64(spark):
    rows = enumerate(
        [
            [1.0, 0.0],
            [1e7, 0.0],
            [0.5, 0.5],
            [0.0, 1e300],
            [2.0**40, -(2.0**40)],
            [2.0**40, 2.0**40],
        ]
    )
    vectors = quantize(make_df(spark, EMBEDDINGS_SCHEMA, rows), 256)
    exact = {
        vec_id: np.array(vector, object) for vec_id, vector in collect_rows(vectors)
    }
    expected = []
    for query_id in exact:
        scores = {
            vec_id: np.clip(
                exact[query_id] @ exact[vec_id], 1 - 2**63, 2**63 - 1, dtype=object
            )
            for vec_id in exact
        }
        ranked = sorted(
            (-score, vec_id) for vec_id, score in scores.items() if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked, 1)
        ]
    assert (
        collect_rows(top_inner_products(vectors, vectors, 5, vectors_per_block=2))
        == expected
    )
    assert {(0, 3, 1, 655_360_000_000), (3, 5, 4, 1 - 2**63), (4, 4, 5, 0)} < set(
        expected
    )


def test_query_batches_do_not_reshuffle_vectors(spark, monkeypatch):
    monkeypatch.setattr("waypulse.llm.vector_search.MAX_QUERY_BATCH_BYTES", 500)
    df = make_df(
        spark,
        "vec_id bigint, vector array<bigint>",
        [(vec_id, [3, 4]) for vec_id in range(30)],
    )
    with executed_plans(spark) as plans:
        assert top_inner_products(df, df, 1, vectors_per_block=5).count() == 30
    search_plans = [plan for plan in plans if "MapInArrow" in plan]
    assert len(search_plans) == 3 and not any(
        re.search(r"Exchange\nInput .*vector#", plan) for plan in search_plans
    )
