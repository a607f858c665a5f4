"""Tests for bit-sliced products against direct multiplication, and for whitening against an SVD reference."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from tests.support import make_df, collect_rows
from waypulse.llm.bit_planes import compute_gram_matrix
from waypulse.llm.documents import read_corpus_table
from waypulse.llm.queries import whitened_components
from waypulse.llm.whitening import fit_whitening, identity_error, to_fixed_point, whiten

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"
EMBEDDINGS_SCHEMA = (
    "vec_id bigint, embedding array<double>, vector string, whitened string, n string"
)


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    arrays(np.int64, array_shapes(min_dims=2, max_dims=2, max_side=5)),
    st.integers(1, 40),
    st.integers(0, 63),
)
def test_bit_sliced_gram_matrix_is_exact(rows, repeats, shift):
    rows = np.tile(rows >> shift, (repeats, 1))
    assert (
        compute_gram_matrix(rows).tolist()
        == (rows.T.astype(object) @ rows.astype(object)).tolist()
    )


def test_whitened_corpus_matches_svd(spark, data_dir):
    ids, embeddings = zip(
        *collect_rows(
            read_corpus_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    x = np.floor(1024 * np.array(embeddings)).astype(np.int64) + 100_000
    left_vectors, singular_values, _ = np.linalg.svd(
        x - x.mean(axis=0), full_matrices=False
    )
    actual = (
        whitened_components(spark, data_dir).orderBy("vec_id", "component").toArrow()
    )
    columns = {
        name: actual[name].to_numpy().reshape(len(x), 8) for name in actual.column_names
    }
    assert (columns["vec_id"].T == ids).all() and (
        columns["component"] == range(1, 9)
    ).all()
    assert (columns["n"] == len(x)).all()
    assert (
        columns["deviation"].T == np.square(len(x) * x - x.sum(axis=0)).sum(axis=1)
    ).all()
    expected = left_vectors[:, :8] * math.sqrt(len(x))
    assert np.allclose(
        columns["whitened"],
        expected * np.sign((expected * columns["whitened"]).sum(axis=0)),
        atol=1e-9,
    )
    assert np.allclose(
        columns["explained"],
        singular_values[:8] ** 2 / (singular_values**2).sum(),
        rtol=1e-12,
        atol=0,
    )
    assert (
        len(np.unique(columns["identity_error"])) == 1
        and columns["identity_error"].max() < 1e-12
    )


def test_model_is_invariant_to_translation_and_partitioning(spark):
    vectors = np.random.default_rng(0).integers(-50, 50, (20_000, 3)) @ np.array(
        [[3, 1, 0], [0, 1, 1], [0, 0, 1]]
    )
    dfs = [
        make_df(spark, VECTORS_SCHEMA, enumerate(rows.tolist()))
        for rows in (vectors, vectors + [2**61, -(2**61), 0])
    ]
    model = fit_whitening(dfs[0].coalesce(1))
    shifted_model = fit_whitening(dfs[1].repartition(7))
    assert (
        model.axes.tolist() == shifted_model.axes.tolist()
        and model.variances.tolist() == shifted_model.variances.tolist()
    )
    whitened = whiten(dfs[1], shifted_model)
    assert collect_rows(whitened, "vec_id", "deviation") == collect_rows(
        whiten(dfs[0], model), "vec_id", "deviation"
    )
    assert identity_error(whitened, shifted_model) < 1e-12


def test_drops_invalid_embeddings_and_keeps_duplicate_and_short_vectors(spark):
    invalid = [None, [1.0, None], [math.nan, 1.0], [-math.inf], [math.inf]]
    rows = [
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (2, [-1.0]),
        (None, []),
        *enumerate(invalid, 4),
    ]
    vectors = to_fixed_point(make_df(spark, EMBEDDINGS_SCHEMA, rows), 4)
    assert collect_rows(vectors, "vec_id", "vector") == [
        (None, []),
        (1, [4, -1]),
        (1, [4, -1]),
        (2, [-4]),
    ]
    model = fit_whitening(vectors, 8)
    assert (model.count, model.sums, len(model.variances)) == (4, (4, -2), 2)
    whitened = whiten(vectors, model)
    assert collect_rows(whitened, "vec_id", "deviation") == [
        (None, 20),
        (1, 148),
        (1, 148),
        (2, 404),
    ]
    assert identity_error(whitened, model) < 1e-12


def test_zero_variance_components_and_deviations_overflowing_int64_are_null(spark):
    large_vectors = to_fixed_point(
        make_df(spark, EMBEDDINGS_SCHEMA, [(1, [1e300, 1.0]), (2, [-1e300, 1.0])]),
        1024,
        100_000,
    )
    model = fit_whitening(large_vectors)
    assert model.explained == [1.0, 0.0]
    actual = collect_rows(
        whiten(large_vectors, model), "vec_id", "whitened", "deviation"
    )
    assert actual == [
        (1, [pytest.approx(1), None], None),
        (2, [pytest.approx(-1), None], None),
    ]

    limit = math.isqrt(2**63 - 1)
    edge_cases = make_df(
        spark, VECTORS_SCHEMA, enumerate([[limit], [limit + 1], [2**32], None, [0, 9]])
    )
    actual = collect_rows(
        whiten(edge_cases, fit_whitening(make_df(spark, VECTORS_SCHEMA, [(1, [0])]))),
        "vec_id",
        "deviation",
    )
    assert actual == list(enumerate([limit**2, None, None, None, 0]))


def test_returns_no_rows_without_valid_vectors(spark, inputs):
    make_df(spark, EMBEDDINGS_SCHEMA, [(1, None)]).write.parquet(
        f"{inputs}/embeddings.parquet"
    )
    assert whitened_components(spark, inputs).count() == 0
    assert fit_whitening(make_df(spark, VECTORS_SCHEMA, [])).count == 0
