"""Tests for the toxicity model on held-out labels and identity terms. All sentences are synthetic test data."""

import math

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import documents, generate_words
from tests.support import make_df, collect_rows, collect_values
from waypulse.llm.documents import read_corpus_table
from waypulse.llm.logistic import SparseRows, fit_paired_logistic
from waypulse.llm.queries import held_out, fit_toxicity_model, toxicity_scores
from waypulse.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_held_out_recall_and_precision_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = toxicity_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    counts = {
        row[:2]: row[2]
        for row in collect_rows(
            scored.filter("held_out").groupBy("toxic", "predicted").count()
        )
    }
    assert counts[1, 1] > 0.88 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts[1, 1] > 0.95 * (counts[1, 1] + counts.get((0, 1), 0))


def test_held_out_labels_do_not_leak_into_training(spark, small_data_dir, inputs):
    read_corpus_table(spark, small_data_dir, "documents").repartition(3).write.parquet(
        f"{inputs}/documents.parquet"
    )
    flipped = F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = read_corpus_table(spark, small_data_dir, "labels").withColumn(
        "toxic", flipped
    )
    labels.write.parquet(f"{inputs}/labels.parquet")
    assert fit_toxicity_model(spark, inputs) == fit_toxicity_model(
        spark, small_data_dir
    )


def test_counterfactual_pairing_debiases_identity_term_seen_only_in_toxic_text(spark):
    insults = ["idiots", "morons", "clowns"]
    toxic_texts = [
        f"Those Muslims are {insults[i % 3]}. {' '.join(generate_words(i, 8))}"
        for i in range(60)
    ]
    docs = documents(
        spark,
        enumerate(
            [
                *toxic_texts,
                *(["those", "are", *generate_words(i, 10)] for i in range(60, 300)),
            ]
        ),
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(i, int(i < 60)) for i in range(300)]
        + [(0, 0), (70, None), (999, 1), (None, 1)],
    )
    eval_docs = documents(
        spark,
        enumerate(
            ["Muslims meet on Friday", "Sikhs meet on Friday", "Sikhs are—MORONS!"]
        ),
    )
    baseline, paired = (
        [
            score
            for _, score in collect_rows(
                score_toxicity(eval_docs, train_toxicity(docs, labels, pairing=pairing))
            )
        ]
        for pairing in (0.0, 5.0)
    )
    assert baseline[0] > 0.3 > baseline[1]
    assert (
        math.isclose(paired[0], paired[1], abs_tol=0.01)
        and paired[0] < 0.1
        and paired[2] > 0.8
    )


def test_solver_matches_reference_gradient_descent():
    rng = np.random.default_rng(0)
    pairing = 2.0
    l1_penalty = 0.5
    features = (rng.random((200, 8)) < 0.3).astype(float)
    labels = rng.random(200) < 1 / (
        1 + np.exp(2 - features @ [4, 3, 2, 1, 0, 0, -1, -2])
    )
    counterfactuals = features[:30, [0, 4, 2, 3, 1, 5, 6, 7]]
    weights = np.zeros(8)
    bias = 0.0
    pair_diffs = counterfactuals - features[:30]
    for _ in range(20_000):
        errors = 1 / (1 + np.exp(-features @ weights - bias)) - labels
        gradient = (
            features.T @ errors
            + pairing * pair_diffs.T @ pair_diffs @ weights
            + l1_penalty
            + 0.05 * weights
        )
        weights = np.maximum(weights - 0.005 * gradient, 0)
        bias = bias - 0.005 * errors.sum()
    matrix = SparseRows(*np.nonzero(np.vstack((features, counterfactuals))), 230, 8)
    fitted = fit_paired_logistic(
        matrix, np.r_[labels, labels[:30]], np.r_[:200, :30], pairing, l1_penalty
    )
    assert np.allclose(np.r_[fitted], np.r_[weights, bias], atol=0.01) and 0 in weights


def test_scores_every_row_on_its_full_text(spark):
    model = ToxicityModel({"idiot-": 6.0, "ugh+": 6.0}, -3.0)
    texts = [
        None,
        "",
        "?!",
        [*generate_words(1, 400_000), "Idiotic"],
        "ugh, ugh",
        ["ugh", *generate_words(2, 500), "ugh"],
        "ugh",
    ]
    docs = documents(spark, [*enumerate(texts), (6, "ugh"), (None, "idiot")])
    assert [
        (doc_id, round(score, 2))
        for doc_id, score in collect_rows(score_toxicity(docs, model))
    ] == [
        (None, 0.95),
        *enumerate([0.05, 0.05, 0.05, 0.95, 0.95, 0.05, 0.05]),
        (6, 0.05),
    ]
    filtered_docs = drop_toxic(docs, model, 0.3)
    assert filtered_docs.schema == docs.schema and collect_values(
        filtered_docs, "doc_id"
    ) == [0, 1, 2, 5, 6, 6]
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_drops_no_rows_when_training_data_is_empty_or_insufficient(spark):
    docs = documents(spark, [(i, None if i else "idiot") for i in range(10)])
    labels = make_df(spark, LABELS_SCHEMA, [(i, int(i == 0)) for i in range(10)])
    for model in (
        train_toxicity(documents(spark, []), labels),
        train_toxicity(docs, labels),
    ):
        assert drop_toxic(docs, model, 0.3).count() == 10
