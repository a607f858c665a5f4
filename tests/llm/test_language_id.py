"""Tests for hypervector encoding against a reference, and language identification on held-out and edge-case texts."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import make_df, collect_rows
from waypulse.llm import hypervectors, language_id
from waypulse.llm.documents import read_corpus_table
from waypulse.llm.hypervectors import HypervectorEncoder
from waypulse.llm.language_id import identify_languages, train_language_model
from waypulse.llm.queries import document_languages

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic sentences in three writing systems.
TRAINING_ROWS = [
    (1, "the quick brown fox jumps over the lazy dog and then the others", "en"),
    (2, "der schnelle braune Fuchs springt über den faulen Hund", "de"),
    (3, "быстрая бурая лиса прыгает через ленивую собаку", "ru"),
    (4, "素早い茶色の狐が怠け者の犬を飛び越える 𠮷野家", "ja"),
]


def reference_text_vector(encoder: HypervectorEncoder, text: str) -> np.ndarray:
    """Multiply the rotated letter vectors of each n-gram and return the weighted sum of the products."""
    padding = " " * (encoder.gram_letters - 1)
    letters = padding + re.sub(r"[\W\d_]", " ", text.lower()) + padding
    vector = np.zeros(encoder.dimensions)
    ngram_counts = Counter(
        letters[i : i + encoder.gram_letters]
        for i in range(len(letters) - len(padding))
    )
    for ngram, count in ngram_counts.items():
        code_points = np.array(
            [0 if letter == " " else ord(letter) for letter in reversed(ngram)]
        )
        signs = 1 - 2 * np.unpackbits(
            encoder._letter_vectors(code_points).view(np.uint8), axis=1
        ).astype(int)
        ngram_vector = np.prod(
            [
                np.roll(letter_vector, 8 * position)
                for position, letter_vector in enumerate(signs)
            ],
            axis=0,
        )
        vector += ngram_vector * round(16 * math.sqrt(count)) * bool(ngram.strip())
    return vector


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("abÉé狐 ,1\n"), max_size=5), st.integers(1, 4))
def test_vectors_match_reference_regardless_of_chunking(texts, ngram_size):
    encoder = HypervectorEncoder(128, ngram_size)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hypervectors, "SLICE_BYTES", 4)
        patch.setattr(hypervectors, "_GRAMS_AT_ONCE", 3)
        vectors = encoder.bundle(
            encoder.count_grams(pa.array(texts, pa.string())), len(texts)
        )
    assert vectors.tolist() == [
        reference_text_vector(encoder, text).tolist() for text in texts
    ]


def test_reversed_text_has_near_orthogonal_vector():
    encoder = HypervectorEncoder()
    vector, reversed_vector = encoder.bundle(
        encoder.count_grams(pa.array(["abc", "cba"])), 2
    )
    assert abs(vector @ reversed_vector) < 0.1 * np.linalg.norm(
        vector
    ) * np.linalg.norm(reversed_vector)


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, inputs):
    docs = read_corpus_table(spark, data_dir, "documents")
    masked_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 'hidden', lang)")
    docs.withColumn("lang", masked_label).repartition(5).write.parquet(
        f"{inputs}/documents.parquet"
    )
    predictions = collect_rows(document_languages(spark, data_dir))
    assert predictions == collect_rows(document_languages(spark, inputs))
    labels = dict(collect_rows(docs, "doc_id", "lang"))
    correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in predictions if held_out
    ]
    assert (
        len(predictions) == len(labels)
        and len(correct) > 150
        and np.mean(correct) > 0.98
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_training_ignores_invalid_rows_and_prediction_handles_edge_cases(spark):
    invalid_rows = [
        (5, None, "fr"),
        (6, "", "fr"),
        (7, "12 34 !", "fr"),
        (8, "le renard", None),
        (None, None, None),
    ]
    model = train_language_model(
        make_df(
            spark,
            LABELLED_SCHEMA,
            TRAINING_ROWS + invalid_rows + [(1, TRAINING_ROWS[0][1], "en-twin")],
        )
    )
    assert model.languages == ("de", "en", "en-twin", "ja", "ru")
    long_prefix_text = "1 " * 3_000_000 + "ленивую собаку"
    texts = [
        None,
        "",
        " 12 ?! 🚗",
        "\u0301",
        *["THE LAZY FOX"] * 2,
        "über den Hund",
        "𠮷野",
        long_prefix_text,
        TRAINING_ROWS[1][1],
    ]
    docs = make_df(spark, LABELLED_SCHEMA, enumerate(texts)).withColumns(
        {"score": F.lit("extra"), "a.b": F.lit(1)}
    )
    predictions_df = identify_languages(docs, model)
    _, languages, scores = zip(
        *collect_rows(predictions_df, "doc_id", "lang_pred", "score")
    )
    assert languages == ("und",) * 4 + ("en", "en", "de", "ja", "ru", "de")
    assert scores[:4] == (0.0,) * 4 and scores[4] == scores[5] and scores[-1] == 1.0
    assert predictions_df.columns == [*docs.columns, "lang_pred"]
    # Deliberately append a byte that is invalid UTF-8.
    malformed_df = make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS).withColumn(
        "text", F.expr("text || string(X'FF')")
    )
    assert identify_languages(malformed_df, train_language_model(malformed_df)).filter(
        "lang = lang_pred"
    ).count() == len(TRAINING_ROWS)


def test_handles_empty_input_and_rejects_too_many_languages(spark, monkeypatch):
    training_df = make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS)
    empty_model = train_language_model(training_df.limit(0))
    assert set(
        collect_rows(identify_languages(training_df, empty_model), "lang_pred", "score")
    ) == {("und", 0.0)}
    assert identify_languages(training_df.limit(0), empty_model).count() == 0
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 3)
    with pytest.raises(ValueError, match="over 3"):
        train_language_model(training_df)
