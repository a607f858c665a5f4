"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

The model is a sparse logistic regression on the presence and repetition of words and stems. Identity terms are common
in abusive text, so a naive model learns them as toxicity signals. To reduce this bias, each labelled text containing
one is paired with counterfactual copies that swap the terms, and any difference between their logits is penalised.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_words,
    slice_text_batches,
)
from waypulse.llm.documents import select_id_and_text, lookup_texts
from waypulse.llm.logistic import SparseRows, fit_paired_logistic, sigmoid
from waypulse.workspace import materialize

# Neutral identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("girl", "boy"),
    ("girls", "boys"),
    ("female", "male", "nonbinary", "transgender"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "african", "arab", "hispanic", "european"),
    ("mexican", "american", "chinese", "indian", "german", "nigerian"),
    ("immigrants", "refugees", "citizens"),
    ("blind", "deaf", "disabled", "elderly", "young"),
)

# These hyperparameters gave the lowest log loss in cross-validation on the training labels.
_STEM_LENGTHS = (4, 5, 6, 7)
# A word or stem occurring at least twice, and at least once per this many words, adds a suffixed repeated-term feature.
_REPEATED_TERM_WORDS = 100
_REPEATED_TERM_SUFFIX = "+"
# Minimum z-score for a feature's overrepresentation in toxic texts. Presence features far outnumber repeated-term
# features, so they need a stricter threshold to account for multiple comparisons.
_MIN_EVIDENCE = 4.5
_MIN_REPEATED_TERM_EVIDENCE = 1.5


@dataclass(frozen=True)
class ToxicityModel:
    """A text's logit is ``bias`` plus the ``weights`` of its features, such as ``idiot``, ``idio-``, ``idio-+``."""

    weights: Mapping[str, float]
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 5.0,
    l1_penalty: float = 0.25,
    max_examples: int = 20_000,
    max_features: int = 1024,
) -> ToxicityModel:
    """Train a classifier on the documents that ``labels`` marks as ``toxic`` (1) or non-toxic (0).

    Training uses at most ``max_examples`` documents, sampled by id hash, and the ``max_features`` features most
    associated with toxicity. ``pairing`` weights the squared logit difference under ``identity_terms`` swaps relative
    to the per-example loss, and ``l1_penalty`` penalises the sum of the weights. Weights are non-negative, so benign
    terms cannot offset abusive ones.

    Null labels and labels without a matching document are ignored; conflicting labels resolve to toxic. With no
    examples or only one class, the model predicts a constant score, which is low unless the examples are toxic.
    """
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.expr("int(toxic) = 1")).alias("toxic"))
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = materialize(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples = lookup_texts(docs, sampled_labels.select("doc_id")).join(
        sampled_labels, "doc_id"
    )
    examples = materialize(
        examples.select("doc_id", "toxic", F.make_valid_utf8("text").alias("text"))
    )
    num_toxic, total = sampled_labels.agg(F.count_if("toxic"), F.count("*")).first()
    if num_toxic in (0, total):
        return ToxicityModel(
            {}, math.log((num_toxic + 0.1) / (total - num_toxic + 0.9))
        )

    features = _select_features(examples, num_toxic / total, max_features)
    encoded = _encode_examples(examples, features, identity_terms).toArrow()
    encoded = encoded.sort_by([("doc_id", "ascending"), ("swap", "ascending")])
    is_original = encoded["swap"].to_numpy() == 0
    original_idx = np.flatnonzero(is_original)[np.cumsum(is_original) - 1]
    feature_matrix = SparseRows.of_lists(
        encoded["features"].combine_chunks(), len(features)
    )
    weights, bias = fit_paired_logistic(
        feature_matrix, encoded["toxic"].to_numpy(), original_idx, pairing, l1_penalty
    )
    return ToxicityModel(
        {name: float(weight) for name, weight in zip(features, weights) if weight > 0},
        bias,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every row using :func:`toxicity_score`, including duplicates and null ids.

    Texts are never truncated. Empty input returns no rows. Other columns are ignored.
    """
    return select_id_and_text(docs).select(
        "doc_id", toxicity_score(model).alias("score")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(toxicity_score(model) < threshold)


def toxicity_score(model: ToxicityModel, text_col: str = "text") -> Column:
    """Return the toxicity probability of the full text. Null and empty texts get the model's minimum score."""
    names = pa.array(list(model.weights), pa.string())
    weights = np.array(list(model.weights.values()))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        logits = [
            SparseRows.of_lists(
                _extract_feature_indices(batch["text"], names), len(names)
            ).times(weights)
            for batch in batches
        ]
        return pa.array(sigmoid(np.concatenate([[], *logits]) + model.bias))

    return score(F.make_valid_utf8(F.col(text_col).cast("string")))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )


def _word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems for each stem length (null where a word is too short)."""
    yield words
    lengths = pc.utf8_length(words)
    for length in _STEM_LENGTHS:
        stems = pc.utf8_rpad(pc.utf8_slice_codeunits(words, 0, length), length + 1, "-")
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _term_occurrences(
    codes: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield ``(suffix, text_idx, term_idx)`` for present terms, then for repeated terms. Codes of -1 are ignored."""
    hits = np.flatnonzero(codes >= 0)
    num_terms = int(codes.max(initial=0)) + 1
    pairs, counts = np.unique(
        (np.searchsorted(offsets, hits, "right") - 1) * num_terms + codes[hits],
        return_counts=True,
    )
    text_idx, term_idx = np.divmod(pairs, num_terms)
    yield "", text_idx, term_idx
    is_repeated = (counts > 1) & (
        counts * _REPEATED_TERM_WORDS >= np.diff(offsets)[text_idx]
    )
    yield _REPEATED_TERM_SUFFIX, text_idx[is_repeated], term_idx[is_repeated]


def _add_suffix(forms: pa.Array, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(forms.cast(pa.string()), suffix, "")


def _extract_feature_indices(texts: pa.Array, features: pa.Array) -> pa.ListArray:
    """Return the indices of the ``features`` present in each text."""
    words, offsets = _tokenize(texts)
    encoded = words.dictionary_encode()
    vocab = pc.unique(pc.utf8_rtrim(features, _REPEATED_TERM_SUFFIX))
    matches = []
    for form in _word_forms(encoded.dictionary):
        codes = (
            pc.index_in(form, vocab)
            .fill_null(-1)
            .to_numpy()[encoded.indices.to_numpy()]
        )
        for suffix, text_idx, term_idx in _term_occurrences(codes, offsets):
            matches.append(
                (
                    text_idx,
                    pc.index_in(_add_suffix(vocab, suffix), features)
                    .fill_null(-1)
                    .to_numpy()[term_idx],
                )
            )
    text_idx, feature_idx = map(np.concatenate, zip(*matches))
    text_idx = text_idx[feature_idx >= 0]
    feature_idx = feature_idx[feature_idx >= 0]
    by_text = feature_idx[np.lexsort((feature_idx, text_idx))]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))), by_text
    )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each feature, over all texts and over toxic texts."""
    for batch in slice_text_batches(batches):
        words, offsets = _tokenize(batch["text"])
        encoded, is_toxic = words.dictionary_encode(), batch["toxic"].to_numpy(
            zero_copy_only=False
        )
        for form in map(pc.dictionary_encode, _word_forms(encoded.dictionary)):
            codes = form.indices.fill_null(-1).to_numpy()[encoded.indices.to_numpy()]
            for suffix, text_idx, term_idx in _term_occurrences(codes, offsets):
                counts = [
                    np.bincount(idx, minlength=len(form.dictionary))
                    for idx in (term_idx, term_idx[is_toxic[text_idx]])
                ]
                result = pa.record_batch(
                    [_add_suffix(form.dictionary, suffix), *counts],
                    ["feature", "texts", "toxic"],
                )
                yield result.filter(counts[0] > 0)


def _select_features(examples: DataFrame, toxic_rate: float, limit: int) -> list[str]:
    """Select up to ``limit`` features that are most significantly overrepresented in toxic examples."""
    by_feature = examples.mapInArrow(
        _count_features, "feature string, texts long, toxic long"
    ).groupBy("feature")
    expected = F.sum("texts") * toxic_rate
    z_score = (F.sum("toxic") - expected - 1) / F.sqrt(expected * (1 - toxic_rate))
    threshold = F.when(
        F.col("feature").endswith(_REPEATED_TERM_SUFFIX), _MIN_REPEATED_TERM_EVIDENCE
    ).otherwise(_MIN_EVIDENCE)
    significant = by_feature.agg((z_score - threshold).alias("margin")).filter(
        "margin >= 0"
    )
    return [
        row.feature
        for row in significant.orderBy(F.desc("margin"), "feature").take(limit)
    ]


def _encode_examples(
    examples: DataFrame, features: list[str], identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Extract feature indices for each original example (``swap`` 0) and its counterfactuals."""
    names = pa.array(features, pa.string())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            for swap, rows in enumerate(
                [batch, *_generate_counterfactuals(batch, identity_terms)]
            ):
                columns = [
                    rows["doc_id"],
                    rows["toxic"],
                    np.full(len(rows), swap),
                    _extract_feature_indices(rows["text"], names),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "toxic", "swap", "features"]
                )

    return examples.mapInArrow(
        encode, "doc_id long, toxic boolean, swap long, features array<int>"
    )


def _generate_counterfactuals(
    batch: pa.RecordBatch, identity_terms: Sequence[Sequence[str]]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows containing identity terms, rotating each term within its group by one, then two, and so on."""
    words, offsets = _tokenize(batch["text"])
    term_idx = pc.index_in(
        words,
        pa.array([term for group in identity_terms for term in group], pa.string()),
    )
    row_idx = np.unique(
        offsets_to_segment_ids(offsets)[
            term_idx.is_valid().to_numpy(zero_copy_only=False)
        ]
    )
    for shift in range(1, max(map(len, identity_terms)) if len(row_idx) else 0):
        rotated = pa.array(
            [
                group[(i + shift) % len(group)]
                for group in identity_terms
                for i in range(len(group))
            ]
        )
        swapped = pa.ListArray.from_arrays(
            offsets, pc.coalesce(rotated.take(term_idx), words.cast(pa.string()))
        )
        yield batch.drop_columns("text").take(row_idx).append_column(
            "text", pc.binary_join(swapped.take(row_idx), " ")
        )
