"""Language identification using hyperdimensional profiles.

A language's prototype bundles the character n-grams of all its labelled texts into one hypervector. Each text is
assigned the language whose prototype has the highest cosine similarity to its vector. Training shuffles only n-gram
counts, pre-aggregated map-side, so it tolerates any skew across languages. Inference requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.llm.arrays import release_memory, slice_text_batches
from waypulse.llm.documents import limit_arrow_batches
from waypulse.llm.hypervectors import NgramCounts, HypervectorEncoder
from waypulse.workspace import unique_name

UNDETERMINED = "und"
# Prototypes are broadcast to every task. At the default dimensions, this limit caps them at 32 MB.
MAX_LANGUAGES = 2048

_TEXTS_PER_BATCH = 1024
_GRAMS_AT_ONCE = 2**18


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Nearest-prototype classifier with sorted ``languages`` and one unit-norm row of ``prototypes`` for each."""

    space: HypervectorEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return ``(lang_pred, score)`` for each text."""
        vectors = self.space.bundle(self.space.count_grams(texts), len(texts))
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        # Round off floating-point noise, which depends on which texts are batched together.
        similarities = np.round(
            vectors @ self.prototypes.T / np.maximum(norms, 1)[:, None], 12
        )
        has_letter = pc.match_substring_regex(texts.fill_null(""), r"\pL").to_numpy(
            zero_copy_only=False
        )
        class_scores = np.column_stack(
            (similarities, np.where(has_letter, -np.inf, np.inf))
        )
        best_indices = class_scores.argmax(axis=1)
        scores = np.where(
            best_indices < len(self.languages), class_scores.max(axis=1).clip(0, 1), 0.0
        )
        labels = pa.array([*self.languages, UNDETERMINED], pa.string()).take(
            best_indices
        )
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame, encoder: HypervectorEncoder = HypervectorEncoder()
) -> LanguageModel:
    """Train one prototype per ``lang`` value from the untruncated ``text`` of every row.

    Rows with a null ``lang``, null text or no letters do not contribute. Duplicate rows are counted each time. Empty
    input gives a model with no languages. Other columns are ignored.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in slice_text_batches(batches):
            languages = batch["lang"].dictionary_encode()
            ngrams, lang_indices, counts = encoder.count_grams(
                batch["text"], languages.indices.to_numpy()
            )
            yield pa.record_batch(
                {
                    "lang": languages.dictionary.take(lang_indices),
                    "gram": ngrams,
                    "count": counts,
                }
            )

    def bundle_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches, _GRAMS_AT_ONCE):
            chunk = chunk.sort_by("gram")
            languages = chunk["lang"].combine_chunks().dictionary_encode()
            counts = NgramCounts(
                chunk["gram"].to_numpy(),
                languages.indices.to_numpy(),
                chunk["count"].to_numpy(),
            )
            vectors = encoder.bundle(counts, len(languages.dictionary)).astype(np.int64)
            yield pa.record_batch(
                {"lang": languages.dictionary, "vector": list(vectors)}
            )

    spark = docs.sparkSession
    limit_arrow_batches(spark)
    labelled = docs.selectExpr(
        "string(lang) AS lang", "make_valid_utf8(string(text)) AS text"
    ).dropna()
    grouped_counts = labelled.mapInArrow(
        count_ngrams, "lang string, gram long, count long"
    ).groupBy("lang", "gram")
    totals = grouped_counts.agg(F.sum("count").alias("count")).coalesce(
        spark.sparkContext.defaultParallelism
    )
    partial_sums = totals.mapInArrow(bundle_ngrams, "lang string, vector array<long>")
    entries = (
        partial_sums.select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("entry"))
    )
    # Collect one extra row to detect when MAX_LANGUAGES is exceeded.
    collected = entries.limit(MAX_LANGUAGES * encoder.dimensions + 1).toArrow()
    if len(collected) > MAX_LANGUAGES * encoder.dimensions:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")
    collected = collected.sort_by([("lang", "ascending"), ("pos", "ascending")])
    vectors = (
        collected["entry"].to_numpy().astype(np.float64).reshape(-1, encoder.dimensions)
    )
    prototypes = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return LanguageModel(
        encoder, tuple(collected["lang"][:: encoder.dimensions].to_pylist()), prototypes
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity to the predicted language's prototype, clipped at 0.

    Only ``text`` is read, and it is never truncated. Texts that are null or have no letters get ``und`` with a score
    of 0, as do all texts if the model has no languages. Ties go to the language that sorts first. All rows are
    preserved, including duplicates, and empty input gives empty output. Existing ``lang_pred`` and ``score`` columns
    are overwritten; other columns are preserved.
    """
    limit_arrow_batches(docs.sparkSession)
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.prototypes)
    )
    encoder = model.space

    @F.arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        local_model = LanguageModel(encoder, *model_broadcast.value)
        for texts in batches:
            chunks = (
                texts.slice(start, _TEXTS_PER_BATCH)
                for start in range(0, max(len(texts), 1), _TEXTS_PER_BATCH)
            )
            yield pa.concat_arrays([local_model.identify(chunk) for chunk in chunks])

    pred_col = unique_name("language")
    predictions = docs.withColumn(
        pred_col, identify(F.make_valid_utf8(F.col("text").cast("string")))
    )
    return predictions.withColumns(
        {name: F.col(pred_col)[name] for name in ("lang_pred", "score")}
    ).drop(pred_col)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``rows`` rows. The last table may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
