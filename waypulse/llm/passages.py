"""Detect passages repeated exactly or approximately from an earlier document, using seed-chain-align.

1. Start a seed at every word and join it to an earlier occurrence (:mod:`waypulse.llm.seeds`).
2. Chain the matches that appear in the same order in both documents (:mod:`waypulse.llm.candidates`).
3. Join the source's word hashes around each chain to the document and align them.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waypulse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    slice_text_batches,
    find_word_boundaries,
    hash_words,
)
from waypulse.llm.candidates import PassageSearchConfig, find_candidate_chains
from waypulse.llm.chaining import Alignment, align_chain
from waypulse.llm.documents import drop_documents, select_id_and_text, join_ids, store
from waypulse.llm.rowwise import spark_to_arrow_schema, to_record_batches
from waypulse.operators.skew import salted_join
from waypulse.workspace import unique_name

# Excerpt bounds are rounded to multiples of this so that copies of a passage usually share one excerpt.
_EXCERPT_STEP = 16
# Chains or excerpts of texts longer than this are split across multiple rows.
_WORDS_PER_ROW = 65_536
_CHAINS_PER_SALT = 500
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_EXCERPT_KEY = ["source_doc_id", "first_word", "last_word"]
_PASSAGES_SCHEMA = """
    doc_id long, source_doc_id long, start_word long, end_word long, start_char long, end_char long,
    source_start_word long, source_end_word long, edits long"""


def find_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per passage of ``doc_id`` that also appears in a document with a smaller id, ``source_doc_id``.

    Offsets are zero-based and end-exclusive: ``start_word``/``end_word`` and ``start_char``/``end_char`` in the
    document, and ``source_start_word``/``source_end_word`` in the source. ``edits`` is the number of edits between the
    two spans. Passages from different sources may overlap. Ties go to the smallest source id, though a passage found
    in thousands of documents may be attributed to another early one.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. Rows with a null text or id are
    skipped. Rows that share an id are treated as one document, using one of their texts. Repetition within a single
    document is not reported. Empty input gives an empty result. Other columns are ignored.
    """
    texts = select_id_and_text(drop_documents(docs))
    with _eager_shuffle_cleanup(docs.sparkSession):
        chains = find_candidate_chains(texts, config)
    candidate_ids = store(
        chains.select(
            F.explode(F.array("doc_id", "source_doc_id")).alias("doc_id")
        ).distinct()
    )
    texts = join_ids(texts, candidate_ids, "left_semi")
    return _drop_contained_passages(
        _align_chains(_with_source_excerpts(chains, texts, config), texts, config)
    )


def group_passages_by_document(passages: DataFrame) -> DataFrame:
    """Aggregate :func:`find_repeated_passages` output to one row per document, with ``passages`` sorted by start.

    ``source_doc_id`` is the smallest of the ``n_sources`` source ids. ``copied_words`` counts words in overlapping
    passages once. A document has at most one passage per word. Empty input gives an empty result.
    """
    passage = F.struct("start_word", *passages.drop("doc_id", "start_word").columns)
    prev_end = F.lag("end_word").over(
        Window.partitionBy("doc_id").orderBy("start_word")
    )
    with_new_words = passages.withColumn(
        "new_words", F.col("end_word") - F.greatest("start_word", prev_end)
    )
    return with_new_words.groupBy("doc_id").agg(
        F.min("source_doc_id").alias("source_doc_id"),
        F.size(F.collect_set("source_doc_id")).cast("long").alias("n_sources"),
        F.count("*").alias("n_passages"),
        F.sum("new_words").alias("copied_words"),
        F.sort_array(F.collect_list(passage)).alias("passages"),
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove :func:`find_repeated_passages` spans from ``text``, returning one row per document with all columns.

    Passages may overlap or repeat. Null and empty texts are unchanged, and a text fully covered by passages becomes
    empty. Rows with a null id are dropped. Empty input gives an empty result.
    """
    spans_col = unique_name("spans")
    sorted_spans = F.sort_array(F.collect_set(F.struct("start_char", "end_char")))
    spans_by_doc = passages.groupBy("doc_id").agg(sorted_spans.alias(spans_col))
    remaining_text = F.aggregate(
        spans_col,
        F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("next")),
        lambda acc, span: F.struct(
            F.concat(
                acc.kept, F.substring("text", acc.next + 1, span.start_char - acc.next)
            ).alias("kept"),
            F.greatest(acc.next, span.end_char).alias("next"),
        ),
        lambda acc: F.concat(
            acc.kept, F.substring("text", acc.next + 1, F.length("text"))
        ),
    )
    joined = drop_documents(docs).join(spans_by_doc, "doc_id", "left")
    return joined.withColumn("text", F.coalesce(remaining_text, "text")).drop(spans_col)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark delete each step's shuffle files as soon as its result is materialized."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous)


def _with_source_excerpts(
    chains: DataFrame, texts: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Add ``codes``, the source's word hashes starting at ``first_word``. Each distinct excerpt is extracted once."""

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in slice_text_batches(batches):
            hashes, offsets = _hash_words(batch["text"])
            row_indices = batch["listed"].value_parent_indices().to_numpy()
            starts, ends = (
                column.to_numpy() for column in batch["listed"].flatten().flatten()
            )
            lengths = (np.minimum(ends, np.diff(offsets)[row_indices]) - starts).clip(
                min=0
            )
            byte_offsets = lengths_to_offsets(lengths * hashes.itemsize).astype(
                np.int32
            )
            values = hashes[concat_ranges(offsets[row_indices] + starts, lengths)]
            excerpts = pa.Array.from_buffers(
                pa.binary(),
                len(row_indices),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
            )
            yield pa.record_batch(
                [batch["doc_id"].take(row_indices), starts, ends, excerpts],
                [*_EXCERPT_KEY, "codes"],
            )

    with_bounds = chains.selectExpr(
        "*",
        f"greatest(ys[0] - {config.max_gap}, 0) div {_EXCERPT_STEP} * {_EXCERPT_STEP} AS first_word",
        f"ceil((element_at(ys, -1) + {config.reach}) / {_EXCERPT_STEP}) * {_EXCERPT_STEP} AS last_word",
    )
    excerpt_keys = (
        with_bounds.select(*_EXCERPT_KEY)
        .distinct()
        .withColumnRenamed("source_doc_id", "doc_id")
    )
    schema = ", ".join([*(f"{name} long" for name in _EXCERPT_KEY), "codes binary"])
    excerpts = _group_with_texts(excerpt_keys, "first_word", texts).mapInArrow(
        extract_excerpts, schema
    )
    return salted_join(
        with_bounds,
        excerpts.hint("merge"),
        _EXCERPT_KEY,
        ["doc_id"],
        rows_per_salt=_CHAINS_PER_SALT,
    )


def _align_chains(
    chains: DataFrame, texts: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    schema = spark_to_arrow_schema(_PASSAGES_SCHEMA)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        release_memory()
        for batch in slice_text_batches(batches):
            hashes, offsets = _hash_words(batch["text"])
            for i, (doc_id, doc_chains) in enumerate(
                zip(batch["doc_id"].to_pylist(), batch["listed"].to_pylist())
            ):
                if alignments := _align_document_chains(
                    hashes[offsets[i] : offsets[i + 1]], doc_chains, config
                ):
                    text_bytes = np.frombuffer(batch["text"][i].as_buffer(), np.uint8)
                    word_bounds = find_word_boundaries(text_bytes)
                    continuations = np.flatnonzero(text_bytes & 0xC0 == 0x80)
                for source_id, (start, end, *rest) in alignments:
                    byte_span = word_bounds[[2 * start, 2 * end - 1]]
                    yield doc_id, source_id, start, end, *(
                        byte_span - np.searchsorted(continuations, byte_span)
                    ), *rest

    return _group_with_texts(chains, "xs[0]", texts).mapInArrow(
        lambda batches: to_record_batches(align_batches(batches), schema),
        _PASSAGES_SCHEMA,
    )


def _align_document_chains(
    hashes: np.ndarray, chains: list[dict], config: PassageSearchConfig
) -> list[tuple[int, Alignment]]:
    """Return ``(source_doc_id, alignment)`` for each passage in one document.

    The longest chains are aligned first so that chains they already cover can be skipped.
    """
    passages = []
    thresholds = (config.min_words, config.identity, config.max_gap_edits)
    covered = np.zeros(len(hashes), bool)
    for chain in sorted(chains, key=lambda c: (c["xs"][0] - c["xs"][-1], *c.values())):
        xs, ys, excerpt = (
            chain["xs"],
            chain["ys"],
            np.frombuffer(chain["codes"], hashes.dtype),
        )
        start, end, source_start = (
            max(xs[0] - config.max_gap, 0),
            xs[-1] + config.reach,
            max(ys[0] - config.max_gap, 0),
        )
        if covered[start:end].all():
            continue
        source = excerpt[
            source_start
            - chain["first_word"] : ys[-1]
            + config.reach
            - chain["first_word"]
        ].tolist()
        anchors = [(x - start, y - source_start) for x, y in zip(xs, ys)]
        offsets = (start, start, source_start, source_start, 0)
        if anchors[-1][1] < len(source):
            for alignment in align_chain(
                hashes[start:end].tolist(), source, anchors, *thresholds
            ):
                passages.append(
                    (chain["source_doc_id"], Alignment(*map(add, alignment, offsets)))
                )
                covered[start + alignment.start : start + alignment.end] = True
    return passages


def _group_with_texts(df: DataFrame, position_expr: str, texts: DataFrame) -> DataFrame:
    """Return ``(doc_id, listed, text)``, collecting the other columns of ``df`` into ``listed`` with one shuffle."""
    grouped = df.repartition("doc_id").groupBy(
        "doc_id", F.expr(f"{position_expr} div {_WORDS_PER_ROW}")
    )
    collected = grouped.agg(
        F.collect_list(F.struct(*df.drop("doc_id").columns)).alias("listed")
    )
    return collected.select("doc_id", "listed").join(texts.hint("merge"), "doc_id")


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = hash_words(texts)
    return hashes.astype("<u4"), offsets


def _drop_contained_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another passage of the same document. For equal spans, keep the smallest source id."""
    sort_keys = (
        "start_word",
        F.desc("end_word"),
        "source_doc_id",
        "edits",
        "source_start_word",
        "source_end_word",
    )
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = passages.withColumn(
        "reached", F.coalesce(F.max("end_word").over(preceding_window), F.lit(0))
    )
    return with_max_end.filter("end_word > reached").drop("reached")
