"""End-to-end pipeline tests on a corpus with injected duplicates, synthetic toxic text and edge-case rows."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import documents, generate_words
from tests.support import make_df, collect_rows, collect_values
from waypulse.llm.documents import read_corpus_table
from waypulse.workspace import materialize


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    original = generate_words("original", 200)
    rows = [(i, generate_words(i, 100), "a" if i < 20 else None) for i in range(60)]
    rows += [
        (60, [*generate_words(60, 50), "stupid worthless idiot"]),
        (61, original),
        (62, " ".join(original).upper()),
    ]
    rows += [(63, original[5:]), (64, None), (65, ""), rows[0], (None, "no id")]
    docs, ids_by_stage = documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir))
        assert name == "packing" or docs.dtypes == input_docs.dtypes
        ids_by_stage[name] = collect_values(
            docs.filter("start = 0") if name == "packing" else docs, "doc_id"
        )
    assert ids_by_stage["toxicity"] == [None, 0, *range(60), *range(61, 66)]
    assert ids_by_stage["exact_dedup"] == [*range(60), 62, 63, 65]
    assert ids_by_stage["near_dedup"] == [*range(60), 62, 65]
    copies = Counter(ids_by_stage["mixing"])
    assert {copies[doc_id] for doc_id in range(20)} == {2, 3} and {
        copies[doc_id] for doc_id in range(20, 60)
    } == {0, 1}
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]


def test_long_texts_are_filtered_and_packed_without_truncation(spark, data_dir):
    words = generate_words("long", 150_000)
    docs = documents(
        spark,
        enumerate(
            [
                words,
                words,
                words[:-9],
                [*words[::-1], *["stupid worthless idiot"] * 900],
            ],
            1,
        ),
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    [(doc_id, doc_tokens, packed_tokens)] = collect_rows(
        docs.groupBy("doc_id", "doc_tokens").sum("length")
    )
    assert doc_id == 2 and doc_tokens == packed_tokens > len(words)


def test_empty_corpus_returns_no_rows(spark, small_data_dir, inputs):
    read_corpus_table(spark, small_data_dir, "documents").limit(0).write.parquet(
        f"{inputs}/documents.parquet"
    )
    make_df(spark, "doc_id bigint, toxic int", []).write.parquet(
        f"{inputs}/labels.parquet"
    )
    assert collect_rows(corpus_pipeline.run(spark, inputs)) == []
