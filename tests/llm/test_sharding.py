"""Tests that shards are balanced in size and stratified by source."""

import re
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from tests.llm.corpus import FORCE_SHUFFLE_CONF, documents
from tests.support import collect_rows, settings
from waypulse.llm.documents import read_corpus_table
from waypulse.llm.queries import shard_slots
from waypulse.llm.sharding import assign_shards, write_shards


def assert_balanced_and_contiguous(assignments, num_shards):
    counts = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(num_shards)
    ]
    assert max(counts) - min(counts) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, count in enumerate(counts) for slot in range(count)
    ]


def test_assigns_each_document_to_exactly_one_slot(spark, data_dir):
    report = shard_slots(spark, data_dir).toArrow()
    texts = collect_rows(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_rows(
        report, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts
    ]
    assert_balanced_and_contiguous(collect_rows(report, "shard", "slot"), 40)


def test_orders_by_fractional_rank_regardless_of_partitioning(spark):
    sizes = {"hot": 2000, None: 700, "": 333, "rare": 7}
    docs = documents(
        spark,
        [
            (doc_id, "text", source)
            for doc_id, source in enumerate(Counter(sizes).elements())
        ],
    )
    assignments = collect_rows(
        assign_shards(docs, 7), "shard", "slot", "source", "doc_id"
    )
    seen, fractional_ranks = Counter(), []
    for _, _, source, _ in assignments:
        fractional_ranks.append((seen[source] + 0.5) / sizes[source])
        seen[source] += 1
    assert fractional_ranks == sorted(fractional_ranks)
    counts = Counter((shard, source) for shard, _, source, _ in assignments)
    assert all(
        abs(counts[shard, source] - size / 7) < 2
        for shard in range(7)
        for source, size in sizes.items()
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert (
            collect_rows(
                assign_shards(docs.repartition(5), 7),
                "shard",
                "slot",
                "source",
                "doc_id",
            )
            == assignments
        )
    assert (
        collect_rows(
            assign_shards(docs, 7, seed=1), "shard", "slot", "source", "doc_id"
        )
        != assignments
    )


def test_assignments_match_reference_rank_sort_and_split(spark):
    docs = documents(
        spark, [(doc_id, "text", "aabbbbcd"[doc_id % 8]) for doc_id in range(500)]
    )
    hashed_rows = collect_rows(
        docs.selectExpr("source", "xxhash64(3, doc_id) AS draw", "doc_id")
    )
    sizes = Counter(source for source, _, _ in hashed_rows)
    seen = Counter()
    ranked = []
    for source, hash_value, doc_id in hashed_rows:
        ranked.append(((seen[source] + 0.5) / sizes[source], hash_value, doc_id))
        seen[source] += 1
    expected = [
        (position * 7 // 500, doc_id)
        for position, (_, _, doc_id) in enumerate(sorted(ranked))
    ]
    assert [
        row[::2]
        for row in collect_rows(
            assign_shards(docs, 7, seed=3), "shard", "slot", "doc_id"
        )
    ] == expected


def test_texts_are_shuffled_once(spark, data_dir, capsys):
    with settings(spark, FORCE_SHUFFLE_CONF):
        assign_shards(read_corpus_table(spark, data_dir, "documents"), 7).explain(
            "formatted"
        )
    assert len(re.findall(r"Exchange\nInput .*\btext#", capsys.readouterr().out)) == 1


def test_writes_edge_case_and_duplicate_rows_in_slot_order(spark, output):
    rows = [
        (1, None),
        (2, ""),
        (3, "x" * 3_000_000),
        *[(4, "again", "s")] * 4,
        (None, "no id"),
    ]
    write_shards(assign_shards(documents(spark, rows), 3), output)
    written = [
        (
            int(path.parent.name.removeprefix("shard=")),
            row["slot"],
            row["doc_id"],
            row["key"],
        )
        for path in sorted(Path(output).glob("shard=*/part-*"))
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert written == sorted(written) and sorted(row[2:] for row in written) == [
        (row[0], "extra") for row in rows[:-1]
    ]
    assert_balanced_and_contiguous([row[:2] for row in written], 3)
    assert assign_shards(documents(spark, []), 3).count() == 0
