"""Tests for chaining, alignment and repeated passages, using quadratic reference algorithms and injected duplicates."""

import random
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, generate_words
from tests.support import collect_rows, collect_values
from waypulse.llm import blocks
from waypulse.llm.blocks import Exchange
from waypulse.llm.chaining import find_collinear_chains, edit_distance
from waypulse.llm.documents import select_id_and_text, read_corpus_table
from waypulse.llm.passages import (
    group_passages_by_document,
    remove_passages,
    find_repeated_passages,
)
from waypulse.llm.queries import copied_passages
from waypulse.llm.seeds import Seeding
from waypulse.workspace import materialize

HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
PASSAGE_COLUMNS = [
    "doc_id",
    "source_doc_id",
    "start_word",
    "end_word",
    "source_start_word",
    "source_end_word",
    "edits",
]


@HYPOTHESIS_SETTINGS
@given(st.text("abc"), st.text("abc"))
def test_edit_distance_matches_full_dp_table(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    assert edit_distance(left, right) == row[-1]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=40)
)
def test_first_chain_has_optimal_score(anchors):
    best = {}
    for x, y in sorted(anchors):
        best[x, y] = 12 + max(
            [
                0,
                *(
                    score - (x - i) - (y - j)
                    for (i, j), score in best.items()
                    if i < x and j < y
                ),
            ]
        )
    chain = next(find_collinear_chains(anchors, max_gap=6))
    assert all(
        x < next_x and y < next_y for (x, y), (next_x, next_y) in pairwise(chain)
    )
    assert best[chain[0]] + 12 * (len(chain) - 1) - (
        sum(chain[-1]) - sum(chain[0])
    ) == max(best.values())


def test_finds_and_removes_injected_passages_at_exact_word_offsets(spark):
    source = generate_words("source", 600)
    long_words = generate_words("long", 50_000)
    edited = (
        source[200:225]
        + ["changed"]
        + source[226:250]
        + source[251:280]
        + ["added"]
        + source[280:310]
    )
    texts = {
        1: source,
        2: "Été 🚗\n" + "\t".join(source[10:60]).upper() + " end",
        3: generate_words(3, 30) + source[100:149] + generate_words(-3, 30),
        4: generate_words(4, 5) + edited + generate_words(-4, 5),
        5: source[500:560] + source[400:470],
        6: long_words,
        7: long_words,
        8: generate_words(8, 80) * 2,
        9: ["la"] * 300,
        10: ["la"] * 300,
        11: None,
        12: "",
        13: source[:70] + generate_words(13, 40) + source[110:180],
        **{
            doc_id: generate_words(doc_id, 3) + source[320:380]
            for doc_id in range(100, 400)
        },
    }
    docs = documents(
        spark, [*texts.items(), (2, texts[2]), (None, source)]
    ).repartition(3)
    passages = materialize(find_repeated_passages(docs))
    assert collect_rows(passages, *PASSAGE_COLUMNS) == [
        (2, 1, 2, 52, 10, 60, 0),
        (4, 1, 5, 115, 200, 310, 3),
        (5, 1, 0, 60, 500, 560, 0),
        (5, 1, 60, 130, 400, 470, 0),
        (7, 6, 0, 50_000, 0, 50_000, 0),
        (10, 9, 0, 300, 0, 300, 0),
        (13, 1, 0, 70, 0, 70, 0),
        (13, 1, 110, 180, 110, 180, 0),
        *((doc_id, 1, 3, 63, 320, 380, 0) for doc_id in range(100, 161)),
        # These two documents also have the same word before the passage, so they share 61 words.
        (161, 126, 2, 63, 2, 63, 0),
        *((doc_id, 1, 3, 63, 320, 380, 0) for doc_id in range(162, 400)),
    ]
    cleaned = collect_rows(remove_passages(docs, passages), "doc_id", "text")
    assert len(cleaned) == len(texts)
    assert [dict(cleaned)[doc_id] for doc_id in (1, 2, 5, 7, 11)] == [
        " ".join(source),
        "Été 🚗\n end",
        " ",
        "",
        None,
    ]


def test_finds_verbatim_copies_when_earlier_documents_contain_fragments(spark):
    texts, expected = [], []
    for case in range(100):
        words = generate_words(case, (60, 55, 50)[case % 3])
        texts += [words[:45]] if len(words) == 55 else [words[:40], words[20:]]
        source_id = len(texts)
        texts += [
            [f"before{doc_id}"] * 7 + words + [f"after{doc_id}"] * 9
            for doc_id in range(source_id, source_id + 3)
        ]
        expected += [
            (source_id + offset, source_id, 7, 7 + len(words), 7, 7 + len(words), 0)
            for offset in (1, 2)
        ]
    actual = collect_rows(
        find_repeated_passages(documents(spark, enumerate(texts))), *PASSAGE_COLUMNS
    )
    assert len(actual) == len(expected)
    assert actual == expected


def test_finds_passages_at_five_percent_edit_rate(spark):
    rng = random.Random(3)
    originals = [generate_words(seed, 150) for seed in range(100)]
    copies = [
        [word if rng.random() > 0.05 else "edit" for word in words]
        for words in originals
    ]
    actual = collect_rows(
        find_repeated_passages(documents(spark, enumerate(originals + copies))),
        *PASSAGE_COLUMNS,
    )
    assert [row[:2] for row in actual] == [
        (doc_id + 100, doc_id) for doc_id in range(100)
    ]
    assert sum(end - start for _, _, start, end, *_ in actual) > 0.95 * 150 * 100


@pytest.mark.parametrize("spread", ["even", "random", "mixed"])
def test_finds_short_passages_at_up_to_twenty_percent_edit_rate(spark, spread):
    rng, originals, copies = random.Random(5), [], []
    for case in range(600):
        length = 51 + case % 50
        period = (10, 7, 5)[case % 3]
        copy = generate_words(case, length)
        original = list(copy)
        edit_positions = range(period - 1, length - 1, period)
        if spread != "even":
            edit_positions = rng.sample(range(1, length - 1), length // period)
        # The substitutions, deletions and insertions are synthetic.
        for position in sorted(edit_positions, reverse=True):
            edits = (
                [["changed"], [], ["added", copy[position]]]
                if spread == "mixed"
                else [["changed"]]
            )
            original[position : position + 1] = rng.choice(edits)
        originals.append(
            generate_words(f"a{case}", 20) + original + generate_words(f"b{case}", 20)
        )
        copies.append(
            generate_words(f"c{case}", 30) + copy + generate_words(f"d{case}", 30)
        )
    texts = originals + copies
    actual = collect_rows(
        find_repeated_passages(documents(spark, enumerate(texts))), *PASSAGE_COLUMNS
    )
    assert len({row[0] for row in actual}) == 600
    for doc_id, source_id, start, end, source_start, source_end, edits in actual:
        assert source_id == doc_id - 600 and end - start >= max(50, 5 * edits)
        assert (
            edit_distance(
                texts[doc_id][start:end], texts[source_id][source_start:source_end]
            )
            <= edits
        )


def test_single_unique_seed_identifies_source_of_edited_passage(spark):
    words = generate_words("whole", 60)
    edited = [
        word if position not in (10, 27, 32, 50) else "changed"
        for position, word in enumerate(words)
    ]
    docs = documents(spark, enumerate([words[:31], words[29:], words, edited]))
    assert collect_rows(find_repeated_passages(docs), *PASSAGE_COLUMNS) == [
        (3, 2, 0, 60, 0, 60, 4)
    ]


def test_finds_edited_copy_when_other_documents_contain_all_its_seeds(spark):
    texts, expected = [], []
    for case in range(232):
        fragment_pairs, edit = [
            (1, ["changed"]),
            (4, ["changed"]),
            (2, []),
            (2, ["two", "more"]),
        ][case // 58]
        words = generate_words(case, 60)
        position = 1 + case % 58
        for passage in (words, words[:position] + edit + words[position + 1 :]):
            for part in [words[:40], words[20:]] * fragment_pairs + [passage]:
                texts.append(
                    generate_words(f"a{len(texts)}", len(texts) % 30)
                    + part
                    + generate_words(f"b{len(texts)}", 9)
                )
        expected.append((len(texts) - 1, len(texts) - 2 - 2 * fragment_pairs))
    actual = collect_rows(
        find_repeated_passages(documents(spark, enumerate(texts))),
        "doc_id",
        "source_doc_id",
    )
    assert sorted(set(expected) - set(actual)) == []


def has_passage(words: np.ndarray, earlier_texts: np.ndarray) -> bool:
    """Return whether any 50-word window is within 10 edits of a span in an earlier text, using full DP tables."""
    columns = np.arange(earlier_texts.shape[1] + 1, dtype=np.int16)
    distances = np.zeros((len(words) - 49, len(earlier_texts), len(columns)), np.int16)
    for row in range(50):
        mismatches = words[row : row + len(distances), None, None] != earlier_texts
        distances[..., 1:] = np.minimum(
            distances[..., 1:] + 1, distances[..., :-1] + mismatches
        )
        distances[..., 0] = row + 1
        distances = np.minimum.accumulate(distances - columns, axis=2) + columns
    return distances.min(initial=50) <= 10


@pytest.mark.parametrize("vocabulary", [6, 9, 5000])
def test_recall_against_full_alignment_with_repeated_four_grams(
    spark, record_property, vocabulary
):
    rng = np.random.default_rng(vocabulary)
    texts = rng.integers(vocabulary, size=(130, 80))
    # With a large vocabulary, inject common phrases so that n-grams still repeat.
    phrases = rng.integers(vocabulary, size=(12, 5))
    for text, start in product(texts, range(0, 80, 16)) if vocabulary > 9 else ():
        text[start + rng.integers(11) :][:5] = rng.choice(phrases)
    for copy_id in range(50, 120):
        passage = texts[rng.integers(copy_id), 5 : 5 + rng.integers(52, 66)].tolist()
        for _ in range(rng.integers(3, 11)):
            position, word = rng.integers(len(passage)), rng.integers(vocabulary)
            passage[position : position + 1] = [[word], [], [word, passage[position]]][
                rng.integers(3)
            ]
        texts[copy_id, 2 : 2 + len(passage)] = passage
    expected = {
        doc_id
        for doc_id in range(len(texts))
        if has_passage(texts[doc_id], texts[:doc_id])
    }
    docs = documents(spark, enumerate([f"w{word}" for word in text] for text in texts))
    actual = set(collect_values(find_repeated_passages(docs), "doc_id"))
    record_property("recall", f"{len(actual & expected)} of {len(expected)}")
    assert (
        len(expected) >= 60
        and len(actual & expected) >= 0.9 * len(expected)
        and len(actual - expected) <= 1
    )


def test_finds_corpus_wide_repeats_without_bucket_skew(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_OUT", 3)
    line = generate_words("line", 6)
    passage = generate_words("passage", 50)
    pair_words = generate_words("pair", 44)
    texts = [
        line + (passage if doc_id % 3 == 0 else generate_words(doc_id, 4))
        for doc_id in range(6000)
    ]
    texts[4000] = texts[5000] = line + pair_words
    docs = documents(spark, enumerate(texts)).repartition(5)
    actual = collect_rows(
        find_repeated_passages(docs), "doc_id", "start_word", "end_word", "edits"
    )
    assert actual == sorted(
        [*((doc_id, 0, 56, 0) for doc_id in range(3, 6000, 3)), (5000, 0, 50, 0)]
    )

    monkeypatch.undo()
    short_docs = select_id_and_text(
        documents(
            spark,
            enumerate(
                generate_words("phrase", 14) + generate_words(i, 9)
                for i in range(20_000)
            ),
        )
    )
    seed_blocks = Seeding.of_corpus(short_docs, 4, 50).send(
        short_docs.repartition(40), Exchange(100, 4, is_hash=True)
    )
    partition_sizes = collect_values(
        seed_blocks.groupBy("part").sum("records"), "sum(records)"
    )
    assert partition_sizes[-1] < 3 * partition_sizes[50] < 20_000


def test_corpus_passages_cover_all_verbatim_repeats_without_false_positives(
    spark, data_dir
):
    texts = collect_rows(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    words = {doc_id: text.encode().lower().split() for doc_id, text in texts}
    covered = defaultdict(set)
    first_seen = {}
    passages = collect_rows(copied_passages(spark, data_dir), *PASSAGE_COLUMNS)
    for doc_id, source_id, start, end, source_start, source_end, edits in passages:
        assert (
            edit_distance(
                words[doc_id][start:end], words[source_id][source_start:source_end]
            )
            <= edits
        )
        assert source_id < doc_id and end - start >= max(50, 5 * edits)
        covered[doc_id].update(range(start, end))
    for doc_id, doc_words in words.items():
        for start in range(len(doc_words) - 49):
            if (
                first_seen.setdefault(
                    hash(tuple(doc_words[start : start + 50])), doc_id
                )
                != doc_id
            ):
                assert covered[doc_id].issuperset(range(start, start + 50))


def test_covers_every_repeated_window_in_periodic_texts(spark):
    rng, texts = random.Random(7), []
    for case in range(150):
        line = generate_words(case, rng.randint(1, 25))
        for copy_index in range(3):
            runs = [
                line * rng.randint(2, 12) + generate_words((case, copy_index, run), 3)
                for run in range(3)
            ]
            texts.append(sum(runs, []))
    covered, first_seen = defaultdict(set), {}
    for doc_id, _, start, end, *_ in collect_rows(
        find_repeated_passages(documents(spark, enumerate(texts))), *PASSAGE_COLUMNS
    ):
        covered[doc_id].update(range(start, end))
    for doc_id, doc_words in enumerate(texts):
        for start in range(len(doc_words) - 49):
            if (
                first_seen.setdefault(tuple(doc_words[start : start + 50]), doc_id)
                != doc_id
            ):
                assert covered[doc_id].issuperset(range(start, start + 50))


def test_groups_passages_from_overlapping_sources_into_one_row_per_document(spark):
    words = generate_words("whole", 200)
    docs = documents(
        spark,
        [
            *((doc_id, words[20 * doc_id : 20 * doc_id + 60]) for doc_id in range(4)),
            (9, words),
        ],
    )
    [row] = group_passages_by_document(find_repeated_passages(docs)).collect()
    assert row[:5] == (9, 0, 4, 4, 120)
    actual = [
        (passage.source_doc_id, passage.start_word, passage.end_word)
        for passage in row.passages
    ]
    assert actual == [(doc_id, 20 * doc_id, 20 * doc_id + 60) for doc_id in range(4)]


def test_empty_corpus_returns_no_passages(spark):
    assert find_repeated_passages(documents(spark, [])).count() == 0
