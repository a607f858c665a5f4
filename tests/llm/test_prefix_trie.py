"""Tests for the prefix trie against a brute-force reference. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import FORCE_SHUFFLE_CONF
from tests.support import executed_plans, make_df, collect_rows, settings
from waypulse.llm import prefix_trie as trie_module
from waypulse.llm.documents import read_corpus_table
from waypulse.llm.prefix_trie import build_prefix_trie, with_end_digests
from waypulse.llm.queries import shared_prefixes

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NODE_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def reference_trie_rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Compute the expected trie rows by enumerating every prefix."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    leaf_counts, saved_tokens, rows = {}, {}, []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_prefixes = ids_by_prefix[prefix], children[prefix]
        word_count = len(prefix[-1][1].encode().split()) if prefix else 0
        leaf_counts[prefix] = sum(leaf_counts[child] for child in child_prefixes) or 1
        saved_tokens[prefix] = (len(ids) - 1) * word_count + sum(
            saved_tokens[child] for child in child_prefixes
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append(
            (
                ids[0],
                len(prefix),
                parent_id,
                len(ids),
                len(child_prefixes),
                leaf_counts[prefix],
                saved_tokens[prefix],
                digest,
            )
        )
        if prefix:
            children[prefix[:-1]].append(prefix)
    return sorted(rows)


def test_corpus_trie_matches_reference(spark, data_dir):
    conversations = defaultdict(list)
    for conv_id, _, role, text in collect_rows(
        read_corpus_table(spark, data_dir, "conversations")
    ):
        conversations[conv_id].append((role, text))
    with executed_plans(spark) as plans:
        assert collect_rows(
            shared_prefixes(spark, data_dir), *NODE_COLUMNS
        ) == reference_trie_rows(conversations)
    assert ["text#" in plan for plan in plans].count(True) == 1
    assert not any("text#" in plan and "Exchange" in plan for plan in plans)


@pytest.mark.parametrize("block_turns", [1, 3])
def test_handles_conversations_diverging_at_any_block_offset(
    spark, monkeypatch, block_turns
):
    monkeypatch.setattr(trie_module, "TURNS_PER_SORT", 16)
    monkeypatch.setattr(trie_module, "IDS_PER_PIECE", 7)
    rng = random.Random(block_turns)
    choices = [
        ("user", "a b c"),
        ("assistant", "a b c"),
        ("usera", " b c"),
        ("user", ""),
        ("user", "é\t🚗 x"),
    ]
    turn_sequences = [[], rng.choices(choices, k=150)]
    for _ in range(400):
        base_turns = rng.choice(turn_sequences)
        turn_sequences.append(
            base_turns[: rng.randint(0, len(base_turns))]
            + rng.choices(choices, k=rng.randint(0, 9))
        )
    turn_sequences += [turn_sequences[5]] * 200
    conversations = dict(
        zip(rng.sample(range(-500, 10_000), len(turn_sequences)), turn_sequences)
    )
    rows = [
        (conv_id, 3 * i - 40, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    ids = make_df(spark, "conv_id bigint", zip(conversations))
    with settings(spark, FORCE_SHUFFLE_CONF):
        nodes = with_end_digests(
            build_prefix_trie(make_df(spark, TURNS_SCHEMA, rows), ids, block_turns)
        )
        assert collect_rows(nodes, *NODE_COLUMNS) == reference_trie_rows(conversations)


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(spark):
    long_text = "word " * 400_000
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, -9, "", ""),
        (2, 2**62, "user", long_text),
        (None, 0, "a", "b"),
    ]
    rows += [(3, 1, "user", "twice")] * 2 + [
        (conv_id, 0, "user", text) for conv_id, text in zip([4, 4, 5, 5], "xyyx")
    ]
    extra_columns = [
        F.lit("extra").alias(name)
        for name in ("node", "depth", "words", "digest", "rank", "a.b")
    ]
    trie = build_prefix_trie(
        make_df(spark, TURNS_SCHEMA, rows).select("*", *extra_columns)
    )
    long_turns = [("", ""), ("user", long_text)]
    tied_turns = [("user", "x"), ("user", "y")]
    expected = reference_trie_rows(
        {
            1: long_turns,
            2: long_turns,
            3: [("user", "twice")] * 2,
            4: tied_turns,
            5: tied_turns,
        }
    )
    assert collect_rows(with_end_digests(trie), *NODE_COLUMNS) == expected
    terminal_nodes = trie.ends.withColumnRenamed("conv_id", "member").join(
        trie.nodes, "node"
    )
    assert collect_rows(terminal_nodes, "member", "conv_id", "depth") == [
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 2),
        (4, 4, 2),
        (5, 4, 2),
    ]


def test_empty_input_has_no_root_node(spark):
    assert (
        with_end_digests(build_prefix_trie(make_df(spark, TURNS_SCHEMA, []))).count()
        == 0
    )
