"""Tests for near-duplicate detection and connected components against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    FORCE_SHUFFLE_CONF,
    documents,
    generate_words,
    run_reference_sql,
)
from tests.support import assert_same_rows, make_df, collect_rows, settings
from waypulse.llm import near_dedup
from waypulse.llm.components import connected_components
from waypulse.llm.documents import store
from waypulse.llm.near_dedup import find_near_duplicates
from waypulse.llm.prefixes import build_prefix_groups
from waypulse.llm.queries import near_duplicate_groups


def reference_components(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        if len(merged := {roots[src], roots[dst]}) > 1:
            roots = {
                node: min(merged) if root in merged else root
                for node, root in roots.items()
            }
    return roots


def brute_force_near_duplicates(texts):
    words_by_id = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        for doc_id, words in words_by_id.items()
    }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in reference_components(shingles, edges).items()
    )


def test_duplicate_groups_match_reference_sql(spark, data_dir):
    assert_same_rows(
        near_duplicate_groups(spark, data_dir),
        run_reference_sql(data_dir, "near_duplicate_groups"),
    )


@pytest.mark.parametrize("crowded_probes", [8, 1000])
def test_matches_brute_force_near_threshold_with_multi_tile_buckets(
    spark, monkeypatch, crowded_probes
):
    monkeypatch.setattr("waypulse.llm.near_dedup.CROWDED_PROBES", crowded_probes)
    monkeypatch.setattr("waypulse.llm.near_dedup.TILE_DOCUMENTS", 16)
    rng = random.Random(1)
    common_prefix = generate_words("common", 64)
    long_doc = generate_words("long", 60_000)
    texts = [common_prefix + generate_words(i, rng.randint(9, 30)) for i in range(150)]
    texts += [
        generate_words("chain", 400)[start : start + 100] for start in range(0, 300, 12)
    ]
    texts += [generate_words("hot", 200) + [str(i % 70)] for i in range(140)]
    texts += [
        generate_words("just", 44),
        generate_words("just", 34),
        generate_words("not quite", 45),
        generate_words("not quite", 34),
        long_doc,
        long_doc[9000:],
    ]
    texts = [
        *map(" ".join, texts),
        None,
        None,
        "",
        " \t",
        "a b",
        "A\x0b\nB ",
        "a\x1cb",
        "É",
        "é",
    ]
    texts += ["x " * 50, "x " * 5]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs = documents(
        spark, [*texts_by_id.items(), *list(texts_by_id.items())[::7], (None, "a b")]
    ).repartition(5)
    assert collect_rows(find_near_duplicates(docs)) == brute_force_near_duplicates(
        texts_by_id
    )


@pytest.mark.parametrize("percent", [50, 75])
def test_prefix_filtering_has_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    sets = [
        set(rng.sample(range(11), rng.randint(1, 11))) | {100 + doc_id // 2}
        for doc_id in range(300)
    ]
    rows = [
        (doc_id, len(elements), element)
        for doc_id, elements in enumerate(sets)
        for element in elements
    ]
    groups = build_prefix_groups(
        make_df(spark, "doc_id bigint, size bigint, element bigint", rows), percent
    )
    pairs = groups.filter("probe").join(groups.toDF("group", "other", "also"), "group")
    candidate_pairs = {
        frozenset(pair) for pair in collect_rows(pairs, "doc_id", "other")
    }
    similar_pairs = {
        frozenset((a, b))
        for a, b in combinations(range(len(sets)), 2)
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }
    assert len(similar_pairs) > 100 and similar_pairs <= candidate_pairs


def test_templated_pages_produce_few_tile_rows_per_page(spark, monkeypatch):
    def spy_tiles(groups, original_tiles=near_dedup._tiles):
        tile_row_counts.append((tiled_df := original_tiles(groups)).count())
        return tiled_df

    monkeypatch.setattr(near_dedup, "_tiles", spy_tiles)
    template = generate_words("template", 150)
    num_pages = 3000
    tile_row_counts = []
    texts = [template + generate_words(page, 45) for page in range(num_pages)] + [
        template + generate_words(7, 45)[:20] + generate_words("x", 20)
    ]
    duplicates_df = find_near_duplicates(documents(spark, enumerate(texts))).filter(
        "NOT kept"
    )
    assert collect_rows(duplicates_df, "doc_id", "component_id") == [(num_pages, 7)]
    assert sum(tile_row_counts) < 3 * num_pages


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_store_limits_file_count_for_small_table_with_many_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    with settings(
        spark, {**FORCE_SHUFFLE_CONF, "spark.sql.shuffle.partitions": str(4 * cores)}
    ):
        stored_df = store(spark.range(1000).selectExpr("id div 2 AS id").distinct())
    assert len(stored_df.inputFiles()) <= cores and collect_rows(stored_df) == [
        (i,) for i in range(500)
    ]


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(1000), 40)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(1000, 1300))]
    edges += [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(60)]
    roots = reference_components({node for edge in edges for node in edge}, edges)
    with settings(spark, FORCE_SHUFFLE_CONF):
        components_df = connected_components(
            make_df(
                spark,
                "a bigint, b bigint",
                [*edges, *edges[:5], (7777, 7777), (1, None)],
            )
        )
    assert collect_rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
