"""The trie of conversations that begin alike, and the words that a shared prefix saves, by hashing blocks of turns.

1. A turn becomes a digest and a count of words where it lies. No text is shuffled.
2. A conversation is cut into blocks of a few turns, and each block gets the digest of all turns up to its end.
3. Conversations are grouped by those digests, at all depths at once.
4. A block that is the only way on from its parent is one unbranched run of the trie. Only blocks that have siblings
   are refined into single turns, to find where they part.

A node belongs to its smallest member, so a conversation owns the last few nodes of its path. A subtree is thus what its
members own, less what its owner has above it. A second grouping sums that, with no pass per level.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.llm.documents import limit_arrow_batches, store
from waypulse.llm.groups import with_group_totals, with_rank, with_running_totals
from waypulse.llm.rowwise import arrow_schema, batches_of

# A longer conversation is sorted in parts of about this many turns.
TURNS_PER_SORT = 4096
IDS_PER_PIECE = 65_536

_WORD = r"[^\x20\x09-\x0D]+"
_NODE = "struct<high: long, low: long>"


class PrefixTrie(NamedTuple):
    """The ``nodes``, each with its digest in ``node``, and ``ends``: the ``node`` at which each ``conv_id`` ends."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 4
) -> PrefixTrie:
    """A node for each distinct sequence of first ``(role, text)`` turns, from the root of ``depth`` 0.

    A node's members are the ``n_convs`` conversations that start with it. The smallest is its ``conv_id``, in which
    its text is turn number ``depth``; ``parent_conv_id`` is that of its parent. It has ``n_children``, and ``n_leaves``
    in its subtree. ``saved_tokens`` are the words that the subtree's nodes spare all their members but one.

    Turns are ordered by ``turn``, null first. Rows that tie or repeat all count, in the order of their digests. A null
    role or text is empty, and texts of any length count whole. Rows without a ``conv_id`` are left out. The ids in
    ``conversations`` are members even if they have no turn. No conversations give no nodes. Other columns are ignored.
    """
    if block_turns < 1:
        raise ValueError("a block must have at least one turn")
    blocks = store(_blocks(_digested(turns, conversations), block_turns))
    members = {"conv_id": F.min("conv_id"), "n_convs": F.sum("n_convs")}
    runs = store(_runs(blocks.withColumn("n_convs", F.lit(1)), members))

    children = runs.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    saving = F.expr(
        "(n_convs - 1) * aggregate(steps.words, 0L, (total, words) -> total + words)"
    )
    linked = _with_parents(runs).join(children, "node", "left").fillna(0, "n_children")
    runs = store(linked.withColumn("saving", saving))

    owned = runs.groupBy("conv_id").agg(
        F.sum("saving").alias("saved"), F.expr("count_if(n_children = 0) AS n_leaves")
    )
    below = _runs(
        store(_to_every_block(blocks, owned)),
        {"saved": F.sum("saved"), "n_leaves": F.sum("n_leaves")},
    )
    placed = with_running_totals(
        runs, "conv_id", _part(), "depth", F.sum, saved_above=F.col("saving")
    )
    nodes = _nodes(placed.join(below.select("node", "saved", "n_leaves"), "node"))
    last_node = F.struct(
        *(F.max_by(f"node.{half}", "depth").alias(half) for half in ("high", "low"))
    )
    return PrefixTrie(nodes, blocks.groupBy("conv_id").agg(last_node.alias("node")))


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """The nodes with ``ends_sha256``: the hash of the ids that end there, in rising order and joined by commas.

    Ids are sorted and joined in parallel, in bounded pieces. Only the hash itself, which cannot be split, sees all of a
    node's pieces, one after the other.
    """
    schema = f"node {_NODE}, ends_sha256 string"
    result_schema = arrow_schema(schema)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["piece"].to_pylist())
        )
        for node, pieces in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(pieces)[1])
            for _, piece in pieces:
                digest.update(b"," + piece)
            yield node, digest.hexdigest()

    limit_arrow_batches(trie.ends.sparkSession)
    ordered = trie.ends.repartitionByRange("node", "conv_id").sortWithinPartitions(
        "node", "conv_id"
    )
    cut = ordered.withColumn(
        "number", F.expr(f"monotonically_increasing_id() div {IDS_PER_PIECE}")
    )
    listed = cut.groupBy("node", "number").agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids")
    )
    pieces = listed.selectExpr(
        "node", "ids[0] AS first", "binary(array_join(ids, ',')) AS piece"
    )
    in_order = pieces.repartition("node").sortWithinPartitions("node", "first")
    hashed = in_order.mapInArrow(
        lambda batches: batches_of(digests(batches), result_schema), schema
    )
    return trie.nodes.join(hashed, "node", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _digested(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``(conv_id, depth, high, low, words)`` for each turn, and at depth 0 for each conversation's start.

    ``high`` and ``low`` hash a turn together with its depth, so their exclusive or over a prefix is a digest of it.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    digest = F.unhex(
        F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)
    ).alias("digest")
    words = F.regexp_count(text, F.lit(_WORD)).alias("words")
    narrow = store(
        turns.select(F.col("conv_id").cast("long"), "turn", digest, words).dropna(
            subset="conv_id"
        )
    )
    part = F.coalesce(F.floor(F.col("turn") / TURNS_PER_SORT), F.lit(-(2**63)))
    hashed = with_rank(
        narrow, ["conv_id"], part, ["turn", "digest"], "rank"
    ).selectExpr(
        "conv_id",
        "rank + 1 AS depth",
        "xxhash64(rank, substring(digest, 1, 16)) AS high",
        "xxhash64(rank, substring(digest, 17, 16)) AS low",
        "words",
    )
    ids = narrow.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).dropna())
    return store(
        hashed.union(ids.distinct().selectExpr("conv_id", "0L", "0L", "0L", "0"))
    )


def _blocks(digested: DataFrame, block_turns: int) -> DataFrame:
    """``(conv_id, node, parent, depth, steps)``: the turns from ``depth`` on that lead from ``parent`` to ``node``.

    The root is a block of its own, without a parent.
    """
    halves = {"high_before": F.col("high"), "low_before": F.col("low")}
    chained = with_running_totals(
        digested, "conv_id", _part(), "depth", F.bit_xor, **halves
    )
    step = F.expr(
        """named_struct(
            'depth', depth,
            'words', words,
            'node', named_struct('high', high_before ^ high, 'low', low_before ^ low),
            'parent', if(depth = 0, NULL, named_struct('high', high_before, 'low', low_before)))"""
    )
    grouped = chained.groupBy(
        "conv_id", F.expr(f"(depth + {block_turns - 1}) div {block_turns}")
    )
    return grouped.agg(F.sort_array(F.collect_list(step)).alias("steps")).selectExpr(
        "conv_id",
        "element_at(steps, -1).node AS node",
        "steps[0].parent AS parent",
        "steps[0].depth AS depth",
        "transform(steps, step -> named_struct('node', step.node, 'words', step.words)) AS steps",
    )


def _runs(blocks: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """The trie as unbranched runs of ``steps``, each with ``totals`` over its members, taken in two stages."""
    aggregates = [total.alias(name) for name, total in totals.items()]
    shape = ["node", "parent", "depth", "steps"]
    distinct = store(blocks.groupBy(*shape).agg(*aggregates))
    # The least halves are those of one node only if it has no siblings, and no others are used.
    least = F.struct(
        F.min("node.high").alias("high"), F.min("node.low").alias("low")
    ).alias("node")
    alone = (
        distinct.groupBy("parent")
        .agg(F.count("*").alias("ways_on"), least)
        .filter("ways_on = 1")
        .drop("parent")
    )
    marked = distinct.join(alone, "node", "left")
    single_turns = (
        marked.filter("ways_on IS NULL")
        .select("*", F.posexplode("steps").alias("turn", "step"))
        .selectExpr(
            "step.node",
            "coalesce(get(steps, turn - 1).node, parent) AS parent",
            "depth + turn AS depth",
            "array(step) AS steps",
            *totals,
        )
    )
    return (
        marked.filter("ways_on = 1")
        .drop("ways_on")
        .unionByName(single_turns.groupBy(*shape).agg(*aggregates))
    )


def _with_parents(runs: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``. A node may have most runs as its children, so it joins them as a row of their group."""
    forks = runs.filter("n_convs > 1").selectExpr("node AS parent", "conv_id")
    families = runs.filter("depth > 0").unionByName(forks, allowMissingColumns=True)
    children = with_group_totals(
        families, "parent", parent_conv_id=F.min("conv_id")
    ).filter("node IS NOT NULL")
    return children.unionByName(runs.filter("depth = 0"), allowMissingColumns=True)


def _to_every_block(blocks: DataFrame, per_conversation: DataFrame) -> DataFrame:
    """Join by the parts of a conversation, so that the blocks of a long one do not meet in one task."""
    parted = blocks.withColumn("part", _part())
    repeated = (
        parted.select("conv_id", "part").distinct().join(per_conversation, "conv_id")
    )
    return parted.join(repeated, ["conv_id", "part"], "left").drop("part").fillna(0)


def _nodes(runs: DataFrame) -> DataFrame:
    return runs.select("*", F.posexplode("steps").alias("turn", "step")).selectExpr(
        "conv_id",
        "depth + turn AS depth",
        "if(turn = 0, parent_conv_id, conv_id) AS parent_conv_id",
        "n_convs",
        "if(turn = size(steps) - 1, n_children, 1) AS n_children",
        "n_leaves",
        """saved - saved_above
            - (n_convs - 1) * aggregate(slice(steps.words, 1, turn), 0L, (total, words) -> total + words)
            AS saved_tokens""",
        "step.words",
        "step.node",
    )


def _part() -> Column:
    return F.expr(f"depth div {TURNS_PER_SORT}")
