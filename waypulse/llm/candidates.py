"""From matched seeds to the chains that are worth aligning.

A seed leads to its first document, which may hold just a fragment of a passage. The passage's documents then all pass
from one fragment's document to another at the same place. Each is also anchored to the first that makes that junction.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.llm.arrays import owners_of, run_bounds
from waypulse.llm.chaining import Anchor, allowed_edits, collinear_chains
from waypulse.llm.documents import store
from waypulse.llm.groups import with_group_totals
from waypulse.llm.rowwise import arrow_schema, batches_of
from waypulse.llm.seeds import REPEAT, WINDOW, Seeding

# Inside a run of equal words, anchors this far apart are chained as all of them would be.
_ANCHOR_SPACING = 8
# Junctions are compared by cells of this many words, and of this shift between their two sources. Of this many grids,
# one has no border between two junctions that lie within a third of a cell in both.
_JUNCTION_WORDS = 96
_JUNCTION_SHIFT = 24
_GRIDS = 3
# A chain, or with the last three columns a junction.
_FINDS = "doc_id long, source_doc_id long, xs array<long>, ys array<long>, next_source long, shift long, span long"


@dataclass(frozen=True)
class PassageSearch:
    """Find passages of ``min_words`` or more, of whose words ``identity`` or more need no edit.

    A passage ends at a stretch between two seeds that needs over ``max_gap_edits`` edits, and at most ``max_gap`` words
    beyond its outermost seeds.
    """

    min_words: int = 50
    identity: float = 0.8
    max_gap: int = 64
    max_gap_edits: int = 16
    # The length of the longest seeds that every passage shares with its source.
    seed_words: int = field(init=False)

    def __post_init__(self) -> None:
        if not 0 < self.identity <= 1 or min(self.min_words, self.max_gap) < 1:
            raise ValueError(
                "identity must lie in (0, 1], and the sizes of passages and gaps be positive"
            )
        lengths = (
            words
            for words in range(1, self.min_words + 1)
            if self.intact_seeds(words) > 0
        )
        object.__setattr__(self, "seed_words", max(lengths, default=1))

    @property
    def reach(self) -> int:
        """How many words from its last anchor on a passage may take in: at least that anchor's whole window."""
        return max(self.seed_words + self.max_gap, self.min_words)

    def intact_seeds(self, words: int) -> int:
        """How many seeds of this length every passage shares with its source, as an edit spoils at most ``words``."""
        lengths = range(self.min_words, 2 * self.min_words)
        return min(
            length - words + 1 - words * allowed_edits(length, self.identity)
            for length in lengths
        )


class _Anchors(NamedTuple):
    """Matched seeds, as columns. ``places`` rise with the document and the position, and keep documents far apart."""

    doc_ids: np.ndarray
    sources: np.ndarray
    xs: np.ndarray
    diagonals: np.ndarray
    kinds: np.ndarray
    places: np.ndarray

    def take(self, which: np.ndarray) -> "_Anchors":
        return _Anchors(*(column[which] for column in self))


class _Chain(NamedTuple):
    """The ends of the runs that a document shares with a ``source``, from word ``start`` to before ``end``."""

    source: int
    anchors: list[Anchor]
    start: int
    end: int
    is_surely_passage: bool


def candidate_chains(texts: DataFrame, search: PassageSearch) -> DataFrame:
    """A stored table of chains: the words ``xs`` of ``doc_id`` seem to be the words ``ys`` of ``source_doc_id``."""
    seeding = Seeding.of_corpus(texts, search.seed_words, search.min_words)
    schema = arrow_schema(_FINDS)
    needed = max(int(search.intact_seeds(search.seed_words) * seeding.short_share), 1)

    def find(records: np.ndarray) -> pa.Table:
        return pa.Table.from_batches(
            batches_of(_finds(records, search, needed), schema), schema
        )

    finds = store(seeding.anchors.receive(seeding.match(texts), find, _FINDS))
    across = store(_across_junctions(finds.filter("span IS NOT NULL")))
    return finds.filter("span IS NULL").select(*across.columns).union(across)


def _finds(records: np.ndarray, search: PassageSearch, needed: int) -> Iterator[tuple]:
    """The chains and junctions of some documents, except those inside what surely are passages already."""
    doc_ids, sources, xs, *rest = records[np.lexsort(records.T[[3, 1, 2, 0]])].T
    stride = xs.max() + 1 + search.reach
    anchors = _Anchors(
        doc_ids, sources, xs, *rest, xs + stride * owners_of(run_bounds(doc_ids))
    )
    is_backed, followed = _backed(
        anchors, needed, search.min_words - search.seed_words, stride
    )
    if not len(followed):
        return
    junctions = _junctions(anchors.take(is_backed & (anchors.kinds != REPEAT)), search)
    for doc_id, chains in _chains_by_document(anchors.take(followed), search):
        covered = bytearray(max(chain.end for chain in chains))
        # Of equal chains, as in a text of one repeated word, those at round places go first and cover the others.
        for chain in sorted(
            chains, key=lambda one: (one.start - one.end, -(one.start & -one.start))
        ):
            if 0 in covered[chain.start : chain.end]:
                yield doc_id, chain.source, *zip(*chain.anchors), None, None, None
                if chain.is_surely_passage:
                    covered[chain.start : chain.end] = b"\1" * (chain.end - chain.start)
        own = slice(
            *(
                np.searchsorted(junctions[:, 0], doc_id, side)
                for side in ("left", "right")
            )
        )
        for _, source, x, y, next_x, *onward in junctions[own].tolist():
            if 0 in covered[x : next_x + search.seed_words]:
                yield doc_id, source, [x], [y], *onward


def _backed(
    anchors: _Anchors, needed: int, width: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Which anchors are backed, and all anchors of the pairs of documents that have one, by pair and diagonal.

    Within a window, a passage shares at least the ``needed`` seeds with its source. So an anchor is backed if it is one
    of that many or, since other documents may have some of them first, one of twice that many of any sources. A common
    phrase is neither.
    """

    def is_among(places: np.ndarray, count: int) -> np.ndarray:
        starts = (
            np.searchsorted(places, places + width, "right") - np.arange(len(places))
            >= count
        )
        return np.convolve(starts, np.ones(count, bool))[: len(places)]

    order = np.lexsort((anchors.sources, anchors.doc_ids))
    paired = anchors.take(order)
    is_backed = is_among(anchors.places, 2 * needed)
    pair = np.cumsum(
        np.r_[0, (np.diff(paired.doc_ids) != 0) | (np.diff(paired.sources) != 0)]
    )
    is_backed[order] |= is_among(paired.xs + stride * pair, needed)
    followed = np.flatnonzero(np.bincount(pair, is_backed[order])[pair])
    return (
        is_backed,
        order[followed[np.lexsort((paired.diagonals[followed], pair[followed]))]],
    )


def _chains_by_document(
    anchors: _Anchors, search: PassageSearch
) -> Iterator[tuple[int, list[_Chain]]]:
    doc_ids, sources, xs, diagonals, kinds, _ = anchors
    goes_on = (
        (np.diff(doc_ids) == 0)
        & (np.diff(sources) == 0)
        & (np.diff(diagonals) == 0)
        & (np.diff(xs) <= 1)
    )
    ends = xs + np.where(kinds == WINDOW, search.min_words, search.seed_words)
    runs = np.cumsum(np.r_[0, ~goes_on])
    furthest = np.maximum.accumulate(ends + runs * ends.max()) - runs * ends.max()
    points = np.column_stack((xs, xs + diagonals, runs, furthest))
    spacing = min(_ANCHOR_SPACING, (search.max_gap + 1) // 2)
    telling = (
        ~(np.r_[False, goes_on] & np.r_[goes_on, False])
        | (xs % spacing == 0)
        | (np.diff(kinds, prepend=0) != 0)
    )
    doc_ids, sources, points = doc_ids[telling], sources[telling], points[telling]
    for start, end in pairwise(run_bounds(doc_ids).tolist()):
        pairs = pairwise((start + run_bounds(sources[start:end])).tolist())
        found = (
            _chains(sources[first], points[first:last], search) for first, last in pairs
        )
        yield doc_ids[start], [chain for chains in found for chain in chains]


def _chains(source: int, points: np.ndarray, search: PassageSearch) -> Iterator[_Chain]:
    """Chain rows of ``(x, y, run, end)``. A chain is surely a passage if every word of its gaps could need an edit.

    In repetitive text, a run may end beyond the chain that turns away from it. It then is a chain of its own as well.
    """
    is_one_run = points[0, 2] == points[-1, 2]
    known = {
        (x, y): rest
        for x, y, *rest in (points[[0, -1]] if is_one_run else points).tolist()
    }
    for chain in (
        [list(known)] if is_one_run else collinear_chains(list(known), search.max_gap)
    ):
        gaps = [
            (one, other)
            for one, other in pairwise(chain)
            if known[one][0] != known[other][0]
        ]
        steps = [sorted((next_x - x, next_y - y)) for (x, y), (next_x, next_y) in gaps]
        edits = [longer - min(shorter, search.seed_words) for shorter, longer in steps]
        start, end = chain[0][0], known[chain[-1]][1]
        is_whole = (
            end - start >= search.min_words
            and max(edits, default=0) <= search.max_gap_edits
        )
        is_sure = is_whole and sum(edits) <= allowed_edits(end - start, search.identity)
        yield _Chain(
            source,
            sorted({chain[0], chain[-1], *(one for gap in gaps for one in gap)}),
            start,
            end,
            is_sure,
        )
        for last, _ in gaps:
            if known[last][1] > end:
                yield _Chain(source, [last], last[0], known[last][1], False)


def _junctions(anchors: _Anchors, search: PassageSearch) -> np.ndarray:
    """``(doc_id, source, x, y, next_x, next_source, shift, span)``, by document, for pairs of anchors that lead apart.

    A pair lies just a ``span`` or more apart: side by side, which survives most edits, or nearly or wholly as far as
    the ends of a passage, which no fragment can hold.
    """
    widest = max(search.min_words - search.seed_words, 1)
    found = []
    for span in {
        1,
        max(widest - allowed_edits(search.min_words, search.identity) + 1, 1),
        widest,
    }:
        later = anchors.take(
            np.searchsorted(anchors.places, anchors.places + span).clip(
                max=len(anchors.xs) - 1
            )
        )
        shifts = later.diagonals - anchors.diagonals
        apart = later.places - anchors.places
        leads_apart = (later.sources != anchors.sources) | (
            abs(shifts) > _JUNCTION_SHIFT // _GRIDS
        )
        at = np.flatnonzero(leads_apart & (span <= apart) & (apart <= search.reach))
        (doc_ids, sources, xs, diagonals, *_), later, shifts = (
            anchors.take(at),
            later.take(at),
            shifts[at],
        )
        kinds = np.column_stack(
            (doc_ids, sources, later.sources, shifts, xs * _GRIDS // _JUNCTION_WORDS)
        )
        rows = (
            doc_ids,
            sources,
            xs,
            xs + diagonals,
            later.xs,
            later.sources,
            shifts,
            np.full(len(at), span),
        )
        found.append(
            np.column_stack(rows)[
                np.r_[True, np.diff(kinds, axis=0).any(axis=1)][: len(at)]
            ]
        )
    found = np.concatenate(found)
    return np.asfortranarray(found[np.argsort(found[:, 0], kind="stable")])


def _across_junctions(junctions: DataFrame) -> DataFrame:
    """A chain of one anchor from each junction to the first document that passes between the same two places."""
    cells = (
        f"floor(({place} + grid * {size // _GRIDS}) / {size})"
        for place, size in (("ys[0]", _JUNCTION_WORDS), ("shift", _JUNCTION_SHIFT))
    )
    keyed = junctions.withColumn(
        "grid", F.explode(F.lit(list(range(_GRIDS))))
    ).selectExpr(
        f"xxhash64(source_doc_id, next_source, span, grid, {', '.join(cells)}) AS junction",
        "doc_id",
        "xs[0] AS x",
        "ys[0] AS y",
    )
    met = with_group_totals(
        keyed,
        "junction",
        first=F.expr("min(named_struct('doc_id', doc_id, 'lead', x - y))"),
    )
    anchored = met.filter("first.doc_id < doc_id AND y + first.lead >= 0").selectExpr(
        "doc_id", "first.doc_id AS source_doc_id", "y + first.lead - x AS diagonal", "x"
    )
    # One anchor is enough for each short stretch of a diagonal.
    stretches = anchored.groupBy(
        "doc_id",
        "source_doc_id",
        "diagonal",
        F.expr(f"x div {_JUNCTION_WORDS // _GRIDS}"),
    )
    single = stretches.agg(F.min("x").alias("x"))
    return single.selectExpr(
        "doc_id", "source_doc_id", "array(x) AS xs", "array(x + diagonal) AS ys"
    )
