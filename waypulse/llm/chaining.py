"""Collinear chaining of seeds shared by two texts, and word-level alignment along a chain."""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise, product
from typing import NamedTuple

import numpy as np

# A word's position in a text and in its source.
Anchor = tuple[int, int]

# X-drop threshold: stop extending once the score falls this many edits below the best so far.
_MAX_EDITS_WITHOUT_GAIN = 3
# Prevents floating-point error from rejecting a passage exactly at the identity threshold.
_ROUNDING_TOLERANCE = 1e-6


class Alignment(NamedTuple):
    """A word range in a text aligned to a range in its source using ``edits`` edits. End positions are exclusive."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


def find_collinear_chains(
    anchors: Sequence[Anchor], max_gap: int
) -> Iterator[list[Anchor]]:
    """Yield chains of anchors that increase in both texts, best first, using each text position at most once.

    Each anchor scores ``2 * max_gap``, and each word between two anchors, in either text, costs 1. The cost separates
    into one term per anchor, so the best predecessor is a prefix maximum over source positions, kept in a Fenwick tree.
    """
    anchors = sorted(set(anchors), key=lambda anchor: (anchor[0], -anchor[1]))
    y_ranks = {y: rank for rank, y in enumerate(sorted({y for _, y in anchors}), 1)}
    tree = [(0, -1)] * (len(y_ranks) + 1)
    scores = []
    predecessors = []
    for idx, (x, y) in enumerate(anchors):
        best, node = (x + y, -1), y_ranks[y] - 1
        while node:
            best = max(best, tree[node])
            node &= node - 1
        scores.append(best[0] - (x + y) + 2 * max_gap)
        predecessors.append(best[1])
        entry = (scores[-1] + x + y, idx)
        node = y_ranks[y]
        while node < len(tree) and tree[node] < entry:
            tree[node] = entry
            node += node & -node

    used_positions = set()
    for idx in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while idx >= 0 and anchors[idx][0] not in used_positions:
            if chain and sum(chain[-1]) - sum(anchors[idx]) > 2 * max_gap:
                break
            chain.append(anchors[idx])
            used_positions.add(anchors[idx][0])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def allowed_edits(length: int, identity: float) -> int:
    """Return the maximum number of edits in ``length`` words that still meets the ``identity`` threshold."""
    return int(length * (1 - identity) + _ROUNDING_TOLERANCE)


def align_chain(
    words: Sequence,
    source: Sequence,
    chain: Sequence[Anchor],
    min_words: int,
    identity: float,
    max_gap_edits: int,
) -> Iterator[Alignment]:
    """Yield alignments along a chain that span at least ``min_words`` and meet the ``identity`` threshold.

    Each is extended in both directions to its best score or, if still too short, as far as ``identity`` allows.
    A chain that does not qualify, or has over ``max_gap_edits`` edits between two anchors, is split at its worst gap.
    """
    if chain[-1][0] - chain[0][0] + 1 < min_words and not _shares_enough_words(
        words, source, min_words, identity
    ):
        return
    gap_edits = [
        edit_distance(words[x:next_x], source[y:next_y])
        for (x, y), (next_x, next_y) in pairwise(chain)
    ]
    cumulative_edits = list(accumulate(gap_edits, initial=0))
    segments = [(0, len(chain) - 1)]
    while segments:
        first, last = segments.pop()
        worst_gap = max(range(first, last), key=gap_edits.__getitem__, default=None)
        if worst_gap is None or gap_edits[worst_gap] <= max_gap_edits:
            start, source_start, left_edits = _extend_alignment(
                words, source, chain[first], -1, identity
            )
            end, source_end, right_edits = _extend_alignment(
                words, source, chain[last], 1, identity
            )
            inner_edits = cumulative_edits[last] - cumulative_edits[first]
            result = Alignment(
                start,
                end,
                source_start,
                source_end,
                left_edits + inner_edits + right_edits,
            )
            if end - start < min_words or result.edits > allowed_edits(
                end - start, identity
            ):
                result = _find_best_alignment(
                    words,
                    source,
                    chain[first],
                    chain[last],
                    inner_edits,
                    min_words,
                    identity,
                )
            if result:
                yield result
                continue
        if worst_gap is not None and gap_edits[worst_gap]:
            segments += [(first, worst_gap), (worst_gap + 1, last)]


def edit_distance(words: Sequence, source: Sequence) -> int:
    """Compute the word-level Levenshtein distance using the bit-parallel algorithm of Myers (1999)."""
    if words == source:
        return 0
    position_masks = _build_position_masks(words)
    full_mask = (1 << len(words)) - 1
    vert_pos, vert_neg = full_mask, 0
    for word in source:
        match_mask = position_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(source) + vert_pos.bit_count() - vert_neg.bit_count()


def _extend_alignment(
    words: Sequence, source: Sequence, anchor: Anchor, step: int, identity: float
) -> tuple[int, int, int]:
    """Extend from ``anchor`` in direction ``step``, returning the best end position in each text and the edit count.

    For each edit count, every diagonal is advanced while its words match. Each word scores ``1 - identity`` and each
    edit costs 1, so an extension never falls below the ``identity`` threshold.
    """
    x, y = anchor
    remaining, source_remaining = (
        (len(words) - x, len(source) - y) if step > 0 else (x, y)
    )
    start = x + min(step, 0)
    source_start = y + min(step, 0)
    best, wavefront, edits = (0.0, 0, 0, 0), {0: 0}, 0
    while wavefront:
        next_wavefront = {}
        for diagonal, offset in wavefront.items():
            limit = min(remaining, source_remaining - diagonal)
            while (
                offset < limit
                and words[start + step * offset]
                == source[source_start + step * (offset + diagonal)]
            ):
                offset += 1
            score = offset * (1 - identity) - edits
            if offset <= limit and score > best[0] - _MAX_EDITS_WITHOUT_GAIN:
                best = max(best, (score, offset, diagonal, edits))
                for neighbour, reach in (
                    (diagonal, offset + 1),
                    (diagonal - 1, offset + 1),
                    (diagonal + 1, offset),
                ):
                    next_wavefront[neighbour] = max(
                        next_wavefront.get(neighbour, 0), reach
                    )
        wavefront, edits = next_wavefront, edits + 1
    _, offset, diagonal, edits = best
    return x + step * offset, y + step * (offset + diagonal), edits


def _shares_enough_words(
    words: Sequence, source: Sequence, min_words: int, identity: float
) -> bool:
    """Check that the source has an ``identity`` fraction of some span of ``min_words`` or more, and enough in order."""
    if _longest_covered_span(words, source, identity) < min_words:
        return False
    # Compute the longest common subsequence using the bit-parallel algorithm of Crochemore et al. (2001).
    position_masks = _build_position_masks(words)
    full_mask = (1 << len(words)) - 1
    unmatched = full_mask
    for word in source:
        matched = unmatched & position_masks.get(word, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(words) - unmatched.bit_count() >= min_words - allowed_edits(
        min_words, identity
    )


def _longest_covered_span(words: Sequence, source: Sequence, identity: float) -> int:
    """Return the length of the longest span with both end words and an ``identity`` fraction of words in the source."""
    source_vocab = set(source)
    positions = np.flatnonzero([word in source_vocab for word in words])
    surplus = np.arange(len(positions)) - identity * positions
    # The first position with a low enough surplus is always a new running minimum, so binary search applies.
    starts = np.searchsorted(
        -np.minimum.accumulate(surplus), -(surplus + 1 - identity + _ROUNDING_TOLERANCE)
    )
    return int((positions - positions[starts]).max(initial=-1)) + 1


def _build_position_masks(words: Sequence) -> dict:
    """Map each word to a bitmask of the positions where it occurs."""
    masks = {}
    for position, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << position
    return masks


def _find_best_alignment(
    words: Sequence,
    source: Sequence,
    first: Anchor,
    last: Anchor,
    inner_edits: int,
    min_words: int,
    identity: float,
) -> Alignment | None:
    """Return the valid alignment through both anchors that ends on matches and has the most unedited words, if any."""
    max_length = min(
        _longest_covered_span(words, source, identity),
        last[0] - first[0] + 2 * min_words,
    )
    if max_length < min_words:
        return None
    budget = allowed_edits(max_length, identity) - inner_edits
    starts = _iter_extensions(words, source, first, -1, budget)
    ends = _iter_extensions(words, source, last, 1, budget)
    candidates = (
        Alignment(
            start, end, source_start, source_end, left_edits + inner_edits + right_edits
        )
        for (start, source_start, left_edits), (
            end,
            source_end,
            right_edits,
        ) in product(starts, ends)
        if end - start >= min_words
        and left_edits + inner_edits + right_edits
        <= allowed_edits(end - start, identity)
    )
    return max(
        candidates, key=lambda c: (c.end - c.start - c.edits, -c.edits), default=None
    )


def _iter_extensions(
    words: Sequence, source: Sequence, anchor: Anchor, step: int, max_edits: int
) -> Iterator[tuple]:
    """Like :func:`_extend_alignment`, but yield the furthest matching endpoint per edit count up to ``max_edits``."""
    x, y = anchor
    tail, source_tail = (
        (words[x:], source[y:]) if step > 0 else (words[:x][::-1], source[:y][::-1])
    )
    # Pad the texts with two distinct sentinels that never match, to avoid bounds checks.
    tail = [*tail, *[None] * (max_edits + 1)]
    source_tail = [*source_tail, *[...] * (max_edits + 1)]
    wavefront, max_offset = [0], -1
    for edits in range(max_edits + 1):
        best = (0, 0)
        for diagonal, offset in enumerate(wavefront, -edits):
            if tail[offset] == source_tail[offset + diagonal]:
                while tail[offset] == source_tail[offset + diagonal]:
                    offset += 1
                wavefront[diagonal + edits], best = offset, max(
                    best, (offset, diagonal)
                )
        if best[0] > max_offset:
            max_offset = best[0]
            yield x + step * max_offset, y + step * sum(best), edits
        next_offsets = [offset + 1 for offset in wavefront]
        wavefront = list(
            map(max, [*next_offsets, 0, 0], [0, *next_offsets, 0], [0, 0, *wavefront])
        )
