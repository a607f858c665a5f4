"""Generate an adaptive seed at every word position in a corpus and match it to an earlier occurrence.

A seed starts as a short n-gram and is extended until a random match is unlikely for the corpus size (Kielbasa et al.,
2011). A shared seed therefore almost always indicates a common origin, regardless of vocabulary size or document
count. Extensions skip some positions (spaced seeds), so edits at those positions do not break the match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.llm.arrays import (
    hash_ngrams,
    offsets_to_segment_ids,
    release_memory,
    run_bounds,
    mix64,
    slice_text_batches,
    hash_words,
)
from waypulse.llm.blocks import BLOCKS_SCHEMA, Exchange
from waypulse.workspace import get_shuffle_partitions

# Anchor kinds: a seed match, a full-window match, or a seed that already occurred in the same document.
SEED, WINDOW, REPEAT = range(3)
SEEDS_PER_BUCKET = 2**19
# A seed is hot if it fills at least a quarter of a bucket and occurs at least this many times.
MIN_HOT_SEED_COUNT = 1000
# Maximum number of hot seeds to broadcast (24 bytes each). Any seed left out is under a millionth of all occurrences.
MAX_HOT_SEEDS = 2_000_000

# Number of hash classes for word counts. Collisions somewhat overestimate the frequency of rare words.
_WORD_CLASSES = 2**14
# Bound a seed's false-match probability to 2**-bits, for coincidental words and truncated-hash collisions respectively.
_CHANCE_BITS = 10
_COLLISION_BITS = 13
_WINDOW_BITS = 24
_SAMPLES_PER_HOT_SEED = 32
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_KEY, _TAG, _DOC_ID, _POSITION = range(4)


@dataclass(frozen=True, eq=False)
class Seeding:
    """Generates and matches seeds spanning ``least_words`` to ``window_words`` words, based on ``word_counts``."""

    least_words: int
    window_words: int
    word_counts: np.ndarray
    buckets: int

    @classmethod
    def of_corpus(
        cls, docs: DataFrame, least_words: int, window_words: int
    ) -> "Seeding":
        """Build a ``Seeding`` from the word counts of ``docs``."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(_WORD_CLASSES, np.int64)
            for batch in slice_text_batches(batches):
                counts += np.bincount(
                    _word_classes(hash_words(batch["text"])[0]), minlength=_WORD_CLASSES
                )
            yield pa.record_batch(
                {"class": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        totals = (
            docs.mapInArrow(count_words, "class long, count long")
            .groupBy("class")
            .sum("count")
            .toArrow()
        )
        counts = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), _WORD_CLASSES)
        num_buckets = max(
            get_shuffle_partitions(docs), int(counts.sum()) // SEEDS_PER_BUCKET
        )
        return cls(least_words, window_words, counts, num_buckets)

    @property
    def anchors(self) -> Exchange:
        """The exchange for ``(doc_id, source, x, y - x, kind)`` rows, where word ``x`` matches source word ``y``."""
        return Exchange(self.buckets, 5)

    @property
    def short_share(self) -> float:
        """The expected fraction of seeds that need no extension, assuming words are independent."""
        total = max(self.word_counts.sum(), 1)
        bits = np.log2(total / np.maximum(self.word_counts, 1)).round().astype(int)
        probabilities = reduce(
            np.convolve,
            [np.bincount(bits, self.word_counts / total)] * self.least_words,
        )
        return float(probabilities[math.ceil(math.log2(total) + _CHANCE_BITS) :].sum())

    def match(self, docs: DataFrame) -> DataFrame:
        """Return blocks with an anchor for each seed that also occurs in an earlier document.

        Each anchor points to the first document containing the seed's full window, falling back to the first containing
        the seed. The number of matches is thus linear, not quadratic, in the number of documents sharing a passage.
        """
        exchange = Exchange(self.buckets, 4, is_hash=True)
        return exchange.receive(
            self.send(docs, exchange),
            lambda bucket: self.anchors.send(_find_anchors(bucket)),
            BLOCKS_SCHEMA,
        )

    def send(self, docs: DataFrame, exchange: Exchange) -> DataFrame:
        """Return all seeds as blocks, salting hot keys to avoid bucket skew even if every document shares a seed."""
        hot_seeds = docs.sparkSession.sparkContext.broadcast(self._crowds(docs))

        def emit_seed_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            release_memory()
            for batch in slice_text_batches(batches):
                yield from exchange.send(
                    _spread_hot_seeds(self._seeds(batch), hot_seeds.value)
                ).to_batches()

        return docs.mapInArrow(emit_seed_blocks, BLOCKS_SCHEMA)

    def _seeds(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return one row per seed: key, hash of the window starting there (0 if none), document id and position."""
        words, offsets = hash_words(batch["text"])
        doc_idx = offsets_to_segment_ids(offsets)
        total = max(self.word_counts.sum(), 1)
        remaining_words = offsets[1:][doc_idx] - np.arange(len(words))
        surprisal = np.log2(total / np.maximum(self.word_counts, 1)).astype(np.float32)[
            _word_classes(words)
        ]
        keys = hash_ngrams(words, self.least_words)
        bits_needed = (
            math.log2(total)
            + _CHANCE_BITS
            - sum(surprisal[i : i + len(keys)] for i in range(self.least_words))
        )
        in_bounds = remaining_words[: len(keys)] >= self.least_words
        to_extend = np.flatnonzero(in_bounds & (bits_needed > 0))
        period = self.least_words + 1
        for offset in (
            offset
            for offset in range(period, self.window_words)
            if (offset + 1) % period
        ):
            in_bounds[to_extend] = remaining_words[to_extend] > offset
            to_extend = to_extend[in_bounds[to_extend]]
            keys[to_extend] = mix64(keys[to_extend] + words[to_extend + offset])
            bits_needed[to_extend] -= surprisal[to_extend + offset]
            to_extend = to_extend[bits_needed[to_extend] > 0]

        starts = np.flatnonzero(in_bounds)
        unused_bits = np.uint64(max(64 - round(math.log2(total)) - _COLLISION_BITS, 0))
        windows = _rolling_hashes(words, self.window_words) >> np.uint64(
            64 - _WINDOW_BITS
        )
        windows = np.where(
            remaining_words >= self.window_words, np.maximum(windows, 1), 0
        )
        hashes = (
            column[starts].view(np.int64)
            for column in (keys >> unused_bits << unused_bits, windows)
        )
        return np.column_stack(
            (
                *hashes,
                batch["doc_id"].to_numpy()[doc_idx[starts]],
                starts - offsets[doc_idx[starts]],
            )
        )

    def _crowds(self, docs: DataFrame) -> np.ndarray:
        """Return the hot seed keys and seed-window keys, sorted, each with its first occurrence in a sample."""

        def emit_seed_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for seeds in map(self._seeds, slice_text_batches(batches)):
                rows = np.concatenate((seeds, _key_by_window(seeds)))
                yield pa.record_batch(
                    {
                        "key": rows[:, _KEY],
                        "doc_id": rows[:, _DOC_ID],
                        "x": rows[:, _POSITION],
                    }
                )

        hot_threshold = max(
            int(self.word_counts.sum()) // self.buckets // 4, MIN_HOT_SEED_COUNT
        )
        sample = docs.filter(
            F.pmod(F.xxhash64("doc_id"), max(hot_threshold // _SAMPLES_PER_HOT_SEED, 1))
            == 0
        )
        seeds = sample.mapInArrow(emit_seed_keys, "key long, doc_id long, x long")
        counts = seeds.groupBy("key").agg(
            F.count("*").alias("count"), F.min(F.struct("doc_id", "x")).alias("first")
        )
        top_keys = counts.filter(F.col("count") >= _SAMPLES_PER_HOT_SEED).orderBy(
            F.desc("count"), "key"
        )
        hot_seeds = (
            top_keys.limit(MAX_HOT_SEEDS)
            .select("key", "first.*")
            .toArrow()
            .sort_by("key")
        )
        return np.array([column.to_numpy() for column in hot_seeds.columns]).T


def _word_classes(words: np.ndarray) -> np.ndarray:
    return words.view(np.int64) & (_WORD_CLASSES - 1)


def _rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of the ``length`` words starting at each position, using prefix sums."""
    powers, inverses = (
        np.cumprod(np.full(len(words), pow(_HASH_MULTIPLIER, sign, 2**64), np.uint64))
        for sign in (1, -1)
    )
    prefix_sums = np.pad(np.cumsum(words * powers), (1, length - 1))
    return mix64((prefix_sums[length:] - prefix_sums[:-length]) * inverses)


def _key_by_window(seeds: np.ndarray) -> np.ndarray:
    """Return the seeds that have a full window, rekeyed by the combined seed and window hash."""
    keyed = seeds[seeds[:, _TAG] != 0]
    hashes = keyed.view(np.uint64)
    hashes[:, _KEY] = mix64(mix64(hashes[:, _KEY]) + hashes[:, _TAG])
    keyed[:, _TAG] = 0
    return keyed


def _spread_hot_seeds(seeds: np.ndarray, hot_seeds: np.ndarray) -> np.ndarray:
    """Salt hot seed keys to avoid bucket skew.

    Their windows are keyed separately. Each hot key has one reference occurrence, which is the only match that later
    documents need, so their keys are salted per batch and the reference is replicated under each salted key. Only the
    few occurrences up to and including the reference document keep the original key.
    """

    def lookup_hot_keys(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hot_idx = np.searchsorted(hot_seeds[:, 0], rows[:, _KEY]).clip(
            max=len(hot_seeds) - 1
        )
        return hot_idx, hot_seeds[:, 0].take(hot_idx) == rows[:, _KEY]

    if not len(hot_seeds) or not (is_hot_seed := lookup_hot_keys(seeds)[1]).any():
        return seeds
    hot_rows = np.concatenate((seeds[is_hot_seed], _key_by_window(seeds[is_hot_seed])))
    hot_rows[:, _TAG] = 0
    hot_idx, has_hot_key = lookup_hot_keys(hot_rows)
    needs_salt = has_hot_key & (hot_rows[:, _DOC_ID] > hot_seeds[hot_idx, 1])
    salt = mix64(seeds[:1, _DOC_ID].view(np.uint64))
    hot_rows[needs_salt, _KEY] = mix64(
        hot_rows[needs_salt, _KEY].view(np.uint64) + salt
    ).view(np.int64)
    keys, first_idx = np.unique(hot_rows[needs_salt, _KEY], return_index=True)
    references = np.column_stack(
        (keys, np.zeros_like(keys), hot_seeds[hot_idx[needs_salt][first_idx], 1:])
    )
    return np.concatenate((seeds[~is_hot_seed], hot_rows, references))


def _find_anchors(seeds: np.ndarray) -> np.ndarray:
    order = np.argsort(seeds[:, _KEY])
    same_key = np.diff(seeds[:, _KEY].take(order)) == 0
    keys, windows, doc_ids, positions = seeds.take(
        order[np.r_[same_key, False] | np.r_[False, same_key]], 0
    ).T.copy()
    group = offsets_to_segment_ids(run_bounds(keys))
    sort_key = np.unique(doc_ids, return_inverse=True)[1] << 32 | positions
    by_seed = np.argsort(group << 32 | np.argsort(np.argsort(sort_key)))
    by_window = by_seed[
        np.argsort((group << _WINDOW_BITS) + windows[by_seed], kind="stable")
    ]

    def find_sources(order: np.ndarray, group_keys: np.ndarray) -> np.ndarray:
        """Match each document's occurrences round-robin to the group's first document, so repetitive texts align."""
        is_first = np.r_[True, np.diff(group_keys[order]) != 0][: len(order)]
        bounds = run_bounds(
            np.cumsum(
                is_first | np.r_[True, np.diff(doc_ids[order]) != 0][: len(order)]
            )
        )
        run_ids = offsets_to_segment_ids(bounds)
        first_run = run_ids[is_first][np.cumsum(is_first) - 1]
        sources = np.empty_like(order)
        sources[order] = order[
            bounds[first_run]
            + (np.arange(len(order)) - bounds[run_ids]) % np.diff(bounds)[first_run]
        ]
        return sources

    window_source = find_sources(by_window, (group << _WINDOW_BITS) + windows)
    is_window_match = (windows != 0) & (doc_ids[window_source] < doc_ids)
    source = np.where(is_window_match, window_source, find_sources(by_seed, group))
    kinds = np.full(len(keys), SEED)
    kinds[by_seed[1:][(np.diff(group) == 0) & (np.diff(doc_ids[by_seed]) == 0)]] = (
        REPEAT
    )
    kinds[is_window_match] = WINDOW
    matched = np.flatnonzero(doc_ids[source] < doc_ids)
    matched = matched[np.argsort(doc_ids[matched])]
    return np.column_stack(
        (doc_ids, doc_ids[source], positions, positions[source] - positions, kinds)
    )[matched]
