"""Near-duplicate detection with MinHash LSH: banding, signature filtering, exact Jaccard and connected components.

Documents whose signatures match on a band share a bucket. Connected components need far fewer edges than there are
pairs in a bucket, so buckets are searched in two passes:

1. Compare each document with one leader: the id that is most often the minimum of its buckets. This connects most of
   a near-duplicate cluster of any size in linear time.
2. In buckets that still span several components, compare the documents outside the largest component with the rest.
   If there are many, as with templated pages, apply prefix filtering on their rarest shingles first.

Both passes run in bounded-size tiles that emit only edges that merge components. No candidate pair is missed.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.llm.arrays import (
    hash_ngrams,
    lengths_to_offsets,
    release_memory,
    run_bounds,
    mix64,
    slice_text_batches,
    hash_words,
)
from waypulse.llm.components import connected_components
from waypulse.llm.documents import (
    drop_documents,
    store,
    lookup_texts,
    get_text_versions,
)
from waypulse.llm.groups import with_group_totals
from waypulse.llm.prefixes import build_prefix_groups
from waypulse.operators.keyed import last_per_key
from waypulse.operators.skew import salted_join
from waypulse.workspace import materialize

# Approximate maximum number of documents and shingles on each side of a tile.
TILE_DOCUMENTS = 512
TILE_SHINGLES = 250_000
# With at least this many probes, comparing them with the whole bucket costs more than reading its documents' shingles.
CROWDED_PROBES = 256

_SHINGLES_IN_CACHE = 32_768
_BYTES_PER_MINHASH = 2
_MAX_STD_DEVIATIONS = 5
_TILE_KEY = ["group", "row", "column"]


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for matching documents at a Jaccard similarity of at least ``percent`` over word shingles.

    With the defaults, a pair exactly at the threshold is missed by banding or the signature check less than three
    times in a million. At 80 percent similarity, the false negative rate is below one in a hundred million.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    band_size: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "percent must lie in 1 to 100, and the sizes of shingles and signatures be positive"
            )

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching MinHash values for a pair to qualify for exact comparison."""
        num_hashes = self.bands * self.band_size
        similarity = self.percent / 100
        return num_hashes * similarity - _MAX_STD_DEVIATIONS * math.sqrt(
            num_hashes * similarity * (1 - similarity)
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than ``shingle_words`` words yields one shingle, or none if it is empty.
        """
        word_hashes, offsets = hash_words(texts)
        shingles = hash_ngrams(word_hashes, self.shingle_words)
        return [
            (
                _sorted_unique(shingles[start : end - self.shingle_words + 1])
                if end - start >= self.shingle_words
                else hash_ngrams(word_hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(offsets.tolist())
        ]

    def signatures(self, sets: list[np.ndarray]) -> list[bytes | None]:
        """Return each set's MinHash signature, with 16 bits per multiply-add hash, or None for an empty set."""
        multipliers, increments = np.random.default_rng(self.seed).integers(
            0, 2**64, (2, self.bands * self.band_size), "u8"
        )
        sizes = np.array([len(shingles) for shingles in sets])
        signatures = [None] * len(sets)
        non_empty = np.flatnonzero(sizes)
        for start, end in pairwise(
            run_bounds(np.cumsum(sizes[non_empty]) // _SHINGLES_IN_CACHE)
        ):
            indices = non_empty[start:end]
            shingles, starts = (
                np.concatenate([sets[index] for index in indices]),
                lengths_to_offsets(sizes[indices])[:-1],
            )
            hashes = np.empty_like(shingles)
            minima = np.empty((len(multipliers), len(indices)), np.uint64)
            for multiplier, increment, minima_row in zip(
                multipliers | np.uint64(1), increments, minima
            ):
                np.add(
                    np.multiply(shingles, multiplier, out=hashes), increment, out=hashes
                )
                np.minimum.reduceat(hashes, starts, out=minima_row)
            for index, signature in zip(indices, mix64(minima.T).astype("<u2")):
                signatures[index] = signature.tobytes()
        return signatures


def find_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for every document.

    The smallest id in each component is its ``component_id``, and only that document is marked as ``kept``.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text that is null or has no
    words matches nothing. Rows with a null id are dropped. Rows that share an id are treated as one document, using
    one of their texts. Empty input gives an empty result. Other columns are ignored.
    """
    sketches = materialize(_compute_signatures(get_text_versions(docs), minhash))
    documents = last_per_key(sketches.drop("signature"), ["doc_id"], ["version"])
    # Deduplicate identical shingle sets before the search, using the smallest id as the representative.
    representatives = documents.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("doc_id")
    )
    signatures = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.first("signature"))
    )
    unique_sets = store(
        representatives.join(
            signatures.toDF("digest", "n_shingles", "signature"),
            ["digest", "n_shingles"],
        )
    )
    buckets = store(_find_shared_buckets(unique_sets, minhash))

    labels = unique_sets.select(
        "doc_id", "digest", "n_shingles", F.col("doc_id").alias("component")
    )
    for build_groups in (
        _build_leader_groups,
        partial(_build_remaining_groups, docs=docs, minhash=minhash),
    ):
        tiles = _tiles(store(build_groups(buckets, labels))).join(
            unique_sets.select("doc_id", "signature"), "doc_id"
        )
        labels = _relabel(
            labels, connected_components(_find_links(tiles, docs, minhash))
        )

    labelled = salted_join(
        documents, labels.select("digest", "component"), ["digest"], ["doc_id"], "left"
    )
    component = F.coalesce("component", "doc_id")
    is_kept = component == F.col("doc_id")
    return labelled.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row, with all columns, for each document that :func:`find_near_duplicates` marks as kept."""
    return drop_documents(docs, find_near_duplicates(docs, minhash).filter("NOT kept"))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[
        np.concatenate(([True], sorted_values[1:] != sorted_values[:-1]))
    ]


def _compute_signatures(texts: DataFrame, minhash: MinHashConfig) -> DataFrame:
    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in slice_text_batches(batches):
            shingle_sets = minhash.shingle_sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        hashlib.sha256(shingles).digest()[:16]
                        for shingles in shingle_sets
                    ],
                    "signature": pa.array(
                        minhash.signatures(shingle_sets), pa.binary()
                    ),
                }
            )

    return texts.mapInArrow(
        compute_sketches,
        "doc_id long, version long, n_shingles long, digest binary, signature binary",
    )


def _find_shared_buckets(signatures: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return ``(bucket, band, doc_id, leader)`` for buckets with multiple documents. Bucket keys encode the band."""
    band_bytes = minhash.band_size * _BYTES_PER_MINHASH
    bands = minhash.bands
    banded = signatures.select(
        "doc_id", "signature", F.explode(F.lit(list(range(bands)))).alias("band")
    )
    band_hash = f"shiftrightunsigned(xxhash64(substring(signature, band * {band_bytes} + 1, {band_bytes})), 2)"
    members = banded.selectExpr(
        f"{band_hash} div {bands} * {bands} + band AS bucket", "doc_id"
    )
    with_counts = with_group_totals(
        members, "bucket", leader=F.min("doc_id"), members=F.count("*")
    )
    return with_counts.filter("members > 1").selectExpr(
        "bucket", f"bucket % {bands} AS band", "doc_id", "leader"
    )


def _build_leader_groups(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Group documents by their most frequent bucket leader, which is the group's only probe."""
    leader_counts = (
        buckets.filter("doc_id != leader").groupBy("doc_id", "leader").count()
    )
    assignments = leader_counts.groupBy("doc_id").agg(
        F.expr("min_by(leader, struct(-count, leader))").alias("group")
    )
    members = assignments.select(
        "group", F.explode(F.array("doc_id", "group")).alias("doc_id")
    ).distinct()
    role_cols = {"band": F.lit(0), "probe": F.col("doc_id") == F.col("group")}
    return members.join(labels.drop("digest"), "doc_id").withColumns(role_cols)


def _find_mixed_buckets(
    buckets: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return one group per bucket that spans multiple components, along with the group sizes.

    Documents outside the bucket's largest component are marked as probes.
    """
    members = store(buckets.drop("leader").join(labels.drop("digest"), "doc_id"))
    sizes = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("component", F.struct("count", "component")).alias("largest"),
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("probes"),
        )
    )
    mixed_sizes = store(sizes.filter("probes > 0"))
    groups = salted_join(
        members, mixed_sizes.drop("members"), ["bucket"], ["doc_id"]
    ).withColumnRenamed("bucket", "group")
    return (
        groups.withColumn("probe", F.col("component") != F.col("largest")).drop(
            "largest"
        ),
        mixed_sizes,
    )


def _build_remaining_groups(
    buckets: DataFrame, labels: DataFrame, docs: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Build the second-pass groups from :func:`_find_mixed_buckets`.

    Buckets with many probes are replaced by prefix-filter groups if that yields fewer candidate pairs.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = minhash.shingle_sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            columns = [
                np.repeat(batch["doc_id"].to_numpy(), sizes),
                np.repeat(sizes, sizes),
            ]
            yield pa.record_batch(
                [*columns, np.concatenate(shingle_sets).view(np.int64)],
                ["doc_id", "size", "element"],
            )

    groups, sizes = _find_mixed_buckets(buckets, labels)
    hot_buckets = sizes.filter(F.col("probes") >= CROWDED_PROBES)
    if not (num_pairs := _count_candidate_pairs(hot_buckets)):
        return groups.drop("probes")
    groups = store(groups)
    texts = lookup_texts(
        docs,
        store(
            groups.filter(F.col("probes") >= CROWDED_PROBES).select("doc_id").distinct()
        ),
    )
    elements = materialize(
        store(texts).mapInArrow(
            explode_shingles, "doc_id long, size long, element long"
        )
    )
    prefix_groups = store(build_prefix_groups(elements, minhash.percent))
    if (
        _count_candidate_pairs(
            prefix_groups.groupBy("group").agg(
                F.count_if("probe").alias("probes"), F.count("*").alias("members")
            )
        )
        >= num_pairs
    ):
        return groups.drop("probes")
    # Negative keys cannot collide with bucket keys. Band 0 ensures no pair is skipped as handled by an earlier band.
    rekeyed_groups = prefix_groups.withColumns(
        {"group": F.col("group").bitwiseOR(-(2**63)), "band": F.lit(0)}
    )
    sparse_groups = groups.filter(F.col("probes") < CROWDED_PROBES).drop("probes")
    return sparse_groups.unionByName(
        rekeyed_groups.join(labels.drop("digest"), "doc_id")
    )


def _count_candidate_pairs(sizes: DataFrame) -> float:
    return (
        sizes.agg(F.sum(F.col("probes").cast("double") * F.col("members"))).first()[0]
        or 0.0
    )


def _tiles(groups: DataFrame) -> DataFrame:
    """Split each group into a grid of tiles, hash-partitioning probes across rows and all members across columns."""
    weight = F.greatest(
        F.lit(TILE_SHINGLES // TILE_DOCUMENTS),
        F.least("n_shingles", F.lit(TILE_SHINGLES)),
    )
    weighted = with_group_totals(
        groups,
        "group",
        rows=F.sum(F.when(F.col("probe"), weight)),
        columns=F.sum(weight),
    )
    grid_shape = {
        axis: F.ceil(F.col(axis) / TILE_SHINGLES) for axis in ("rows", "columns")
    }
    coords = {
        "own_row": F.expr("pmod(xxhash64(doc_id), rows)"),
        "own_column": F.expr("pmod(xxhash64(doc_id), columns)"),
    }
    column_tiles = (
        "transform(sequence(0, rows - 1), n -> struct(n AS row, own_column AS column))"
    )
    row_tiles = (
        "transform(sequence(0, columns - 1), n -> struct(own_row AS row, n AS column))"
    )
    with_coords = weighted.withColumns(grid_shape).withColumns(coords)
    tiled = with_coords.select(
        "*",
        F.inline(
            F.expr(
                f"if(probe, array_union({column_tiles}, {row_tiles}), {column_tiles})"
            )
        ),
    )
    role_cols = [
        F.expr("probe AND row = own_row AS in_row"),
        F.expr("column = own_column AS in_column"),
    ]
    return tiled.select(
        *_TILE_KEY, "band", "doc_id", "n_shingles", "component", "probe", *role_cols
    )


def _find_links(tiles: DataFrame, docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return edges between components. Texts are fetched only for documents that pass the signature check."""
    schema = "group long, row long, column long, doc_id long, component long, partners array<long>"
    candidates = store(
        tiles.groupBy(*_TILE_KEY).applyInArrow(
            lambda tile: _check_signatures(tile, minhash), schema
        )
    )
    with_texts = salted_join(
        candidates,
        lookup_texts(docs, candidates.select("doc_id")),
        ["doc_id"],
        _TILE_KEY,
    )
    return with_texts.groupBy(*_TILE_KEY).applyInArrow(
        lambda tile: _verify_jaccard(tile, minhash), "one long, other long"
    )


def _check_signatures(tile: pa.Table, minhash: MinHashConfig) -> pa.Table:
    """Return the tile's documents that belong to a candidate pair, listing each probe's matches in ``partners``.

    A pair is skipped if it already matched on an earlier band.
    """
    ids, sizes, components, is_probe, in_row, in_column = (
        tile[name].to_numpy()
        for name in (
            "doc_id",
            "n_shingles",
            "component",
            "probe",
            "in_row",
            "in_column",
        )
    )
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), "<u2").reshape(
        len(ids), -1
    )
    band = tile["band"][0].as_py()
    partners = [ids[:0]] * len(ids)
    is_paired = np.zeros(len(ids), bool)
    for i in np.flatnonzero(in_row):
        has_similar_size = 100 * np.minimum(
            sizes, sizes[i]
        ) >= minhash.percent * np.maximum(sizes, sizes[i])
        needs_check = (
            in_column & (components != components[i]) & (~is_probe | (ids > ids[i]))
        )
        candidates = np.flatnonzero(needs_check & has_similar_size)
        matches = signatures[candidates] == signatures[i]
        is_similar = np.count_nonzero(matches, axis=1) >= minhash.least_agreement
        in_earlier_band = (
            matches[is_similar]
            .reshape(-1, minhash.bands, minhash.band_size)[:, :band]
            .all(axis=2)
            .any(axis=1)
        )
        if len(candidates := candidates[is_similar][~in_earlier_band]):
            partners[i], is_paired[i], is_paired[candidates] = (
                ids[candidates],
                True,
                True,
            )
    projected = tile.select([*_TILE_KEY, "doc_id", "component"])
    return projected.append_column(
        "partners", pa.array(partners, pa.list_(pa.int64()))
    ).filter(is_paired)


def _verify_jaccard(tile: pa.Table, minhash: MinHashConfig) -> pa.Table:
    """Return a spanning forest of the tile's pairs that meet the Jaccard threshold, skipping already connected ones."""
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    components = tile["component"].to_numpy().copy()
    shingle_sets = minhash.shingle_sets(tile["text"].combine_chunks())
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    codes = np.split(
        encoded.indices.to_numpy().astype(np.int64), lengths_to_offsets(sizes)[1:-1]
    )
    in_probe = np.zeros(len(encoded.dictionary), bool)
    edges = []
    for i, partners in enumerate(tile["partners"].to_numpy()):
        candidates = np.searchsorted(ids, partners)
        if not len(candidates := candidates[components[candidates] != components[i]]):
            continue
        in_probe[codes[i]] = True
        hits = in_probe[np.concatenate([codes[j] for j in candidates])]
        in_probe[codes[i]] = False
        overlap = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * overlap >= minhash.percent * (sizes[i] + sizes[candidates] - overlap)
        ]
        for component in set(components[matches].tolist()):
            edges.append((components[i], component))
            components[components == component] = components[i]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["one", "other"]
    )


def _relabel(labels: DataFrame, roots: DataFrame) -> DataFrame:
    joined = salted_join(
        labels,
        roots.withColumnRenamed("node", "component"),
        ["component"],
        ["doc_id"],
        "left",
    )
    return store(
        joined.withColumn("component", F.coalesce("root", "component")).drop("root")
    )
