"""Exact top-k maximum inner product search over norm-based buckets (Teflioudi and Gemulla, 2016).

Vectors are ranked by norm and materialized once, in blocks. Searching the highest-norm block gives each query an
initial score threshold. Queries are then broadcast in bounded batches to the blocks whose norms can reach that
threshold, and each task scans its vectors bucket by bucket. The threshold divided by the query and bucket norms is a
lower bound on a match's cosine similarity. If the bound exceeds 1, the bucket is skipped. Near 1, candidates are pruned
by their normalized coordinates; otherwise only by norm. Remaining candidates are verified with an exact inner product.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.llm.groups import with_rank
from waypulse.operators.keyed import last_per_key, top_per_key
from waypulse.workspace import materialize, create_scratch_dir, get_shuffle_partitions

MAX_QUERY_BATCH_BYTES = 64 * 1024 * 1024

_MAX_SCORE = 2**63 - 1
_BUCKET_SIZE = 512
_COORDINATE_PRUNING_MIN_COSINE = 0.9
_FOCUS_COORDINATES = 6
_PAIRS_PER_BATCH = 16_384
# Tolerance applied to pruning bounds so that rounding errors never drop a valid match.
_EPSILON = 1e-6
_NO_SCORE = np.iinfo(np.int64).min
_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_SQUARED_NORM_SQL = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return ``(vec_id, vector)``, quantizing each component of ``embedding`` to ``floor(scale * x)``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Components are clamped to the
    long range. Rows are deduplicated by id, keeping the greatest vector. Other columns are ignored.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale)
    ).alias("vector")
    vectors = embeddings.filter(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long"), vector
    )
    return last_per_key(vectors, ["vec_id"], ["vector"])


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    queries_per_block: int = 2048,
    vectors_per_block: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``(query_id, rank, vec_id, score)``.

    Both inputs must be in the format returned by :func:`quantize`. Ties go to the smaller id. A query never matches
    the vector with its own id, and matches all others if there are fewer than ``k``. Shorter vectors are zero-padded.
    Scores that overflow a long are clamped to plus or minus ``2 ** 63 - 1``. The result is empty if either input is.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = materialize(queries)
    vectors = _build_norm_blocks(vectors, vectors_per_block)
    num_queries, dim = queries.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))
    ).first()
    num_parts = max(math.ceil(num_queries / queries_per_block), 1)
    query_parts = queries.withColumns(
        {"part": F.pmod(F.xxhash64("vec_id"), num_parts), "threshold": F.lit(_NO_SCORE)}
    )
    first_block = vectors.filter("block = 0").withColumn(
        "part", F.expr(f"explode(sequence(0L, {num_parts - 1}L))")
    )
    cogrouped = query_parts.groupBy("part").cogroup(first_block.groupBy("part"))
    seed_matches = materialize(
        cogrouped.applyInArrow(
            lambda part, block: _search_blocks(part, [block], k, queries_per_block),
            _MATCH_SCHEMA,
        )
    )

    threshold = F.when(F.count("*") == k, F.min("score")).alias("threshold")
    pending = queries.join(
        seed_matches.groupBy(F.col("query_id").alias("vec_id")).agg(threshold),
        "vec_id",
        "left",
    )
    pending = materialize(
        pending.withColumn("last_block", _last_candidate_block(vectors)).filter(
            "last_block > 0"
        )
    )
    num_salts = get_shuffle_partitions(pending)
    batch_size = max(MAX_QUERY_BATCH_BYTES // (8 * (dim + 2 * k + 2)), 1)
    salted_key = F.expr(
        f"last_block * {num_salts} + pmod(xxhash64(vec_id), {num_salts})"
    )
    ranked_queries = with_rank(pending, [], salted_key, ["vec_id"], "turn")
    batches = materialize(
        ranked_queries.withColumn("batch", F.expr(f"turn div {batch_size}"))
    )

    scratch_dir = create_scratch_dir(queries.sparkSession, "search")
    for batch, last_block in batches.groupBy("batch").max("last_block").collect():
        candidates = vectors.filter(F.col("block").between(1, last_block))
        _search_query_batch(
            batches.filter(F.col("batch") == batch),
            candidates,
            k,
            queries_per_block,
            f"{scratch_dir}/{batch}",
        )
    batch_matches = queries.sparkSession.read.schema(_MATCH_SCHEMA).parquet(
        scratch_dir, recursiveFileLookup=True
    )
    return _top_k_per_query(seed_matches.union(batch_matches), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search_query_batch(
    queries: DataFrame, vectors: DataFrame, k: int, queries_per_block: int, path: str
) -> None:
    """Write a query batch's top ``k`` matches to ``path``, broadcasting the queries to avoid shuffling ``vectors``."""
    queries_bc = queries.sparkSession.sparkContext.broadcast(
        queries.select("vec_id", "vector", "threshold").toArrow()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _search_blocks(
            queries_bc.value, map(pa.table, batches), k, queries_per_block
        ).to_batches()

    _top_k_per_query(
        vectors.select("vec_id", "vector").mapInArrow(search_partition, _MATCH_SCHEMA),
        k,
    ).write.parquet(path)
    queries_bc.destroy()


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    return top_per_key(matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")


def _build_norm_blocks(vectors: DataFrame, block_size: int) -> DataFrame:
    """Split vectors into blocks, ordered by descending norm bucket (each a few percent wide) and then by id hash."""
    num_salts = get_shuffle_partitions(vectors)
    bucketed = materialize(
        vectors.withColumn("length_class", _norm_bucket(F.expr(_SQUARED_NORM_SQL)))
    )
    salted_key = F.expr(
        f"pmod(xxhash64(vec_id), {num_salts}) - length_class * {num_salts}"
    )
    ranked = with_rank(bucketed, [], salted_key, ["vec_id"], "position")
    blocks = ranked.selectExpr(
        "vec_id", "vector", "length_class", f"position div {block_size} AS block"
    )
    return materialize(blocks.sortWithinPartitions("block"))


def _norm_bucket(squared_norm: Column) -> Column:
    """Map a squared norm to one of about 500 log-scale buckets, numbered in ascending order of norm."""
    return F.floor(8 * F.log2(1 + squared_norm))


def _last_candidate_block(vectors: DataFrame) -> Column:
    """Return the last block containing a vector whose norm is large enough to reach the query's ``threshold``."""
    last_blocks = dict(vectors.groupBy("length_class").max("block").collect())
    norm_buckets = range(max(last_blocks, default=0), -1, -1)
    running_max = accumulate(
        (last_blocks.get(bucket, 0) for bucket in norm_buckets), max
    )
    min_squared_norm = F.expr(
        f"try_divide(pow(greatest(threshold, 0), 2), {_SQUARED_NORM_SQL})"
    ) * (1 - _EPSILON)
    min_bucket = _norm_bucket(F.coalesce(min_squared_norm, F.lit(0.0))).cast("int")
    return F.coalesce(F.get(F.lit(list(running_max)[::-1]), min_bucket), F.lit(0))


def _search_blocks(
    query_table: pa.Table, blocks: Iterable[pa.Table], k: int, queries_per_block: int
) -> pa.Table:
    """Return each query's top ``k`` matches across ``blocks``, excluding scores below its threshold."""
    dim = pc.max(pc.list_value_length(query_table["vector"])).as_py() or 1
    queries = _to_matrix(query_table["vector"], dim)
    query_ids = query_table["vec_id"].to_numpy()
    thresholds = query_table["threshold"].fill_null(_NO_SCORE).to_numpy()
    scores = np.full((len(queries), k), _NO_SCORE)
    ids = np.zeros((len(queries), k), np.int64)
    for block in blocks:
        # Components beyond the maximum query dimension do not contribute to any inner product.
        vectors = _to_matrix(block["vector"], dim)
        vector_ids = block["vec_id"].to_numpy()
        norm_order = np.lexsort((vector_ids, -np.linalg.norm(vectors, axis=1)))
        for query_start, vec_start in product(
            range(0, len(queries), queries_per_block),
            range(0, len(vectors), _BUCKET_SIZE),
        ):
            rows = slice(query_start, query_start + queries_per_block)
            bucket = norm_order[vec_start : vec_start + _BUCKET_SIZE]
            kth_scores = scores[rows, -1]
            kth_ids = ids[rows, -1]
            query_idx, vec_idx, new_scores = _search_bucket(
                queries[rows],
                np.maximum(thresholds[rows], kth_scores),
                vectors[bucket],
                k + 1,
            )
            new_ids = vector_ids[bucket[vec_idx]]
            is_better = (new_ids != query_ids[rows][query_idx]) & (
                (new_scores > kth_scores[query_idx]) | (new_ids < kth_ids[query_idx])
            )
            scores[rows], ids[rows] = _merge(
                scores[rows],
                ids[rows],
                query_idx[is_better],
                new_scores[is_better],
                new_ids[is_better],
            )
    has_match = scores != _NO_SCORE
    return pa.table(
        {
            "query_id": query_ids[np.nonzero(has_match)[0]],
            "vec_id": ids[has_match],
            "score": scores[has_match],
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(dim, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dim]


def _search_bucket(
    queries: np.ndarray, thresholds: np.ndarray, bucket: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return ``[query_idx, vec_idx, score]`` for at least each query's top ``k`` matches that meet its threshold."""
    query_norms = np.linalg.norm(queries, axis=1)
    vector_norms = np.linalg.norm(bucket, axis=1)
    min_norms = thresholds * (1 - _EPSILON) / np.maximum(query_norms, _EPSILON)
    min_cosines = min_norms / max(vector_norms[0], _EPSILON)
    angle_rows = np.flatnonzero(
        (min_cosines >= _COORDINATE_PRUNING_MIN_COSINE) & (min_cosines <= 1)
    )
    norm_rows = np.flatnonzero(min_cosines < _COORDINATE_PRUNING_MIN_COSINE)

    unit_queries = queries[angle_rows] / query_norms[angle_rows, None]
    query_idx, vec_idx = _prune_by_angle(
        unit_queries,
        min_cosines[angle_rows],
        bucket / np.maximum(vector_norms, 1)[:, None],
    )
    # float64 multiplication is fastest and is exact below 2 ** 53. Python integers are slow but never overflow.
    score_bound = query_norms.max(initial=0) * vector_norms[0]
    exact_dtype = (
        np.float64
        if score_bound < 2**52
        else np.int64 if score_bound < 2**62 else object
    )
    pair_products = _paired_inner_products(
        queries[angle_rows].astype(exact_dtype),
        bucket.astype(exact_dtype),
        query_idx,
        vec_idx,
    )
    angle_matches = angle_rows[query_idx], vec_idx, _to_scores(pair_products)

    candidates = bucket[vector_norms >= min_norms[norm_rows].min(initial=np.inf)]
    products = _to_scores(
        queries[norm_rows].astype(exact_dtype) @ candidates.T.astype(exact_dtype)
    )
    min_scores = thresholds[norm_rows]
    if len(candidates) > k and (is_unset := min_scores == _NO_SCORE).any():
        min_scores[is_unset] = np.partition(products[is_unset], -k, axis=1)[:, -k]
    query_idx, vec_idx = np.nonzero(products >= min_scores[:, None])
    matches = [
        np.concatenate(parts)
        for parts in zip(
            angle_matches, (norm_rows[query_idx], vec_idx, products[query_idx, vec_idx])
        )
    ]
    return [column[matches[2] >= thresholds[matches[0]]] for column in matches]


def _to_scores(products: np.ndarray) -> np.ndarray:
    return (
        products.clip(-_MAX_SCORE, _MAX_SCORE) if products.dtype == object else products
    ).astype(np.int64)


def _prune_by_angle(
    queries: np.ndarray, min_cosines: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return index pairs of unit vectors that may reach ``min_cosines``, based on each query's largest coordinates.

    The angles two vectors make with any axis differ by at most the angle between the vectors.
    """
    max_angles = np.arccos(min_cosines)
    coords = np.ascontiguousarray(vectors.T)
    is_candidate = np.ones((len(queries), len(vectors)), bool)
    for axes in np.argsort(-np.abs(queries), axis=1)[:, :_FOCUS_COORDINATES].T:
        angles = np.arccos(np.clip(queries[np.arange(len(queries)), axes], -1, 1))
        lower = np.cos(np.minimum(angles + max_angles, np.pi))
        upper = np.cos(np.maximum(angles - max_angles, 0))
        is_candidate &= (coords[axes] >= lower[:, None] - _EPSILON) & (
            coords[axes] <= upper[:, None] + _EPSILON
        )
    return np.nonzero(is_candidate)


def _paired_inner_products(
    queries: np.ndarray, vectors: np.ndarray, query_idx: np.ndarray, vec_idx: np.ndarray
) -> np.ndarray:
    batches = (
        slice(start, start + _PAIRS_PER_BATCH)
        for start in range(0, len(query_idx) + 1, _PAIRS_PER_BATCH)
    )
    return np.concatenate(
        [
            np.einsum("ij,ij->i", queries[query_idx[batch]], vectors[vec_idx[batch]])
            for batch in batches
        ]
    )


def _merge(
    scores: np.ndarray,
    ids: np.ndarray,
    query_idx: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new matches into each query's current top-k scores and ids."""
    num_queries, k = scores.shape
    query_idx = np.concatenate((np.repeat(np.arange(num_queries), k), query_idx))
    scores = np.concatenate((scores.ravel(), new_scores))
    ids = np.concatenate((ids.ravel(), new_ids))
    order = np.lexsort((ids, ~scores, query_idx))
    top_idx = order[
        np.searchsorted(query_idx[order], np.arange(num_queries))[:, None]
        + np.arange(k)
    ]
    return scores[top_idx], ids[top_idx]
