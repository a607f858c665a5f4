"""PCA whitening for embeddings, using a covariance matrix computed exactly before eigendecomposition.

Vectors are integer-valued. Each task sums their cross-products with :mod:`waypulse.llm.bit_planes`, Spark aggregates
the partial sums, and mean centering uses integer arithmetic. This avoids catastrophic cancellation for vectors far from
the origin and makes the model independent of row order and partitioning. Vectors are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.llm.bit_planes import compute_gram_matrix
from waypulse.workspace import unique_name

# The covariance matrix is decomposed on the driver and has at most MAX_DIMENSIONS ** 2 entries.
MAX_DIMENSIONS = 4096

_ROWS_PER_BLOCK = 8192
# Arbitrary-precision sums are split into digits of this width, so Spark can sum two billion tasks without overflow.
_DIGIT_BITS = 32
_MAX_ENTRY = 2.0**62
# Eigenvalues below this fraction of the largest are indistinguishable from rounding error and are treated as 0.
_MIN_VARIANCE = 1e-11


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """A PCA whitening model fitted on ``count`` vectors with per-dimension ``sums``.

    ``axes`` has one principal axis per column, and ``variances`` holds their variances in descending order.
    ``total_variance`` is the variance summed over all dimensions.
    """

    count: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each axis, or 0 if the total variance is 0."""
        return (self.variances / (self.total_variance or 1)).tolist()

    def apply(self, vectors: pa.Array) -> pa.StructArray:
        """Return ``(whitened, deviation)`` for each vector."""
        count = max(self.count, 1)
        mean_floor, remainder = (
            np.array([divmod(total, count)[i] for total in self.sums], np.int64)
            for i in (0, 1)
        )
        shifted = _to_matrix(vectors, len(self.sums)) - mean_floor
        centered = shifted - remainder / count
        is_zero_variance = np.broadcast_to(
            self.variances == 0, (len(vectors), len(self.variances))
        )
        values = (
            centered @ self.axes / np.sqrt(np.where(self.variances, self.variances, 1))
        )
        offsets = pa.array(
            np.arange(len(vectors) + 1) * len(self.variances), pa.int32()
        )
        whitened = pa.ListArray.from_arrays(
            offsets, pa.array(values.ravel(), mask=is_zero_variance.ravel())
        )
        # int64 wraps on overflow. A single wrap shows as a negative sum; the float estimate catches larger overflows.
        deviation = np.square(count * shifted - remainder).sum(axis=1)
        overflows = (np.square(count * centered).sum(axis=1) > 1.5 * 2**63) | (
            deviation < 0
        )
        columns = [whitened, pa.array(deviation, mask=overflows)]
        return pa.StructArray.from_arrays(
            columns, ["whitened", "deviation"], mask=vectors.is_null()
        )


def to_fixed_point(
    embeddings: DataFrame, scale: float, zero_point: int = 0
) -> DataFrame:
    """Add ``vector``, quantizing each element of ``embedding`` to the long ``floor(scale * x) + zero_point``.

    Rows whose embedding is null or contains a null or non-finite element are dropped. All other rows and columns are
    preserved. Scaled values are clamped to plus or minus ``2 ** 62``.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    bounds = F.lit(-_MAX_ENTRY), F.lit(np.nextafter(_MAX_ENTRY, 0).item())
    vector = F.transform(
        "embedding",
        lambda x: F.floor(
            F.least(F.greatest(x.cast("double") * scale, bounds[0]), bounds[1])
        )
        + zero_point,
    )
    return embeddings.filter(is_finite).withColumn("vector", vector)


def fit_whitening(
    vectors: DataFrame, num_components: int | None = None
) -> WhiteningModel:
    """Fit the top ``num_components`` principal axes of ``vector`` (all by default) using the population covariance.

    Null vectors are ignored, and duplicates count each time. Shorter vectors are zero-padded to the maximum dimension.
    Each axis is oriented so that its largest-magnitude element is positive; axes with equal variance form an arbitrary
    orthogonal basis. Empty input produces a model with no axes. Other columns are ignored.
    """
    moments = _compute_moments(
        vectors.select(F.col("vector").cast("array<long>")).dropna()
    )
    count, sums = moments[0, 0], moments[0, 1:]
    scatter = count * moments[1:, 1:] - np.outer(sums, sums)
    divisor = max(count, 1) ** 2
    variances, axes = np.linalg.eigh((scatter / divisor).astype(np.float64))
    variances, axes = (
        variances[::-1][:num_components],
        axes[:, ::-1][:, :num_components],
    )
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T]
    variances = np.where(
        variances > _MIN_VARIANCE * variances.max(initial=0), variances, 0
    )
    return WhiteningModel(
        count, tuple(sums), axes * signs, variances, sum(scatter.diagonal()) / divisor
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add ``whitened``: each ``vector`` centered, projected onto the model's axes and scaled to unit variance.

    Also add ``deviation``, the squared distance from the mean times the squared count, as an exact long or null on
    overflow. Zero-variance axes produce null elements, and a null vector produces nulls in both columns. Vectors are
    zero-padded or truncated to the model's dimension. All rows are preserved, and empty input returns an empty result.
    Existing columns with either name are replaced, and all others are kept.
    """

    @F.arrow_udf("whitened array<double>, deviation long")
    def apply_model(column: pa.Array) -> pa.Array:
        return model.apply(column)

    result_col = unique_name("whitened")
    transformed = vectors.withColumn(
        result_col, apply_model(F.col("vector").cast("array<long>"))
    )
    return transformed.withColumns(
        {name: F.col(result_col)[name] for name in ("whitened", "deviation")}
    ).drop(result_col)


def identity_error(whitened: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute error between the covariance of ``whitened`` and the identity, or 0 if empty."""
    pairs = combinations_with_replacement(range(np.count_nonzero(model.variances)), 2)
    error_exprs = [
        f"abs(covar_pop(whitened[{i}], whitened[{j}]) - {int(i == j)})"
        for i, j in pairs
    ]
    return (
        max(
            (error or 0.0 for error in whitened.selectExpr(*error_exprs).first()),
            default=0.0,
        )
        if error_exprs
        else 0.0
    )


def _compute_moments(vectors: DataFrame) -> np.ndarray:
    """Compute the exact Gram matrix, prepending a 1 to each vector so that it also holds their count and sums."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, 0), object)
        for batch in batches:
            if (
                dim := pc.max(pc.list_value_length(batch["vector"])).as_py() or 0
            ) > MAX_DIMENSIONS:
                raise ValueError(
                    f"a vector has {dim} entries; at most {MAX_DIMENSIONS} can be whitened"
                )
            for start in range(0, len(batch), _ROWS_PER_BLOCK):
                rows = _to_matrix(batch["vector"].slice(start, _ROWS_PER_BLOCK), dim)
                total, smaller = sorted(
                    (total, compute_gram_matrix(np.insert(rows, 0, 1, axis=1))),
                    key=len,
                    reverse=True,
                )
                total[: len(smaller), : len(smaller)] += smaller
        yield from _to_digit_batches(total)

    digits = vectors.mapInArrow(
        compute_partial_sums, "one short, other short, place short, digit long"
    )
    digit_sums = digits.groupBy("one", "other", "place").sum("digit").toArrow()
    row_idx, col_idx, places, values = (
        column.to_numpy() for column in digit_sums.columns
    )
    moments = np.zeros((col_idx.max(initial=0) + 1,) * 2, object)
    for place in np.unique(places).tolist():
        mask = places == place
        moments[row_idx[mask], col_idx[mask]] += (
            values[mask].astype(object) << _DIGIT_BITS * place
        )
    return moments + np.triu(moments, 1).T


def _to_digit_batches(matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Encode a matrix's upper triangle as one batch per digit position. Each digit carries the sign of its value."""
    row_idx, col_idx = (axis.astype(np.int16) for axis in np.triu_indices(len(matrix)))
    signs = np.where(matrix[row_idx, col_idx] < 0, -1, 1)
    remaining = np.abs(matrix[row_idx, col_idx])
    place = 0
    while np.count_nonzero(remaining):
        digits = signs * (remaining % 2**_DIGIT_BITS).astype(np.int64)
        places = np.full(len(digits), place, np.int16)
        yield pa.record_batch(
            {"one": row_idx, "other": col_idx, "place": places, "digit": digits}
        )
        remaining = remaining >> _DIGIT_BITS
        place = place + 1


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), max(dim, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        pc.list_flatten(vectors).fill_null(0).to_numpy()
    )
    return np.ascontiguousarray(matrix[:, :dim])
