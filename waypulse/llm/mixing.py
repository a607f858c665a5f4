"""Mix sources to target weights by hash-threshold sampling, using only DataFrame functions.

Every document has a deterministic hash. Each source is repeated for as many full epochs as fit in its target, and the
remainder is filled with documents whose hash is below a threshold. A histogram of sizes by hash bucket locates the
bucket where the budget is exhausted, and only that bucket is refined. Documents are never sorted, and the sample for a
larger target is always a superset of the sample for a smaller one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypulse.llm.documents import quoted_column_names
from waypulse.operators.skew import salted_join
from waypulse.workspace import materialize, unique_name

# Per-source tables up to this size are broadcast; larger ones use a salted join.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_HASH_BITS = 60
_BITS_PER_LEVEL = 10
_ROW_OVERHEAD_BYTES = 128


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling a ``share`` of the corpus size, split by ``weights``, with up to ``max_epochs`` per source.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a list that is cycled over the sources
    in code point order, nulls last. A source's shortfall is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mixture needs weights and a share that are not negative, and at least one epoch"
            )


def build_mixing_plan(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, copies)`` for every row. Sizes and targets are in words.

    Documents are never truncated or split, so a source misses its target by at most half a document. Null text has
    size 0, a null source is treated as a separate source, and sources with no words are not sampled. Rows that share
    an id, including null, are all counted and get the same number of copies. Empty input gives empty output. Other
    columns are ignored.
    """
    doc_sizes = _compute_document_sizes(docs, config)
    plan = _join_sources(
        doc_sizes, _compute_thresholds(doc_sizes, config), "stratum", "draw"
    )
    copies = _num_copies(F.col("epochs"), F.col("threshold"), F.col("draw"))
    return plan.select(
        "doc_id",
        "stratum.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Repeat each row of ``docs``, with all its columns, as many times as :func:`build_mixing_plan` specifies."""
    stratum_col, hash_col, rule_col, copy_col = map(
        unique_name, ["stratum", "draw", "rule", "turn"]
    )
    thresholds = _compute_thresholds(_compute_document_sizes(docs, config), config)
    rules = thresholds.select(
        F.col("stratum").alias(stratum_col),
        F.struct("epochs", "threshold").alias(rule_col),
    )
    joined = _join_sources(
        docs.withColumns({stratum_col: _stratum(), hash_col: _sampling_hash(config)}),
        rules,
        stratum_col,
        hash_col,
    )
    copies = _num_copies(
        F.col(rule_col)["epochs"], F.col(rule_col)["threshold"], F.col(hash_col)
    )
    return joined.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), copies))
    ).select(*quoted_column_names(docs))


def _stratum() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _sampling_hash(config: MixtureConfig) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit("mix"), F.lit(config.seed), "doc_id"), 64 - _HASH_BITS
    )


def _num_copies(epochs: Column, threshold: Column, doc_hash: Column) -> Column:
    return (epochs + (doc_hash < threshold).cast("int")).cast("int")


def _compute_document_sizes(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    size = (
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
        .cast("long")
        .alias("size")
    )
    return materialize(
        docs.select(
            "doc_id",
            _stratum().alias("stratum"),
            _sampling_hash(config).alias("draw"),
            size,
        )
    )


def _join_sources(
    df: DataFrame, sources: DataFrame, stratum_col: str, hash_col: str
) -> DataFrame:
    row_bytes = (
        F.coalesce(F.octet_length(F.col(stratum_col)["source"]), F.lit(0))
        + _ROW_OVERHEAD_BYTES
    )
    if (sources.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(sources), stratum_col)
    return salted_join(df, sources, [stratum_col], [hash_col])


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    source = F.col("stratum.source")
    if isinstance(weights, Mapping):
        cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )


def _compute_targets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's target by water-filling: its weight times a common level, capped at its capacity.

    Sources saturate in order of capacity / weight. Assuming that all preceding sources are saturated gives a lower
    bound on the level, which is exact for the first unsaturated source.
    """
    sources = doc_sizes.groupBy("stratum").agg(F.sum("size").alias("source_size"))
    capacity = F.col("source_size") * config.max_epochs
    weight = F.col("weight")
    cumulative = Window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "stratum"
    )
    overall = Window.partitionBy()
    remaining_budget = F.sum("source_size").over(overall) * config.share - (
        F.sum(capacity).over(cumulative) - capacity
    )
    remaining_weight = F.sum(weight).over(overall) - (
        F.sum(weight).over(cumulative) - weight
    )
    weighted = sources.withColumn("weight", _source_weight(config.weights))
    weighted = weighted.withColumn(
        "level", F.when(weight > 0, F.try_divide(remaining_budget, remaining_weight))
    )
    target = F.least(
        capacity.cast("double"),
        weight * F.coalesce(F.max("level").over(overall), F.lit(0.0)),
    )
    return weighted.select("stratum", "source_size", target.alias("target"))


def _compute_thresholds(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's full ``epochs`` and the hash ``threshold`` below which a document gets one extra copy."""
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budget = F.col("target") - epochs * F.col("source_size")
    initial_cols = {
        "epochs": epochs,
        "budget": budget,
        "threshold": F.lit(0).cast("long"),
        "open": budget > 0,
    }
    state = materialize(_compute_targets(doc_sizes, config).withColumns(initial_cols))
    for shift in range(_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        if state.filter("open").isEmpty():
            break
        state = materialize(_refine(doc_sizes, state, shift))
    return state.drop("budget", "open")


def _refine(doc_sizes: DataFrame, state: DataFrame, shift: int) -> DataFrame:
    """Split the bucket starting at each unresolved threshold and advance to the sub-bucket that exhausts the budget.

    The search ends at a sub-bucket with a single hash, which is included if that brings the total closer to the budget.
    """
    active_docs = _join_sources(
        doc_sizes,
        state.filter("open").select("stratum", "threshold", "budget"),
        "stratum",
        "draw",
    )
    in_bucket = active_docs.filter(
        (F.col("draw") - F.col("threshold")).between(
            0, 2 ** (shift + _BITS_PER_LEVEL) - 1
        )
    )
    histogram = in_bucket.groupBy(
        "stratum",
        "budget",
        F.shiftleft(F.shiftright("draw", shift), shift).alias("start"),
    )
    histogram = histogram.agg(
        F.sum("size").alias("size"),
        F.min("draw").alias("least"),
        F.max("draw").alias("most"),
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("stratum").orderBy("start")
    ) - F.col("size")
    boundary = histogram.withColumn("rest", F.col("budget") - preceding_size).filter(
        "rest > 0 AND rest <= size"
    )
    updates = boundary.selectExpr(
        "stratum",
        "rest",
        "least < most AS divisible",
        "if(least < most, start, least + int(2 * rest >= size)) AS next_threshold",
    )
    updated_cols = {
        "threshold": F.coalesce("next_threshold", "threshold"),
        "budget": F.col("rest"),
        "open": F.coalesce("divisible", F.lit(False)),
    }
    return (
        state.join(updates, "stratum", "left")
        .withColumns(updated_cols)
        .select(*state.columns)
    )
