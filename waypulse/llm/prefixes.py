"""Prefix filtering (Xiao et al., 2008): similar sets share at least one of their rarest elements.

Pages built from the same template share MinHash buckets without being near duplicates. Their rarest shingles are
page-specific, so grouping by those separates them without losing any pair that meets the similarity threshold.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypulse.llm.documents import store
from waypulse.llm.groups import with_group_totals


def build_prefix_groups(elements: DataFrame, percent: int) -> DataFrame:
    """Return candidate groups as ``(group, doc_id, probe)``.

    ``elements`` is a materialized table of ``(doc_id, size, element)``. Any two sets with at least ``percent``
    similarity share a group in which one is a probe, because their rarest common element falls within the smaller
    set's shorter prefix. Groups with identical members are deduplicated.
    """
    shared_elements = with_group_totals(
        elements, "element", holders=F.count("*")
    ).filter("holders > 1")
    # Elements unique to one set would sort first but were filtered out, so rank from most to least frequent.
    frequency_rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("holders"), "element")
    )
    prefixes = shared_elements.withColumn("from_end", frequency_rank).filter(
        f"100 * from_end >= {percent} * size"
    )
    is_probe = F.expr(f"{100 + percent} * from_end >= {2 * percent} * size").alias(
        "probe"
    )
    members = store(
        prefixes.select(F.col("element").alias("group"), "doc_id", is_probe)
    )
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("members"),
        F.bool_or("probe").alias("probed"),
        F.bit_xor(F.xxhash64("doc_id", "probe")).alias("who"),
    )
    unique_groups = (
        group_stats.filter("members > 1 AND probed")
        .groupBy("members", "who")
        .agg(F.min("group").alias("group"))
    )
    return members.join(store(unique_groups.select("group")), "group", "left_semi")
