"""Exact deduplication by exchanging Golomb-coded fingerprints (Sanders, Schlag and Müller, 2013).

1. Each partition sorts its text hashes and sends short prefixes (fingerprints) to the receiver for each hash range.
2. The receiver responds to each message with a bitmap of the fingerprints it has seen more than once.
3. Only these candidates' texts are shuffled and compared byte by byte, so hash collisions cannot cause false matches.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypulse.llm.arrays import lengths_to_offsets, run_bounds, slice_text_batches
from waypulse.llm.documents import drop_documents, join_ids, store, get_text_versions
from waypulse.llm.golomb import decode_sorted, encode_sorted
from waypulse.llm.groups import with_group_totals
from waypulse.operators.keyed import last_per_key
from waypulse.workspace import materialize, get_shuffle_partitions

_ROWS_PER_SENDER = 250_000
_ROWS_PER_RECEIVER = 2_000_000
_SALTS_PER_TEXT = 1024


def find_exact_duplicates(
    docs: DataFrame, ignore_case: bool = True, spare_bits: int = 8
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` per document, keeping the largest id for each text.

    With ``ignore_case``, ASCII letters are lowercased before hashing and comparison. Fingerprint width is the bit
    length of the row count plus ``spare_bits``, so at most about one in ``2 ** spare_bits`` unique texts is shuffled
    as a false positive.

    Null text is treated as empty, and texts are never truncated. Rows with a null id are dropped. Rows that share an
    id count as one document, using one of their texts. Empty input gives empty output. Other columns are ignored.
    """
    senders = materialize(_hash_partitions(get_text_versions(docs), ignore_case))
    candidate_ids = store(_find_duplicate_candidates(senders, spare_bits))
    text_groups = _compare_texts(
        join_ids(get_text_versions(docs), candidate_ids, "left_semi"), ignore_case
    )
    digests = last_per_key(senders.select(F.inline("rows")), ["doc_id"], ["version"])
    members = store(
        text_groups.join(digests, ["doc_id", "version"], "left_semi")
        .distinct()
        .drop("version")
    )
    groups = with_group_totals(
        members, "group", keep_id=F.max("doc_id"), group_size=F.count("*")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return digests.join(groups, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Return one row, with all its columns, for each document kept by :func:`find_exact_duplicates`."""
    return drop_documents(
        docs, find_exact_duplicates(docs, ignore_case).filter("NOT kept")
    )


def _normalize_texts(batch: pa.RecordBatch, ignore_case: bool) -> list[bytes]:
    return (
        (pc.ascii_lower(batch["text"]) if ignore_case else batch["text"])
        .cast(pa.binary())
        .to_pylist()
    )


def _hash_partitions(texts: DataFrame, ignore_case: bool) -> DataFrame:
    """Return one row per sender (a partition or a bounded chunk of one), holding its records sorted by text hash."""
    row_type = pa.struct(
        {"digest": pa.binary(), "doc_id": pa.int64(), "version": pa.int64()}
    )

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed_rows = (
            (hashlib.sha256(text).digest(), doc_id, version)
            for batch in slice_text_batches(batches)
            for text, doc_id, version in zip(
                _normalize_texts(batch, ignore_case),
                batch["doc_id"].to_pylist(),
                batch["version"].to_pylist(),
            )
        )
        while rows := sorted(islice(hashed_rows, _ROWS_PER_SENDER)):
            hashes = [int.from_bytes(digest[:8]) >> 1 for digest, _, _ in rows]
            yield pa.record_batch(
                {"rows": pa.array([rows], pa.list_(row_type)), "hashes": [hashes]}
            )

    schema = "rows array<struct<digest: binary, doc_id: long, version: long>>, hashes array<long>"
    return texts.mapInArrow(hash_rows, schema).withColumn(
        "sender", F.monotonically_increasing_id()
    )


def _find_duplicate_candidates(senders: DataFrame, spare_bits: int) -> DataFrame:
    """Return the ids of rows whose fingerprint is not unique."""
    num_rows = senders.agg(F.sum(F.size("hashes"))).first()[0] or 0
    num_bits = min(max(num_rows.bit_length() + spare_bits, 1), 62)
    num_receivers = max(get_shuffle_partitions(senders), num_rows // _ROWS_PER_RECEIVER)
    range_size = 2**num_bits // num_receivers + 1

    def encode_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode each fingerprint once per sender, so a heavily duplicated text cannot overload its receiver."""
        for batch in batches:
            for sender, hashes in zip(batch["sender"].to_pylist(), batch["hashes"]):
                receivers, offsets = np.divmod(
                    np.unique(hashes.values.to_numpy() >> (63 - num_bits)), range_size
                )
                messages = [
                    (
                        receivers[start],
                        sender,
                        start,
                        end - start,
                        encode_sorted(offsets[start:end]),
                    )
                    for start, end in pairwise(run_bounds(receivers))
                ]
                yield pa.record_batch(
                    list(zip(*messages)),
                    names=["owner", "sender", "first", "count", "code"],
                )

    def select_candidates(sender_table: pa.Table, responses: pa.Table) -> pa.Table:
        fingerprints = sender_table["hashes"][0].values.to_numpy() >> (63 - num_bits)
        counts = np.diff(run_bounds(fingerprints))
        is_candidate = counts > 1
        for start, bitmap in zip(
            responses["first"].to_pylist(), responses["bitmap"].to_pylist()
        ):
            is_candidate[
                start + np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
            ] = True
        return pa.table(
            {
                "doc_id": sender_table["doc_id"][0].values.filter(
                    np.repeat(is_candidate, counts)
                )
            }
        )

    sender_hashes = senders.select("sender", "hashes")
    messages = sender_hashes.mapInArrow(
        encode_messages, "owner long, sender long, first long, count long, code binary"
    )
    responses = messages.groupBy("owner").applyInArrow(
        _flag_repeated_fingerprints, "sender long, first long, bitmap binary"
    )
    by_sender = senders.select("sender", "hashes", "rows.doc_id").groupBy("sender")
    return by_sender.cogroup(responses.groupBy("sender")).applyInArrow(
        select_candidates, "doc_id long"
    )


def _flag_repeated_fingerprints(messages: pa.Table) -> pa.Table:
    counts = messages["count"].to_pylist()
    fingerprints = np.concatenate(
        list(map(decode_sorted, messages["code"].to_pylist(), counts))
    )
    _, inverse, sender_counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        sender_counts[inverse] > 1, lengths_to_offsets(counts)[1:-1]
    )
    bitmaps = pa.array(
        [np.packbits(mask).tobytes() for mask in duplicate_masks], pa.binary()
    )
    responses = messages.select(["sender", "first"]).append_column("bitmap", bitmaps)
    return responses.filter([bool(mask.any()) for mask in duplicate_masks])


def _compare_texts(candidates: DataFrame, ignore_case: bool) -> DataFrame:
    """Return ``(doc_id, version, group)``, grouping rows whose normalized texts are byte-identical.

    Each batch is deduplicated locally, so only one representative per text is shuffled. Representatives are then
    pre-aggregated by text and salt, which bounds the rows per text in the final comparison, even under heavy skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            members = defaultdict(list)
            for text, row in zip(
                _normalize_texts(batch, ignore_case),
                batch.select(["doc_id", "version"]).to_pylist(),
            ):
                members[text].append(row)
            yield pa.record_batch(
                {"text": list(members), "members": list(members.values())}
            )

    deduped = candidates.mapInArrow(
        deduplicate_batches,
        "text binary, members array<struct<doc_id: long, version: long>>",
    )
    deduped = materialize(
        deduped.withColumn("delegate", F.monotonically_increasing_id())
    )
    salted = deduped.groupBy("text", F.pmod(F.xxhash64("delegate"), _SALTS_PER_TEXT))
    partial_groups = salted.agg(F.collect_list("delegate").alias("delegates"))
    grouped = partial_groups.withColumn(
        "group", F.min(F.array_min("delegates")).over(Window.partitionBy("text"))
    )
    group_mapping = grouped.select(F.explode("delegates").alias("delegate"), "group")
    return (
        deduped.drop("text")
        .join(group_mapping, "delegate")
        .select(F.inline("members"), "group")
    )
