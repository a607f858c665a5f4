"""Harmonic packing of tokenized documents into sequences of a fixed capacity (Lee and Lee, 1985).

A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` belongs to class ``k``, whose bins are full
at exactly ``k`` pieces. That takes no search and no coordination, so each task packs its own documents in one pass,
with one open bin per class, and neither texts nor tokens are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.llm.arrays import release_memory, text_slices
from waypulse.llm.documents import id_and_text
from waypulse.llm.rowwise import arrow_schema, batches_of
from waypulse.llm.tokens import Encoder

ID_BYTES = 4
SEQUENCES = (
    "sequence_id long, tokens binary,"
    " pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)

_SEQUENCES_PER_TASK = 2**32


class Piece(NamedTuple):
    """The ``ids`` that follow the first ``start`` of a document's ``doc_tokens``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    classes: int = 16,
    max_slack: int = 48,
    escape_special: bool = False,
) -> DataFrame:
    """One row per sequence: its ``tokens`` as little-endian unsigned 32-bit ids, unpadded, and its ``pieces``.

    ``tokenizer`` is the content of a tokenizer file; every document ends in ``end_id``. A piece that would leave over
    ``max_slack`` tokens of its share of a bin empty is cut; with ``max_slack=capacity``, only documents longer than
    a sequence are. Sequence ids are unique but not consecutive, and a retried task gives the same sequences.
    The string of a special token in a text becomes that token, unless ``escape_special`` has it spelt out.

    A null text is an empty one, which is just ``end_id``. Every row is packed, also one with a null id, and a
    repeated row as often as it occurs, as upsampling needs. No rows give none. Other columns are ignored.
    """
    if capacity < 1 or classes < 1 or max_slack < 0:
        raise ValueError(
            "capacity and classes must be positive, and max_slack not negative"
        )
    # A Python worker keeps a broadcast value from task to task, and with it the words that its encoder has learnt.
    shared = docs.sparkSession.sparkContext.broadcast({"definition": tokenizer})
    schema = arrow_schema(SEQUENCES)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        release_memory()
        if "encoder" not in shared.value:
            shared.value["encoder"] = Encoder(
                shared.value["definition"], escape_special
            )
        encoder = shared.value["encoder"]
        end = np.array([end_id], "<u4")
        for batch in text_slices(batches):
            ids, offsets = encoder.encode(batch["text"])
            for doc_id, first, last in zip(
                batch["doc_id"].to_pylist(), offsets, offsets[1:]
            ):
                document = np.concatenate((ids[first:last], end))
                start = 0
                for length in piece_lengths(
                    len(document), capacity, classes, max_slack
                ):
                    yield Piece(
                        doc_id, start, len(document), document[start : start + length]
                    )
                    start += length

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        bins = enumerate(harmonic_bins(pieces(batches), capacity, classes), first_id)
        return batches_of(
            (_sequence(number, content) for number, content in bins), schema
        )

    texts = id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(pack, SEQUENCES)


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of the packed ``sequences``, with its own ``tokens`` cut out of its sequence."""
    own_tokens = F.expr(
        f"substring(tokens, int(offset) * {ID_BYTES} + 1, int(length) * {ID_BYTES})"
    )
    return sequences.select("sequence_id", F.inline("pieces"), "tokens").withColumn(
        "tokens", own_tokens
    )


def piece_lengths(
    length: int, capacity: int, classes: int, max_slack: int
) -> Iterator[int]:
    """Whole sequences, then the rest. A rest too short for its class gives up a piece that just fills the next."""
    while length:
        per_bin = capacity // length
        stays_whole = (
            per_bin >= classes
            or per_bin > 0
            and capacity // per_bin - length <= max_slack
        )
        piece = length if stays_whole or length == 1 else capacity // (per_bin + 1)
        yield piece
        length -= piece


def harmonic_bins(
    pieces: Iterable[Piece], capacity: int, classes: int
) -> Iterator[list[Piece]]:
    """Fill each class's bins by count, and those of the last class, which has all the smallest pieces, by next fit."""
    open_bins, smallest_load = defaultdict(list), 0
    for piece in pieces:
        size_class = min(capacity // len(piece.ids), classes)
        if size_class == classes:
            if smallest_load + len(piece.ids) > capacity:
                yield open_bins.pop(classes)
                smallest_load = 0
            smallest_load += len(piece.ids)
        open_bins[size_class].append(piece)
        if size_class < classes and len(open_bins[size_class]) == size_class:
            yield open_bins.pop(size_class)
    yield from _merge_unfinished(
        [piece for content in open_bins.values() for piece in content], capacity
    )


def _merge_unfinished(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """First fit, longest first, so that a task does not end in a half-empty bin for every class."""
    bins = []
    for piece in sorted(pieces, key=lambda piece: -len(piece.ids)):
        for content in bins:
            if sum(len(other.ids) for other in content) + len(piece.ids) <= capacity:
                content.append(piece)
                break
        else:
            bins.append([piece])
    return bins


def _sequence(sequence_id: int, pieces: list[Piece]) -> tuple:
    offsets = accumulate((len(piece.ids) for piece in pieces), initial=0)
    places = [
        (doc_id, start, len(ids), total, at)
        for (doc_id, start, total, ids), at in zip(pieces, offsets)
    ]
    return sequence_id, b"".join(piece.ids.tobytes() for piece in pieces), places
