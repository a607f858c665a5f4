"""Write pages to WARC files, read WARC records, and assemble the records into captures.

Each fetch produces a response or revisit record plus request and metadata records, in any order and possibly in
different files. The records reference each other through ``WARC-Concurrent-To`` and are joined on those ids.
"""

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby, pairwise
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.llm.arrays import run_bounds
from waypulse.llm.documents import MAX_BROADCAST_IDS
from waypulse.llm.groups import with_group_totals
from waypulse.llm.rowwise import spark_to_arrow_schema, to_record_batches, flat_map
from waypulse.llm.warc_format import (
    Record,
    format_fields,
    format_record,
    parse_fields,
    parse_records,
    sha1_base32,
    split_http,
)
from waypulse.operators.key_filter import split_by_bloom_filter
from waypulse.operators.skew import salted_join
from waypulse.sources import folders
from waypulse.workspace import materialize

RECORD_SCHEMA = (
    "file string, record_id string, record_type string, target_uri string, date string, concurrent_to array<string>,"
    " refers_to string, stated_digest string, http_status int, http_head string, fields map<string, string>,"
    " payload_bytes long, payload_digest string, payload binary"
)

_CAPTURE_TYPES = ("response", "revisit", "resource")
_COMPANION_TYPES = ("request", "metadata")
_CORRUPT_RECORD_TYPE = "damage"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    pages_per_file: int = 50_000,
) -> None:
    """Atomically write ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in the new directory ``path``.

    Each page produces a request, a response, and a metadata record with its ``page-id``. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the largest id stores the payload, and the others
    become revisit records that refer to it.

    Null html is written as an empty payload, and a missing URL defaults to ``urn:page:<id>``. Rows with a null id are
    dropped. Duplicate rows produce identical record ids, which :func:`assemble_captures` deduplicates. Empty input
    produces an empty directory. Other columns are ignored.
    """
    payload = (
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload")
    )
    valid_pages = pages.filter(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"), "url", payload
    )
    valid_pages = valid_pages.withColumn("content", F.xxhash64("url", "payload"))
    marked_pages = _mark_revisits(
        valid_pages, _find_revisits(valid_pages, min_revisit_bytes)
    )
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = marked_pages.select(
        "page_id", "content", F.make_valid_utf8("url"), "payload", "original"
    )
    compressed = flat_map(
        captures,
        lambda *page: [(_compress_records(_build_page_records(*page, date)),)],
        "value binary",
    )

    def write_files(staging_dir: str) -> None:
        writer = compressed.select(F.col("value").cast("string")).write.option(
            "maxRecordsPerFile", pages_per_file
        )
        writer.text(staging_dir, compression="none", lineSep="\0")
        for name in folders.children(pages.sparkSession, staging_dir, "part-"):
            folders.move(
                pages.sparkSession,
                f"{staging_dir}/{name}",
                f"{staging_dir}/{name.removesuffix('.txt')}.warc.gz",
            )

    folders.publish(pages.sparkSession, path, write_files)


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Recursively read the ``.warc.gz`` and ``.warc`` files at ``path``, returning one row per record.

    ``payload`` is the content block without HTTP headers, or null if ``payloads`` is false. ``payload_bytes`` and
    ``payload_digest`` are always computed, and ``fields`` holds the parsed content of a WARC fields block. Compressed
    files of any size are streamed; uncompressed files are loaded into memory and must be under 2 GB.

    Malformed records are skipped, and compressed files are read as far as possible. Each corrupt file gets an extra row
    whose ``record_type`` is ``damage``; see :func:`find_corrupt_archives`.
    """
    # Spark reads a compressed file sequentially in one task. Every header line has a CR, so the chunks stay small.
    reader = spark.read.options(recursiveFileLookup=True, ignoreCorruptFiles=True)
    compressed = reader.text(path, lineSep="\r", pathGlobFilter="*.warc.gz")
    compressed = compressed.selectExpr(
        "_metadata.file_path AS file", "concat(binary(value), X'0D') AS chunk"
    )
    uncompressed = _files(spark, path, "*.warc").select(
        "_metadata.file_path", "content"
    )
    schema = spark_to_arrow_schema(RECORD_SCHEMA)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks_by_file = groupby(_iter_file_chunks(batches), key=lambda chunk: chunk[0])
        records = (
            (file, record)
            for file, chunks in chunks_by_file
            for record in _parse_archive(file, chunks)
        )
        return to_record_batches(
            (_record_to_row(file, record, payloads) for file, record in records), schema
        )

    return compressed.union(uncompressed).mapInArrow(parse_partition, RECORD_SCHEMA)


def find_corrupt_archives(records: DataFrame, path: str) -> DataFrame:
    """Return ``(file, whole_records)`` for the archives at ``path`` that :func:`read_records` could not fully read."""
    is_corrupt = F.col("record_type").eqNullSafe(_CORRUPT_RECORD_TYPE)
    file_stats = records.groupBy("file").agg(
        F.count_if(~is_corrupt).alias("whole_records"),
        F.bool_or(is_corrupt).alias("bad"),
    )
    all_files = _files(records.sparkSession, path, "*.{warc,warc.gz}").select(
        F.col("_metadata.file_path").alias("file")
    )
    return (
        all_files.join(file_stats, "file", "left")
        .filter("bad IS NOT FALSE")
        .drop("bad")
        .fillna(0)
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return ``capture_id``, ``record``, ``requests`` and ``metadata`` for each response, revisit or resource.

    Links are followed in both directions, and metadata may link through the request. For a revisit, ``original`` holds
    the ``record`` and ``metadata`` of the referenced capture, or null if that capture is not in ``records``.

    Records are deduplicated by id, and those with a null id are dropped. An orphaned request or metadata record gets
    its own row with a null ``record``. Empty input returns an empty result.
    """
    valid_records = records.filter("record_id IS NOT NULL").filter(
        F.col("record_type").isin(*_CAPTURE_TYPES, *_COMPANION_TYPES)
    )
    records = materialize(
        valid_records.withColumn(
            "is_capture", F.col("record_type").isin(*_CAPTURE_TYPES)
        )
    )
    record_struct = F.struct(*valid_records.columns)
    companions = records.filter("NOT is_capture").dropDuplicates(["record_id"])
    linked = companions.join(_link_records_to_captures(records), "record_id", "left")
    parts = linked.select(
        F.coalesce("capture_id", "record_id").alias("capture_id"),
        record_struct.alias("part"),
    )
    parts = parts.union(records.filter("is_capture").select("record_id", record_struct))

    def filter_by_type(*types: str) -> Column:
        return F.when(F.col("part.record_type").isin(*types), F.col("part"))

    def compare_ids(left: Column, right: Column) -> Column:
        return (left.record_id > right.record_id).cast("int") - (
            left.record_id < right.record_id
        ).cast("int")

    captures = parts.groupBy("capture_id").agg(
        F.first(filter_by_type(*_CAPTURE_TYPES), ignorenulls=True).alias("record"),
        F.array_sort(F.collect_list(filter_by_type("request")), compare_ids).alias(
            "requests"
        ),
        F.array_sort(F.collect_list(filter_by_type("metadata")), compare_ids).alias(
            "metadata"
        ),
    )
    return _resolve_revisits(materialize(captures))


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Materialize a mapping from duplicate pages to their ``original``, keyed by page id and content hash."""
    eligible_pages = pages.filter(F.length("payload") >= min_bytes)
    digests = eligible_pages.select(
        "page_id", "content", F.sha2("payload", 256).alias("digest")
    )
    grouped = with_group_totals(
        materialize(digests), "digest", original=F.max(F.struct("page_id", "content"))
    )
    return materialize(
        grouped.filter("page_id != original.page_id").drop("digest").distinct()
    )


def _mark_revisits(pages: DataFrame, revisits: DataFrame) -> DataFrame:
    """Add each page's ``original``. If ``revisits`` is too large to broadcast, shuffle only Bloom filter matches."""
    join_keys = ["page_id", "content"]
    # A revisit row is roughly four times the size of an id.
    if revisits.count() <= MAX_BROADCAST_IDS // 4:
        return pages.join(F.broadcast(revisits), join_keys, "left")
    candidates, unmatched = split_by_bloom_filter(pages, revisits.select("page_id"))
    return candidates.join(revisits, join_keys, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _record_id(record_type: str, page_id: int, content_hash: int, date: str) -> str:
    """Build a deterministic id, so revisits can reference their originals and task retries write identical records."""
    digest = hashlib.sha1(
        f"{record_type} {page_id} {content_hash} {date}".encode()
    ).digest()
    return f"<{uuid.UUID(bytes=digest[:16], version=5).urn}>"


def _build_page_records(
    page_id: int,
    content_hash: int,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> list[bytes]:
    uri = quote(url, _URI_PUNCTUATION) if url else f"urn:page:{page_id}"
    host, _, resource = uri.partition("#")[0].partition("://")[2].partition("/")
    capture_id = _record_id("capture", page_id, content_hash, date)

    def build_record(
        record_type: str, content_type: str, block: bytes, fields: dict[str, str]
    ) -> bytes:
        record_id = (
            _record_id(record_type, page_id, content_hash, date)
            if record_type in _COMPANION_TYPES
            else capture_id
        )
        base_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return format_record(
            {**base_fields, **fields, "Content-Type": content_type}, block
        )

    link_fields = {"WARC-Concurrent-To": capture_id}
    fields = {"WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}"}
    record_type, block = "response", _HTTP_HEADER_TEMPLATE % len(payload) + payload
    if original:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = _record_id(
            "capture", original["page_id"], original["content"], date
        )
        record_type, block = "revisit", _HTTP_HEADER_TEMPLATE % len(payload)
    request = f"GET /{resource} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    return [
        build_record(
            "request", "application/http; msgtype=request", request, link_fields
        ),
        build_record(record_type, "application/http; msgtype=response", block, fields),
        build_record(
            "metadata",
            "application/warc-fields",
            format_fields({"page-id": page_id}),
            link_fields,
        ),
    ]


def _compress_records(records: list[bytes]) -> bytes:
    """Compress each record as its own gzip member to allow random access, omitting the trailing NUL byte.

    The text writer restores that byte as its line separator. A gzip member ends with its uncompressed size in
    little-endian order, so an empty member is appended if the final byte is nonzero.
    """
    members = b"".join(
        gzip.compress(record, compresslevel=1, mtime=0) for record in records
    )
    return (members + gzip.compress(b"", mtime=0) if members[-1] else members)[:-1]


def _files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    return spark.read.format("binaryFile").load(
        path, recursiveFileLookup=True, pathGlobFilter=pattern
    )


def _parse_archive(file: str, chunks: Iterable[tuple[str, bytes]]) -> Iterator[Record]:
    """Yield a file's complete records, followed by a marker record if the file is corrupt.

    Each chunk of a compressed file ends in a carriage return. An intact file therefore has an extra trailing carriage
    return, while a file truncated after a record is missing that record's final line feed.
    """
    is_compressed = file.endswith(".gz")
    whitespace_flags = set()
    content = chain((data for _, data in chunks), [b"\n" * is_compressed])
    yield from parse_records(
        content, lambda skipped: whitespace_flags.add(skipped.isspace())
    )
    if False in whitespace_flags or is_compressed and not whitespace_flags:
        yield Record([("warc-type", _CORRUPT_RECORD_TYPE)], b"")


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for start, stop in pairwise(
            run_bounds(batch["file"].dictionary_encode().indices.to_numpy())
        ):
            chunks = pa.ListArray.from_arrays(
                [start, stop], batch["chunk"].cast(pa.binary())
            )
            yield batch["file"][start].as_py(), pc.binary_join(chunks, b"")[0].as_py()


def _record_to_row(file: str, record: Record, include_payload: bool) -> tuple:
    header = dict(record.fields)
    content_type = header.get("content-type", "").lower()
    is_http = "application/http" in content_type
    status, http_head, payload = (
        split_http(record.block) if is_http else (None, None, record.block)
    )
    return (
        file,
        *map(
            header.get, ("warc-record-id", "warc-type", "warc-target-uri", "warc-date")
        ),
        [value for name, value in record.fields if name == "warc-concurrent-to"],
        *map(header.get, ("warc-refers-to", "warc-payload-digest")),
        status,
        http_head,
        (
            dict(parse_fields(payload))
            if "application/warc-fields" in content_type
            else None
        ),
        len(payload),
        sha1_base32(payload),
        payload if include_payload else None,
    )


def _link_records_to_captures(records: DataFrame) -> DataFrame:
    """Return ``(record_id, capture_id)`` for records linked to a capture directly or via one intermediate record."""
    references = records.select("record_id", F.explode("concurrent_to").alias("other"))
    links = references.union(references.select("other", "record_id"))
    captures = records.filter("is_capture").select(F.col("record_id").alias("other"))
    direct = materialize(
        links.join(captures, "other", "left_semi").selectExpr(
            "record_id", "other AS capture_id"
        )
    )
    unmatched = links.join(direct, "record_id", "left_anti")
    indirect = unmatched.join(
        direct.withColumnRenamed("record_id", "other"), "other"
    ).select("record_id", "capture_id")
    return direct.union(indirect).distinct()


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    """Join only the revisits to their originals, salting the key because many may refer to the same response."""
    is_revisit = F.col("record.record_type").eqNullSafe("revisit")
    revisits = captures.filter(is_revisit).withColumn(
        "refers_to", F.col("record.refers_to")
    )
    originals = captures.selectExpr(
        "capture_id AS refers_to", "struct(record, metadata) AS original"
    )
    resolved = salted_join(
        revisits, originals, ["refers_to"], ["capture_id"], "left"
    ).drop("refers_to")
    return captures.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)
