"""Tests for lossless WARC round trips and capture assembly from synthetic and deliberately corrupted files."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path
from urllib.parse import unquote

import pytest

from tests.support import NOON, make_df, collect_rows
from waypulse.llm.documents import read_corpus_table
from waypulse.llm.queries import archived_pages
from waypulse.llm.warc import (
    assemble_captures,
    find_corrupt_archives,
    read_records,
    write_archives,
)
from waypulse.llm.warc_format import format_record, parse_records

PAGES_SCHEMA = "page_id bigint, url string, html string, payload int, original int"


def record(record_type, record_id, block=b"", **fields):
    headers = {
        f"WARC-{name.replace('_', '-')}": value for name, value in fields.items()
    }
    return format_record(
        {"WARC-Type": record_type, "WARC-Record-ID": record_id, **headers}, block
    )


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


@pytest.mark.parametrize("broadcast_ids", [10**6, 0])
def test_deduplicates_payloads_keeping_highest_page_id(
    spark, small_data_dir, inputs, monkeypatch, broadcast_ids
):
    monkeypatch.setattr("waypulse.llm.warc.MAX_BROADCAST_IDS", broadcast_ids)
    pages = collect_rows(read_corpus_table(spark, small_data_dir, "pages"))
    pages += [
        (1000 + i, None, html)
        for i, html in enumerate([pages[0][2], None, "", *["hot"] * 300])
    ]
    make_df(spark, PAGES_SCHEMA, [*pages, *pages[-2:], (None, "x", "y")]).repartition(
        3
    ).write.parquet(f"{inputs}/pages.parquet")
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    canonical_ids = {payload: page_id for page_id, payload in payloads.items()}
    assert collect_rows(archived_pages(spark, inputs)) == [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]


def test_payloads_round_trip_with_one_gzip_member_per_record(spark, output):
    embedded_record = record("response", "<inner>").decode()
    htmls = [f"é\0\r\r\n\r\n{embedded_record}\r", "x" * 2**24, "small", "small"]
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (i, "http://a.example/é b\r\nWARC-Type: x", html)
            for i, html in enumerate(htmls)
        ],
    )
    write_archives(pages, output, NOON, min_revisit_bytes=6, pages_per_file=3)
    files = [path.read_bytes() for path in Path(output).glob("*.warc.gz")]
    members = [
        member for content in files for member in iter_gzip_members(content) if member
    ]
    assert [len(list(parse_records([member]))) for member in members] == [1] * 12

    captures = assemble_captures(read_records(spark, output)).selectExpr(
        "metadata[0].fields['page-id'] AS page",
        "record.*",
        "size(requests) AS requests",
    )
    assert collect_rows(captures, "page", "payload") == [
        (str(i), html.encode()) for i, html in enumerate(htmls)
    ]
    assert set(
        collect_rows(captures, "target_uri", "date", "http_status", "requests")
    ) == {
        (
            "http://a.example/%C3%A9%20b%0D%0AWARC-Type:%20x",
            "2025-04-13T12:00:00Z",
            200,
            1,
        )
    }
    with pytest.raises(FileExistsError):
        write_archives(pages.limit(0), output, NOON)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 10_000])
def test_parser_recovers_after_malformed_record(chunk_bytes):
    good = record("resource", "<good>", b"abc")
    bad = record("resource", "<bad>", b"abc")
    malformed = [
        b"junk",
        bad.replace(b": 3", b": 9"),
        bad.replace(b": 3", b": x"),
        bad[:-1],
    ]
    data = good.join(malformed)
    records = parse_records(
        data[start : start + chunk_bytes] for start in range(0, len(data), chunk_bytes)
    )
    assert [(dict(fields)["warc-record-id"], block) for fields, block in records] == [
        ("<good>", b"abc")
    ] * 3


def test_truncated_archive_yields_complete_records_and_is_reported(spark, tmp_path):
    members = [
        gzip.compress(record("resource", f"<{i}>", bytes(range(256)) * 9))
        for i in range(3)
    ]
    archive = b"".join(members)
    last_offset = len(members[0]) + len(members[1])
    truncated_sizes = {
        "in the first": 20,
        "in a header": last_offset + 4,
        "in a record": last_offset + 200,
        "in the trailer": len(archive) - 3,
    }
    for name, size in {"whole": len(archive), **truncated_sizes}.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(archive[:size])
    (tmp_path / "plain.warc").write_bytes(gzip.decompress(archive))
    (tmp_path / "plain and cut.warc").write_bytes(gzip.decompress(archive)[:-50])
    records = read_records(spark, str(tmp_path))
    corrupt_archives = collect_rows(find_corrupt_archives(records, str(tmp_path)))
    recovered_counts = {
        unquote(Path(file).name).split(".")[0]: record_count
        for file, record_count in corrupt_archives
    }
    assert recovered_counts == {
        "in the first": 0,
        "in a header": 2,
        "in a record": 2,
        "in the trailer": 3,
        "plain and cut": 2,
    }
    assert collect_rows(assemble_captures(records), "capture_id") == [
        ("<0>",),
        ("<1>",),
        ("<2>",),
    ]


def test_joins_captures_across_files_regardless_of_reference_direction(spark, tmp_path):
    first = [
        record("warcinfo", "<info>"),
        record("request", "<q1>"),
        record("response", "<r2>"),
        record("revisit", "<r3>", Refers_To="<r1>"),
        record("revisit", "<r4>", Refers_To="<elsewhere>"),
    ]
    second = [
        record("response", "<r1>", Concurrent_To="<q1>"),
        record("metadata", "<m1>", Concurrent_To="<q1>"),
        record("metadata", "<m0>", Concurrent_To="<r1>"),
        *[record("request", "<q2>", Concurrent_To="<r2>")] * 2,
        record("request", "<unanswered>", Concurrent_To="<lost>"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(second)))
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    id_exprs = [
        "requests.record_id AS requests",
        "metadata.record_id AS metadata",
        "original.record.record_id AS original",
    ]
    assert collect_rows(
        captures.selectExpr("capture_id", "record.record_type", *id_exprs)
    ) == [
        ("<r1>", "response", ["<q1>"], ["<m0>", "<m1>"], None),
        ("<r2>", "response", ["<q2>"], [], None),
        ("<r3>", "revisit", [], [], "<r1>"),
        ("<r4>", "revisit", [], [], None),
        ("<unanswered>", None, ["<unanswered>"], [], None),
    ]


def test_empty_input_returns_no_captures(spark, output):
    write_archives(make_df(spark, PAGES_SCHEMA, []), output, NOON)
    assert assemble_captures(read_records(spark, output)).count() == 0
