"""Serialize and parse WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")
_VERSION_LINE_BYTES = 16
_FIELD = re.compile(r"^([^:\s]+):[ \t]*(.*?)[ \t]*\r?$", re.MULTILINE)
_FOLD = re.compile(r"\r\n[ \t]+")
_STATUS = re.compile(r"HTTP/\S+ ([0-9]{3})\b")


class Record(NamedTuple):
    """A WARC record: ordered header ``fields`` with lowercase names, and a content ``block``."""

    fields: list[tuple[str, str]]
    block: bytes


def sha1_base32(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 payload digest, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize each field as a ``name: value`` line."""
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete record, adding the ``Content-Length`` of its block."""
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b%b" % (
        format_fields(fields),
        len(block),
        block,
        _BLANK_LINE,
    )


def parse_fields(lines: bytes) -> list[tuple[str, str]]:
    """Parse ``name: value`` lines, unfolding continuation lines and lowercasing names."""
    return [
        (name.lower(), value)
        for name, value in _FIELD.findall(
            _FOLD.sub(" ", lines.decode(errors="replace"))
        )
    ]


def split_http(block: bytes) -> tuple[int | None, str, bytes]:
    """Split an HTTP message into its status code (``None`` unless it is a response), header section and body."""
    header, _, body = block.partition(_BLANK_LINE)
    header_text = header.decode("latin-1")
    return (
        int(status_match[1]) if (status_match := _STATUS.match(header_text)) else None,
        header_text,
        body,
    )


def parse_records(
    chunks: Iterable[bytes], on_skip: Callable[[bytes], object] = len
) -> Iterator[Record]:
    """Parse one archive's records from a stream of byte chunks of any size.

    Records with a missing or incorrect ``Content-Length`` are skipped, and parsing resumes at the next version line.
    ``on_skip`` is called with all bytes that are not part of a complete record.
    """
    chunks, buffer = iter(chunks), bytearray()

    def read_chunk() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    def skip(count: int) -> None:
        if skipped := buffer[:count]:
            on_skip(bytes(skipped))
            del buffer[:count]

    def read_record(header_start: int) -> Record | None:
        while (header_end := buffer.find(_BLANK_LINE, header_start)) < 0:
            if not read_chunk():
                return None
        fields = parse_fields(buffer[header_start:header_end])
        start = header_end + len(_BLANK_LINE)
        if not re.fullmatch(
            "[0-9]{1,18}", length := dict(fields).get("content-length", "")
        ):
            return None
        end = start + int(length)
        while len(buffer) < end + len(_BLANK_LINE) and read_chunk():
            pass
        if not buffer.startswith(_BLANK_LINE, end):
            return None
        record = Record(fields, bytes(buffer[start:end]))
        del buffer[: end + len(_BLANK_LINE)]
        return record

    while True:
        while not (version_match := _VERSION_LINE.search(buffer)):
            skip(-_VERSION_LINE_BYTES)
            if not read_chunk():
                skip(len(buffer))
                return
        start, end = version_match.span()
        skip(start)
        if record := read_record(end - start):
            yield record
        else:
            skip(end - start)
