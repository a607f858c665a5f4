"""String expressions with strict handling of whitespace, numbers and line endings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\r\f\v"

_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
# One required decimal place, and enough optional ones for the smallest double.
_PLAIN_FORMAT = "0.0" + "#" * 339


def strip(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace. Unlike ``trim``, this also removes tabs and line endings."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the regex matches all of ``text``. A dot matches any character except a line feed."""
    return text.rlike(rf"(?d)\A(?:{pattern})\z")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, or null if invalid. A plain cast would also accept ``nan`` and ``1d``."""
    return F.when(is_full_match(text, _DECIMAL_PATTERN), text.try_cast("double"))


def format_decimal(number: Column | str) -> Column:
    """Format a double as its shortest round-trip string without scientific notation, e.g. ``500.0``, ``0.00005``."""
    return F.call_function("format_number", number, F.lit(_PLAIN_FORMAT))


def split_lines(
    text: Column | str, extra_line_endings: Sequence[str] = ("\r\n",)
) -> Column:
    """Split ``text`` on line feeds and ``extra_line_endings``. A trailing line ending does not add an empty line."""
    normalized = text
    for line_ending in extra_line_endings:
        normalized = F.replace(normalized, F.lit(line_ending), F.lit("\n"))
    has_trailing_newline = F.endswith(normalized, F.lit("\n"))
    trimmed = F.when(
        has_trailing_newline, F.left(normalized, F.length(normalized) - 1)
    ).otherwise(normalized)
    return F.when(F.octet_length(text) > 0, F.split(trimmed, "\n"))
