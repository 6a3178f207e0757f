"""Strict CSV parsing: one record per line, RFC 4180 quoting, no whitespace trimming.

Spark's CSV reader and casts accept stray quotes, padded numbers and partial dates. Ingestion has
to reject those, so it validates the text with these expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking, so matching stays linear in the line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER_PATTERN = r"-?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Required text format for each declared data type.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?",
}


def split_lines(text: Column) -> Column:
    """Split file content on LF or CRLF into non-empty lines, stripping a leading byte order mark."""
    return F.array_remove(F.split(text, r"\A\x{FEFF}|\r?\n"), "")


def split_record(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Returns null if the quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:{_FIELD_PATTERN},)++\z"),
        F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),"), 1),
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a field from `split_record`. Returns null if it is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def strict_cast(text: Column, data_type: str) -> Column:
    """Cast `text` to `data_type`. Returns null if it is malformed, out of range or an invalid date."""
    if data_type == "string":
        return text
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )
