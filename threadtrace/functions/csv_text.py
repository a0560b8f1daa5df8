"""Split the text of a delivered CSV file into records and fields, inside the JVM.

Spark's CSV reader is unsuitable for evidence: it rewrites line breaks inside quotes, accepts a
file truncated inside a quoted field, and cannot distinguish an empty third field from a missing
one. These patterns use only possessive quantifiers, so they run in linear time and constant stack
space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
# A quote opens a quoted section only at the start of a field.
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,\r\n]*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_RECORD_END = r"(?:[\r\n]|\z)"
_BLANK_LINES = r"(?:[ \t]*+[\r\n])*+(?![ \t]*+\z)"


def strip_byte_order_mark(content: Column) -> Column:
    has_bom = content.startswith(BYTE_ORDER_MARK)
    return F.when(has_bom, F.substr(content, F.lit(2))).otherwise(content)


def is_well_formed(text: Column) -> Column:
    """Check that every quote is closed and no record has more than two fields."""
    return text.rlike(rf"\A(?:{_FIELD}(?:,{_FIELD})?+{_RECORD_END})*+\z")


def has_unclosed_quote(text: Column) -> Column:
    return ~text.rlike(rf"\A{_FIELD}(?:[,\r\n]{_FIELD})*+\z")


def extract_complete_records(text: Column) -> Column:
    """Extract the raw records before any unclosed quote, skipping blank lines."""
    return F.regexp_extract_all(
        text, F.lit(rf"\G{_BLANK_LINES}({_RECORD}){_RECORD_END}"), 1
    )


def first_record_length(text: Column) -> Column:
    """Return the first record's length in characters, including its terminator; 0 if incomplete."""
    return F.length(F.regexp_extract(text, rf"\A{_RECORD}{_RECORD_END}", 0))


def has_extra_fields(record: Column) -> Column:
    return record.rlike(rf"\A{_FIELD},{_FIELD},")


def extract_first_field(record: Column) -> Column:
    """Extract the raw first field, including any quotes."""
    return F.regexp_extract(record, rf"\A{_FIELD}", 0)


def unquote_field(field: Column) -> Column:
    quoted_content = F.regexp_extract(field, rf'\A"({_QUOTED_CONTENT})"', 1)
    suffix = F.regexp_replace(field, rf'\A"{_QUOTED_CONTENT}"', "")
    unquoted = F.concat(F.replace(quoted_content, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def null_if_missing(value: Column, missing_tokens: Sequence[str]) -> Column:
    return F.when(~value.isin("", *missing_tokens), value)
