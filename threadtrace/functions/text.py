"""Text helpers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def format_address_list(addresses: Column) -> Column:
    """Format an address array as ``['a@b.test', 'c@d.test']``, escaping newlines as ``\\n``."""
    joined = F.replace(F.array_join(addresses, "', '"), F.lit("\n"), F.lit("\\n"))
    return F.concat(F.lit("['"), joined, F.lit("']"))


def join_in_order(sort_key: Column | str, text: Column, separator: str = "") -> Column:
    """Concatenate a group's strings in sort order. The group (e.g. a slice) must fit in memory."""
    entries = F.sort_array(F.collect_list(F.struct(sort_key, text.alias("text"))))
    return F.array_join(entries["text"], separator)
