"""Parse date strings into naive timestamps using ``strptime``-style formats, without raising.

Spark's datetime patterns are unsuitable for exports: they map every two-digit year to this century
and reject repeated or non-breaking spaces. Instead, the format is translated to a regex and the
timestamp is built from the captured fields. The format is a column, so it can vary by export; for
a literal format, Catalyst constant-folds the translation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month and weekday names.
_MONTHS = (
    "january february march april may june july august september october november december"
).split()
_WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()

# Regex for each supported directive.
_DIRECTIVE_PATTERNS = {
    "Y": "(?!0000)[0-9]{4}",
    "y": "[0-9]{2}",
    "m": "1[0-2]|0?[1-9]",
    "d": "3[01]|[12][0-9]|[0 ]?[1-9]",
    "j": "36[0-6]|3[0-5][0-9]|[12][0-9]{2}|0?[1-9][0-9]|0{0,2}[1-9]",
    "H": "2[0-3]|[01]?[0-9]",
    "I": "1[0-2]|0?[1-9]",
    "M": "[0-5]?[0-9]",
    "S": "6[01]|[0-5]?[0-9]",
    "p": "AM|PM",
    "f": "[0-9]{1,9}",
    "B": "|".join(_MONTHS),
    "b": "|".join(name[:3] for name in _MONTHS),
    "A": "|".join(_WEEKDAYS),
    "a": "|".join(name[:3] for name in _WEEKDAYS),
}
# Shorthand directives and their expansions in the C locale.
_SHORTHANDS = {"%c": "%a %b %d %H:%M:%S %Y", "%x": "%m/%d/%y", "%X": "%H:%M:%S"}
_WHITE_SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
# Two-digit years map to the 100-year range starting at this year.
_PIVOT_YEAR = 1969

# Registered formats are not reviewed before use, so they must be unambiguous.
_SUPPORTED_FORMAT_PATTERN = (
    r"(?s)\A"
    r"(?!.*(%.).*\1)"  # no duplicate directives
    r"(?!.*%.%)"  # directives must be separated
    r"(?!.*%(?![YymdHIMSp]))"  # no unsupported directives
    r"(?=.*%m)(?=.*%d)(?=.*%M)"
    r"(?:(?=.*%y)(?!.*%Y)|(?=.*%Y)(?!.*%y))"
    r"(?:(?=.*%H)(?!.*%[Ip])|(?=.*%I)(?=.*%p)(?!.*%H))"
)


def _expand_shorthands(datetime_format: str) -> str:
    """Expand ``%c``, ``%x`` and ``%X`` into their component directives."""
    return re.sub(
        "%.", lambda match: _SHORTHANDS.get(match[0], match[0]), datetime_format
    )


def validate_datetime_format(datetime_format: str) -> None:
    """Raise ``ValueError`` if a format has no directives, an unknown one, or a duplicate field."""
    codes = re.findall("(?s)%(.?)", _expand_shorthands(datetime_format))
    directives = [code for code in codes if code != "%"]
    fields = (
        "".join(directives)
        .translate(str.maketrans("ybBIa", "YmmHA"))
        .replace("j", "md")
    )
    if (
        not directives
        or not set(directives) <= _DIRECTIVE_PATTERNS.keys()
        or len(set(fields)) < len(fields)
    ):
        supported = " ".join(
            [*(f"%{code}" for code in _DIRECTIVE_PATTERNS), *_SHORTHANDS]
        )
        raise ValueError(
            f"Unsupported date format {datetime_format!r}: use {supported}, and give each field once"
        )


def is_supported_format(datetime_format: Column) -> Column:
    """Check that a registered format has a numeric date and time with separators between fields."""
    return datetime_format.rlike(_SUPPORTED_FORMAT_PATTERN)


def build_date_parser(datetime_format: Column) -> Column:
    """Compile a supported format into a parser struct for ``parse_datetime``.

    The struct contains a regex ``pattern`` with one capture group per directive, and the
    ``directives`` in group order.
    """
    pattern = F.regexp_replace(datetime_format, r"[\p{Punct}&&[^%]]", r"\\$0")
    pattern = F.regexp_replace(
        pattern, _WHITE_SPACE, _WHITE_SPACE.replace("\\", "\\\\")
    )
    pattern = F.replace(pattern, F.lit("%%"), F.lit(r"\x25"))
    for directive, regex in _DIRECTIVE_PATTERNS.items():
        pattern = F.replace(pattern, F.lit(f"%{directive}"), F.lit(f"({regex})"))
    return F.struct(
        F.concat(F.lit(r"(?i)\A"), pattern, F.lit(r"\z")).alias("pattern"),
        F.regexp_replace(datetime_format, "%%|%(.)|[^%]", "$1").alias("directives"),
    )


def build_fixed_date_parser(datetime_format: str) -> Column:
    """Call ``build_date_parser`` with a literal format, expanding any shorthand directives."""
    return build_date_parser(F.lit(_expand_shorthands(datetime_format)))


def parse_datetime(text_col: str, parser_col: str) -> Column:
    """Parse ``text_col`` as ``timestamp_ntz``, returning null for a mismatch or an invalid date.

    ``parser_col`` names a column created by ``build_date_parser``. As with ``strptime``, missing
    fields default to 1900-01-01 00:00:00, and weekday names are not validated against the date.
    """

    def field_sql(directive: str) -> str:
        group = f"instr({parser_col}.directives, '{directive}')"
        return f"if({group} > 0, regexp_extract({text_col}, {parser_col}.pattern, {group}), NULL)"

    def int_sql(directive: str) -> str:
        return f"try_cast({field_sql(directive)} AS INT)"

    pivoted_year = f"{_PIVOT_YEAR} + pmod({int_sql('y')} - {_PIVOT_YEAR}, 100)"
    month_abbr = f"lower(coalesce({field_sql('b')}, left({field_sql('B')}, 3)))"
    month_from_name = (
        f"find_in_set({month_abbr}, '{_DIRECTIVE_PATTERNS['b'].replace('|', ',')}')"
    )
    hour_from_12h = f"{int_sql('I')} % 12 + if({field_sql('p')} RLIKE '[Pp]', 12, 0)"
    fraction = f"try_cast('0.' || left({field_sql('f')}, 6) AS DECIMAL(6, 6))"
    seconds = f"coalesce({int_sql('S')}, 0) + coalesce({fraction}, 0)"
    # Adding an interval rolls seconds 60 and 61 into the next minute and day 366 into the next year.
    return F.expr(f"""if({text_col} RLIKE {parser_col}.pattern,
            try_make_timestamp_ntz(
                coalesce({int_sql("Y")}, {pivoted_year}, 1900),
                coalesce({int_sql("m")}, {month_from_name}, 1),
                coalesce({int_sql("d")}, 1),
                coalesce({int_sql("H")}, {hour_from_12h}, 0),
                coalesce({int_sql("M")}, 0),
                0
            ) + make_dt_interval(coalesce({int_sql("j")}, 1) - 1, 0, 0, {seconds}),
            NULL)""")
