from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, export_records, make_df, collect_rows, select
from threadtrace.functions.dates import (
    build_date_parser,
    build_fixed_date_parser,
    is_supported_format,
    parse_datetime,
)
from threadtrace.functions.records import DATE_LABEL
from threadtrace.plans.platforms import date_format_audit
from threadtrace.queries import check_sql, records
from threadtrace.session import overridden
from threadtrace.settings import DATETIME_FORMAT, ExportSettings

SUPPORTED_FORMATS = [
    DATETIME_FORMAT,
    "%Y-%m-%d %H:%M:%S",
    "%d.%m.%y %H:%M",
    "%Y-%m-%dT%H:%M:%SZ",
    "[%p %I|%M]  (%d\\%m$%Y)",
    "%Y年%m月%d日 %H時%M分",
]
SETTINGS_ONLY_FORMATS = [
    "%m/%d/%y",
    "%d %b %Y %H:%M",
    "%A, %B %d, %Y",
    "%Y-%m-%d %H:%M:%S.%f",
    "%Y%m%d %H%M",
    "%m/%d/%y %I:%M",
    "%a %m/%d/%y %H:%M %p",
    "%H:%M %%d",
    "%Y-%j %H:%M",
    "%y%j",
]
UNSUPPORTED_FORMATS = [
    "",
    "%Y-%m-%d %z",
    "%m %b %Y",
    "%Y %j %d",
    "%c %H",
    "%m/%d/%y %Y %H:%M",
    "%m/%d/%y %H:%M:%M",
    "%m/%d/%y %H:%M %",
]


def read(spark, cases: list[tuple]) -> list:
    texts_df = spark.createDataFrame(cases, "text string, format string")
    with_parser_df = texts_df.withColumn("reader", build_date_parser(F.col("format")))
    return [
        ts
        for (ts,) in collect_rows(
            with_parser_df.select(parse_datetime("text", "reader"))
        )
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_default_format(spark, ansi):
    expected = {
        "3/4/24 1:02:03 PM": datetime(2024, 3, 4, 13, 2, 3),
        "03/ 4/24  1:2:3\u202fpm": datetime(2024, 3, 4, 13, 2, 3),
        "1/1/69 12:00:00 AM": datetime(1969, 1, 1),
        "1/1/68 12:00:00 PM": datetime(2068, 1, 1, 12),
        "12/31/99 11:59:61 PM": datetime(2000, 1, 1, 0, 0, 1),
        "3/10/24 2:30:00 AM": datetime(2024, 3, 10, 2, 30),
        "2/29/23 1:00:00 AM": None,
        "1/1/24 13:00:00 PM": None,
        "1/1/24 1:00:62 PM": None,
        "1/1/2024 1:00:00 PM": None,
        "1/1/24 1:00:00PM": None,
        " 1/1/24 1:00:00 PM": None,
        "1/1/24 1:00:00 PM\n": None,
        "١/1/24 1:00:00 PM": None,
        "": None,
        None: None,
    }
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = read(spark, [(text, DATETIME_FORMAT) for text in expected])
    assert dict(zip(expected, actual)) == expected


def test_parsing_matches_strptime_on_fuzzed_dates(spark):
    rng = Random(0)
    cases, expected = [], []
    for _ in range(7000):
        pattern = rng.choice(SUPPORTED_FORMATS + SETTINGS_ONLY_FORMATS)
        ts = datetime(1969, 1, 1) + timedelta(seconds=rng.uniform(0, 3 * 10**9))
        text = ts.strftime(pattern)
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "0", "3", " ", "\t", "t"]) + text[pos + 1 :]
        cases.append((text, pattern))
        try:
            expected.append(datetime.strptime(text, pattern))
        except ValueError:
            expected.append(None)
    assert 1000 < expected.count(None) < 6000
    assert list(zip(cases, read(spark, cases))) == list(zip(cases, expected))


def test_register_format_validation_is_stricter_than_settings(spark):
    all_formats = SUPPORTED_FORMATS + SETTINGS_ONLY_FORMATS + UNSUPPORTED_FORMATS
    formats_df = spark.createDataFrame([(f,) for f in all_formats], "format string")
    assert [
        f
        for (f,) in collect_rows(
            formats_df.filter(is_supported_format(F.col("format")))
        )
    ] == SUPPORTED_FORMATS
    for supported in SUPPORTED_FORMATS + SETTINGS_ONLY_FORMATS:
        ExportSettings(datetime_format=supported)
    for unsupported in UNSUPPORTED_FORMATS:
        with pytest.raises(ValueError, match="Unsupported date format"):
            ExportSettings(datetime_format=unsupported)


@pytest.mark.parametrize("pattern", ["%c", "%x %X %%c"])
def test_shorthand_directives_use_c_locale(spark, pattern):
    timestamps = [datetime(2024, 3, 4, 13, 2, 3), datetime(1999, 12, 31)]
    texts_df = spark.createDataFrame(
        [(ts.strftime(pattern),) for ts in timestamps], "text string"
    )
    parser = build_fixed_date_parser(
        ExportSettings(datetime_format=pattern).datetime_format
    )
    result_df = texts_df.withColumn("reader", parser).select(
        parse_datetime("text", "reader")
    )
    assert [ts for (ts,) in collect_rows(result_df)] == timestamps


def test_day_366_of_non_leap_year_rolls_over_to_next_year(spark):
    cases = [
        (text, "%Y %j") for text in ("2024 366", "2023 366", "2023 367", "2023 000")
    ]
    assert read(spark, cases) == [
        datetime(2024, 12, 31),
        datetime(2024, 1, 1),
        None,
        None,
    ]


def test_truncates_fractional_seconds_to_microseconds(spark):
    cases = [
        (f"2024 7.{digits}", "%Y %S.%f") for digits in ("5", "999999999", "1234567890")
    ]
    base_ts = datetime(2024, 1, 1, 0, 0, 7)
    expected = [
        base_ts.replace(microsecond=500_000),
        base_ts.replace(microsecond=999_999),
        None,
    ]
    assert read(spark, cases) == expected


def test_audit_reports_parse_results_per_export_and_format(spark):
    texts = {
        1: ["3/4/24", "3/4/24", "13/4/24", None, "soon"],
        2: ["4 MAR 2024"],
        3: [None],
    }
    rows = [
        r for n in texts for r in export_records([(DATE_LABEL, t) for t in texts[n]], n)
    ]
    register_df = make_df(
        spark, "export_register", [{"export_id": 1, "datetime_format": "%m/%d/%y"}]
    )
    candidates = ["%m/%d/%y", "%d/%m/%y", "%d %b %Y", DATETIME_FORMAT]
    march_4 = datetime(2024, 3, 4)
    april_3 = datetime(2024, 4, 3)
    april_13 = datetime(2024, 4, 13)
    assert to_multiset(
        date_format_audit(
            make_df(spark, "export_records", rows), register_df, candidates
        )
    ) == to_multiset(
        [
            (1, "%m/%d/%y", 4, 2, march_4, march_4, True),
            (1, "%d/%m/%y", 4, 3, april_3, april_13, False),
            (1, "%d %b %Y", 4, 0, None, None, False),
            (1, DATETIME_FORMAT, 4, 0, None, None, False),
            (2, "%m/%d/%y", 1, 0, None, None, False),
            (2, "%d/%m/%y", 1, 0, None, None, False),
            (2, "%d %b %Y", 1, 1, march_4, march_4, False),
            (2, DATETIME_FORMAT, 1, 0, None, None, True),
        ]
    )


def test_audit_matches_reference_sql_for_default_format(spark, any_case):
    audit_df = records.date_format_audit(spark, any_case)
    default_format_df = audit_df.filter(F.col("datetime_format") == DATETIME_FORMAT)
    expected = select(
        any_case,
        f"""SELECT export_id, count(*), count(parsed_datetime), min(parsed_datetime),
                max(parsed_datetime)
            FROM ({check_sql.load_sql("parse_export_dates")})
            WHERE datetime_raw IS NOT NULL GROUP BY export_id""",
    )
    assert to_multiset(
        default_format_df.drop("datetime_format", "is_registered")
    ) == to_multiset(expected)
