"""Test queries on small inputs against hand-computed results. All messages are synthetic."""

from datetime import date

import pytest

import threadtrace
from tests.helpers import (
    timestamp_at,
    to_multiset,
    make_delivery,
    make_message,
    collect_rows,
    write_case,
)
from threadtrace.queries.catalog import QUERIES
from threadtrace.schemas import message_schema, summary_schema
from threadtrace.settings import DELETED_MARKER as DELETED

ANN, BO = "ann@a.test", "bo@b.test"


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: to_multiset(
        QUERIES[name](spark, write_case(tmp_path, **tables))
    )


def test_rebuild_returns_messages_and_summary(spark):
    fields = [
        ("APD7", None),
        ("Date and time:", "8 Jan 2024"),
        (BO, "hi"),
        (ANN, DELETED),
    ]
    records = spark.createDataFrame(
        [(n, *f) for n, f in enumerate(fields)], ["line", "col1", "col2"]
    )
    settings = threadtrace.ExportSettings(datetime_format="%d %b %Y")
    messages, summary = threadtrace.rebuild(records, settings, order="line")
    assert (messages.columns, summary.columns) == (
        message_schema().names,
        summary_schema().names,
    )
    assert to_multiset(messages.select("row_num", "message_status")) == to_multiset(
        [(3, "normal"), (4, "deleted")]
    )
    assert collect_rows(summary) == [
        (
            1,
            "APD7",
            "APD7-1",
            None,
            None,
            timestamp_at(hours=-12),
            2,
            [ANN, BO],
            1,
            True,
        )
    ]


def test_hold_scope(run):
    periods = [
        (ANN, timestamp_at(0), timestamp_at(10)),
        (ANN, timestamp_at(5), None),
        (ANN, timestamp_at(10), timestamp_at(0)),
        (BO, timestamp_at(0), None),
    ]
    holds = [
        {"hold_id": n, "custodian_email": custodian, "starts_at": start, "ends_at": end}
        for n, (custodian, start, end) in enumerate(periods)
    ]
    messages = [
        *[make_message(1, text=DELETED)] * 2,
        make_message(2, time=timestamp_at(9.5), block=0),
        make_message(3, time=timestamp_at(10), export_id=2),
        make_message(4, time=None),
        make_message(5, "Ann@a.test"),
    ]
    assert run(
        "hold_scope", stored_messages=messages, legal_holds=holds
    ) == to_multiset(
        [
            (0, 3, 2, 1, timestamp_at(0), timestamp_at(9.5)),
            (1, 2, 0, 1, timestamp_at(9.5), timestamp_at(10)),
            (2, 0, 0, 0, None, None),
            (3, 0, 0, 0, None, None),
        ]
    )


def test_deleted_text_in_other_copies(run):
    def make_copy(export_id, row_num, text, conversation_id="c", **overrides):
        key_fields = {"conversation_id": conversation_id, "message_sequence": 1}
        return make_message(
            row_num, text=text, export_id=export_id, **key_fields, **overrides
        )

    intact_copies = [
        make_copy(3, 9, "later"),
        *[make_copy(3, 4, "first")] * 2,
        make_copy(4, 1, "first"),
    ]
    ineligible_copies = [
        make_copy(1, 2, "same export"),
        make_copy(2, 1, ""),
        make_copy(2, 2, "other time", time=timestamp_at(1)),
    ]
    null_id_copies = [make_copy(5, 1, DELETED, None), make_copy(6, 1, "no match", None)]
    messages = [
        *[make_copy(1, 1, DELETED)] * 2,
        *intact_copies,
        *ineligible_copies,
        *null_id_copies,
    ]
    assert run("deleted_text_in_other_copies", stored_messages=messages) == to_multiset(
        [(1, 1, "c", ANN, 3, 2, 3, 4, "first")]
    )


def test_reply_latency(run):
    turns = [
        (ANN, 0),
        (BO, 10),
        (BO, 20),
        (ANN, 15),
        (BO, 45.5),
        (None, 50),
        (ANN, 60),
        (BO, None),
    ]
    messages = [
        make_message(n, sender, time=None if seconds is None else timestamp_at(seconds))
        for n, (sender, seconds) in enumerate(turns)
    ]
    orphan_messages = [make_message(20, ANN, block=0), make_message(21, BO, block=0)]
    assert run(
        "reply_latency", stored_messages=messages * 2 + orphan_messages
    ) == to_multiset([(BO, ANN, 3, 2, 20.25, 30.5), (ANN, BO, 1, 0, None, None)])


def test_delivery_changes(run):
    files = [
        make_delivery(9, f"{ANN},ok\n{ANN},ok\n{BO},secret", export_id=1),
        make_delivery(2, "a,b,c", export_id=1, day=1),
        make_delivery(3, f"{BO},{DELETED}\n{ANN},ok", export_id=1, day=2),
        make_delivery(4, f"{ANN},ok\n{BO},{DELETED}", export_id=1, day=2),
        make_delivery(5, f"{ANN},alone", export_id=2),
    ]
    assert run("delivery_changes", export_files=files) == to_multiset(
        [
            (1, 9, 3, None, ANN, "ok", 2, 1),
            (1, 9, 3, None, BO, "secret", 1, 0),
            (1, 9, 3, None, BO, DELETED, 0, 1),
        ]
    )


def test_matter_rollup(run):
    export_register = [{"export_id": 1, "matter_id": 7, "custodian_email": ANN}]
    messages = [
        make_message(1),
        *[make_message(2, text=DELETED, time=timestamp_at(days=30))] * 2,
        make_message(1, None, time=None, block=0, export_id=2),
    ]
    assert run(
        "matter_rollup", stored_messages=messages, export_register=export_register
    ) == to_multiset(
        [
            ("month", 7, ANN, date(2024, 1, 1), 1, 0, 1, 1),
            ("month", 7, ANN, date(2024, 2, 1), 2, 2, 1, 1),
            ("custodian", 7, ANN, None, 3, 2, 1, 1),
            ("matter", 7, None, None, 3, 2, 1, 1),
            *(
                (level, None, None, None, 1, 0, 0, 0)
                for level in ("month", "custodian", "matter")
            ),
            ("total", None, None, None, 4, 2, 1, 1),
        ]
    )


def test_search_term_hits(run):
    texts = [
        ("PAY the repayment", 1),
        ("PAY the repayment", 1),
        (DELETED, 1),
        ("É 5%", 2),
        (None, 2),
    ]
    messages = [
        make_message(n, text=text, block=block) for n, (text, block) in enumerate(texts)
    ]
    expected_hits = {"Pay": (2, 1, 3), "5%": (1, 1, 2), "É": (1, 1, 2)}
    terms = list(enumerate([*expected_hits, "Pay", "é", "p_y", "deleted", "", None]))
    actual = run(
        "search_term_hits",
        stored_messages=[*messages, make_message(9, text="pay", block=0)],
        search_terms=[{"term_id": n, "term": term} for n, term in terms],
    )
    assert actual == to_multiset(
        (n, term, *expected_hits.get(term, (0, 0, 0))) for n, term in terms
    )
