"""Generate a small synthetic dataset covering the edge cases that the table schemas allow.

Values are sampled from short lists so that ties, duplicates, nulls and boundary values often
occur together.
"""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from random import Random

from tests.helpers import make_delivery, make_message
from threadtrace.functions.records import CALL_LABEL, DATE_LABEL, ID_LABEL
from threadtrace.settings import DELETED_MARKER

SAMPLE_UUID = "0A1b2c3d-0000-1111-2222-333344445555"
ADDRESSES = ["bot@x.test"] * 4 + [
    "ann@a.test",
    "Ann@A.test",
    "bo+x@b.test",
    "cy@c.test\n",
]
SENDERS = [
    *ADDRESSES,
    None,
    "",
    "nobody",
    "x@y@Z.test",
    "end@",
    "～@É.test",
    "😀@é.test",
]
TEXTS = [
    *[DELETED_MARKER] * 7,
    *[None, "", " ", "NA", "null", "007", "[deleted message]", "<gone>", "😀e\u0301"],
    *[
        'say "hi", ok',
        "a\r\nb",
        "a\rb",
        "x\nAPD9\n",
        "back\\slash\\",
        " 100% ÖL ",
        "öl",
    ],
    "long " * 90,
]
TERMS = [
    "hi",
    "HI",
    "hi",
    "",
    None,
    "%",
    "\\",
    "öl",
    "Öl",
    "a_b",
    ".",
    " ",
    "😀",
    "'",
    "deleted",
]
INVALID_OVERRIDES = [
    {"message_len": -1},
    {"message_status": "Deleted"},
    {"conversation_block_id": 9},
]
MESSAGE_KEY_COLUMNS = [
    "conversation_id",
    "sender_email",
    "message_sequence",
    "conversation_datetime",
]
IDS = [None, "", "unknown", SAMPLE_UUID, SAMPLE_UUID + "\n", SAMPLE_UUID[:20], " 007"]
DATES = [
    *[
        None,
        "",
        "3/10/24 2:30:00 AM",
        "1/ 2/69 12:00:61 am",
        "12/31/68\u00a011:59:60  PM",
    ],
    *[
        "2/30/24 1:00:00 PM",
        "1/1/24 0:00:00 AM",
        "1/1/24 1:00:00 PM\n",
        "2024-02-29 23:05",
    ],
]
OTHER_FIELDS = [
    None,
    "",
    " \t",
    "System",
    "apd1",
    "APD",
    "APD1\r\n",
    " a@b.test",
    "Date and time",
]
# Boundary values: the DST gap and overlap, the limits of working hours, and the Unix epoch.
TIMESTAMPS = [
    datetime(2024, 3, 10, 1, 59),
    datetime(2024, 3, 10, 2, 59, 30),
    datetime(2023, 11, 5, 1, 59),
    datetime(2024, 2, 11, 23, 59),
    datetime(2024, 2, 29, 7, 59),
    datetime(2024, 3, 1, 17, 59),
    datetime(1969, 12, 31, 23, 59),
]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    messages = _generate_messages(rng)
    return {
        "export_records": _generate_records(rng),
        "export_files": _generate_files(rng),
        "stored_messages": messages,
        "export_register": _generate_register(rng),
        "legal_holds": _generate_holds(rng),
        "review_labels": _generate_verdicts(rng, messages),
        "search_terms": [{"term_id": n, "term": term} for n, term in enumerate(TERMS)],
    }


def _random_timestamp(rng: Random) -> datetime:
    seconds = rng.choice([0, 0, 0.5, 10, 30, 59.999999, 60, 60.000001, 120, 181, 481])
    return rng.choice(TIMESTAMPS) + timedelta(seconds=seconds)


def _fields(rng: Random, count: int, marker_weight: float) -> list[tuple]:
    record_types = [
        (["APD1", "APD01", "APD٣", "APD1\n"], [None, "x"]),
        (ADDRESSES, TEXTS),
        ([ID_LABEL, CALL_LABEL], IDS),
        ([DATE_LABEL], DATES),
        (OTHER_FIELDS, TEXTS),
    ]
    sampled_types = rng.choices(record_types, [marker_weight, 5, 2, 1, 1], k=count)
    return [
        (rng.choice(col1_values), rng.choice(col2_values))
        for col1_values, col2_values in sampled_types
    ]


def _generate_records(rng: Random) -> list[dict]:
    rows = []
    for export_id, count, marker_weight in [
        (20, 300, 0.5),
        (21, 40, 0),
        (22, 60, 4),
        (-23, 5, 2),
    ]:
        offset = -250
        for col1, col2 in _fields(rng, count, marker_weight):
            offset += rng.choice([1, 7, 20, 20, 30, 45, 1 << 33])
            rows.append(
                dict(export_id=export_id, file_offset=offset, col1=col1, col2=col2)
            )
    return rng.sample(rows, len(rows))


def _generate_files(rng: Random) -> list[dict]:
    contents = ["", " \n\t\n", ",", "\ufeffAPD1"]
    for _ in range(26):
        buffer = io.StringIO()
        line_end = rng.choice(["\n", "\r\n", "\r", "\n \n"])
        writer = csv.writer(buffer, lineterminator=line_end, quoting=csv.QUOTE_NOTNULL)
        writer.writerows(_fields(rng, rng.choice([2, 8, 50]), 1))
        suffix = rng.choice([""] * 8 + ["APD2", "a,b,", 'a,"open\n', 'a,b,c\n"'])
        contents.append(rng.choice(["", "\ufeff"]) + buffer.getvalue() + suffix)
    export_ids = [30, 30, 30, 31, 32, 33, 34]
    return [
        make_delivery(file_id - 3, content, rng.choice(export_ids), rng.randrange(4))
        for file_id, content in enumerate([*contents, contents[-1]])
    ]


def _generate_messages(rng: Random) -> list[dict]:
    rows = []
    for export_id, count in [
        (1, 260),
        (2, 90),
        (5, 90),
        (-10, 30),
        (1 << 40, 8),
        (7, 1),
    ]:
        row_num, block = 0, 0
        for _ in range(count):
            row_num += rng.choice([1, 1, 1, 2, 9])
            block += rng.random() < (0.04 if export_id == 1 else 0.2)
            timestamp = None if rng.random() < 0.1 else _random_timestamp(rng)
            row = make_message(
                row_num, rng.choice(SENDERS), rng.choice(TEXTS), timestamp, block
            )
            row["export_id"] = export_id
            row["message_sequence"] = rng.choice([None, -1, 0, *range(1, 25)])
            row["conversation_id"] = rng.choice(IDS) if block % 3 == 1 else f"id{block}"
            row["platform_call_id"] = rng.choice(
                [None] * 20 + ["", "id2", f"call{block // 2}"]
            )
            if block == 3:
                row["conversation_uid"] = rng.choice(["", "a:b\n"])
            if rng.random() < 0.1:
                row |= rng.choice(INVALID_OVERRIDES)
            rows.append(row)
    duplicate_key_rows = [
        row
        | make_message(
            1000 + n, text=rng.choice(TEXTS[:16]), export_id=rng.choice([1, 2, 3, 4])
        )
        | {name: row[name] for name in MESSAGE_KEY_COLUMNS}
        for n, row in enumerate(rng.choices(rows[60:75], k=110))
    ]
    rows += duplicate_key_rows + rng.sample(rows, 40) + [rows[100]] * 25
    return rng.sample(rows, len(rows))


def _generate_register(rng: Random) -> list[dict]:
    formats = {20: "%Y-%m-%d %H:%M", 21: "%d %B %Y"}
    return [
        {
            "export_id": export_id,
            "matter_id": None if export_id == 4 else rng.choice([100, 100, 100, -1]),
            "custodian_email": rng.choice([None, "ann@a.test", ""]),
            "datetime_format": formats.get(export_id),
            "deleted_marker": {20: "<gone>", 22: ""}.get(export_id),
        }
        for export_id in (1, 2, 4, 5, 7, 20, 21, 22, 30, 99, 1 << 40)
    ]


def _generate_holds(rng: Random) -> list[dict]:
    periods = [
        (
            rng.choice(ADDRESSES[:6]),
            _random_timestamp(rng),
            rng.choice([None, *[_random_timestamp(rng)] * 9]),
        )
        for _ in range(50)
    ]
    periods += [
        *periods[:5],
        ("", TIMESTAMPS[0], TIMESTAMPS[0]),
        ("idle@x.test", TIMESTAMPS[0], None),
    ]
    return [
        {
            "hold_id": hold_id,
            "custodian_email": custodian,
            "starts_at": start,
            "ends_at": end,
        }
        for hold_id, (custodian, start, end) in enumerate(
            rng.sample(periods, len(periods))
        )
    ]


def _generate_verdicts(rng: Random, messages: list[dict]) -> list[dict]:
    return [
        {
            "review_id": review_id,
            "export_id": row["export_id"],
            "conversation_uid": row["conversation_uid"] or "APD0-0",
            "reviewed_at": rng.choice(TIMESTAMPS[:2]),
            "relevant": rng.choice([True, False, None]),
        }
        for review_id, row in enumerate(rng.sample(messages, 120))
    ]
