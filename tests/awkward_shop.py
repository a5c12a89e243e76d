"""A small synthetic shop dataset with dirty data, edge cases and key skew.

A guest account generates a third of the events, a reseller buys most of the catalog, a bot clicks in bursts and
one account duplicates another's events. Timestamps are coarse-grained so that ties and boundary values are common.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timedelta
from random import Random

from shoptrail.domain import BEHAVIORS, DAY, FLAGS
from tests.support import END, START

LIVE_START = datetime(2017, 12, 5, 21)

USERS = [
    "7",
    "07",
    " 7",
    "a,b",
    'say "hi"',
    "٧",
    "x" * 3000,
    *(f"u{i}" for i in range(40)),
]
ITEMS = ["é", "e\u0301", "\uffff", "😀", *(f"i{i}" for i in range(60))]
CODES = [
    "1",
    "2",
    "3",
    "4",
    "5",
    "6",
    "17",
    "twice",
    "split",
    "nameless",
    "unlisted",
    "new",
    " 1",
]

CATEGORY_CODES = [
    ("1", "Books"),
    ("2", "Books"),
    ("3", "books"),
    ("4", "Books "),
    ("5", "Café"),
    ("6", "Cafe\u0301"),
    ("17", 'Pots, "Pans"'),
    ("oven", "Öfen"),
    ("twice", "Tools"),
    ("twice", "Tools"),
    ("split", "😀"),
    ("split", "\uffff"),
    ("split", None),
    ("nameless", ""),
    ("unused", "Garden"),
    ("unused", "Yard"),
    ("", "No code"),
    (None, None),
]

CATEGORY_LINES = [
    "1,Novels",
    "",
    "2,Books",
    "new,First name",
    '"new","Toys, ""big""",extra',
    "new,",
    ",",
    ",No code",
    "nameless, Padded ",
    "17",
    "twice,Tools",
    "twice,Tools",
    '3,"cut off',
    "4,Carriage return\r",
    "\ufeff5,Byte order mark",
]

MALFORMED_LINES = [
    "",
    "user_id,item_id,category_id,behavior_type,behavior_timestamp",
    f"u1;i1;1;pv;{START}",
    "u1,i1,1,pv",
    f'u1,i1,1,pv,"{START}',
    f'u1,"i1,1,pv,{START}',
    f"u1,i1,1,pv,{START},extra,fields",
    f"u1,i1,1,pv,00{START}",
    f"u1,i1,1,pv,{START}000",
    f"u1,i1,1,pv, {START}",
    f"u1,i1,1,pv,+{START}",
    f"u1,i1,1,pv,{START}.0",
    "u1,i1,1,pv,2017-11-25",
    f"u2,carriage return,1,pv,{START}\r",
    f"\ufeffu1,i1,1,pv,{START}",
]

EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "42",
    "[]",
    "{}",
    '[{"user_id":"u1","item_id":"i1","category_id":"1","pv_val":true}]',
    '{"user_id":"u1","item_id":"i1","category_id":"1","pv_val":tr',
    '{"user_id":"u1","item_id":"i1","category_id":"1","pv_val":true} and more',
    ' { "buy_val" : true , "category_id" : 1 , "item_id" : 5 , "user_id" : 7 } ',
    '{"user_id":"\\u00751","item_id":"i1","category_id":"1","pv_val":"true","fav_val":1,"cart_val":true}',
    '{"user_id":"u1","category_id":"1","pv_val":true,"buy_val":null,"more":{"item_id":"i1","fav_val":true}}',
    '{"user_id":"","item_id":"i1","category_id":"1","pv_val":true}',
    '{"user_id":"u1","item_id":"i1","category_id":null,"pv_val":true}',
]


def _random_ids(rng: Random) -> tuple[str, str, str]:
    user = "guest" if rng.random() < 1 / 3 else rng.choice(USERS)
    return user, rng.choice(ITEMS[: rng.choice([3, 20, None])]), rng.choice(CODES)


def _random_behaviors(rng: Random, count: int) -> list[tuple]:
    behavior_types = ["pv"] * 10 + [
        "fav",
        "cart",
        "cart",
        "buy",
        "buy",
        "buy",
        "PV",
        "share",
    ]
    timestamps = [
        START + day * DAY + 900 * quarter_hour + second
        for day in range(9)
        for quarter_hour in (0, 1, 3, 95)
        for second in (0, 1)
    ]
    events = [
        (*_random_ids(rng), rng.choice(behavior_types), rng.choice(timestamps))
        for _ in range(count)
    ]
    events += [
        ("u1", "i1", "1", "buy", timestamp)
        for timestamp in (START - 1, START, END, END + 1, 0, -1, 2**31 - 1)
    ]
    events += [
        (*events[0][:i], missing_value, *events[0][i + 1 :])
        for i in range(4)
        for missing_value in (None, "")
    ]
    return [*events, ("u1", "i1", "1", "pv", None), *rng.sample(events, count // 10)]


def behavior_log() -> list[tuple]:
    events = _random_behaviors(Random(1), 1500)
    events += [("mirror", *row[1:]) for row in events if row[0] == "u3"]
    events += [("reseller", item, "1", "buy", START + DAY) for item in ITEMS[:50]]
    events += [
        ("bot", ITEMS[i % 5], "2", "pv", START + 3570 + 2 * i) for i in range(45)
    ]
    events += [
        ("only unlisted", "i1", "unlisted", "buy", START),
        ("only shares", "i1", "1", "share", END),
    ]
    return events


def _csv_line(row: tuple, quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(row)
    return buffer.getvalue()


def behavior_lines() -> list[tuple]:
    rng = Random(2)
    events = [
        *_random_behaviors(rng, 400),
        *rng.sample(behavior_log(), 100),
        ("late", "i1", "1", "buy", END),
    ]
    lines = [
        _csv_line(row, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])) for row in events
    ] + MALFORMED_LINES
    rng.shuffle(lines)
    return [
        (line_no, rng.choice(["a.csv", "a.csv", "b c.csv", "_d.csv"]), line)
        for line_no, line in enumerate(lines)
    ]


def _random_live_time(rng: Random) -> datetime:
    return LIVE_START + timedelta(
        minutes=15 * rng.randrange(24), microseconds=rng.choice([0, 0, 1, 999_999])
    )


def behavior_topic() -> list[tuple]:
    rng = Random(3)
    payloads = list(EDGE_CASE_PAYLOADS)
    for _ in range(900):
        record = dict(
            zip(("user_id", "item_id", "category_id"), _random_ids(rng), strict=True)
        )
        record |= {flag: rng.random() < 0.3 for flag in FLAGS.values()}
        payloads.append(json.dumps(record, ensure_ascii=rng.random() < 0.5))
    messages = [(_random_live_time(rng), payload) for payload in payloads]
    messages += rng.sample(messages, 60)
    rng.shuffle(messages)
    return [
        (rng.choice([0, 0, 0, 1, 5]), 65_000 + 3 * i, *message)
        for i, message in enumerate(messages)
    ]


def submit_requests() -> list[tuple]:
    rng = Random(4)
    id_tuples = [_random_ids(rng) for _ in range(150)]
    id_tuples += [
        (None, "i1", "1"),
        ("u1", "", "1"),
        ("u1", "i1", None),
        ("", None, ""),
        ("back\\slash\ttab", "i1", "1"),
    ]
    checkbox_values = [None, None, None, "1", "1", "", " ", "0", "false"]
    return [
        (
            request_id,
            _random_live_time(rng),
            *ids,
            *(rng.choice(checkbox_values) for _ in BEHAVIORS),
        )
        for request_id, ids in enumerate(id_tuples)
    ]


def lookup_requests() -> list[tuple]:
    rng = Random(5)
    category_names = [name for _, name in CATEGORY_CODES] + [
        " ",
        "BOOKS",
        "Boks",
        "Toosl",
        " tools",
        "O\u0308fen",
    ]
    category_names += [None, ""] * 8
    users = [
        *USERS,
        "guest",
        "guest",
        "stranger",
        "only shares",
        "only unlisted",
        "",
        None,
    ]
    return [
        (
            request_id,
            _random_live_time(rng),
            rng.choice(category_names),
            rng.choice(users),
        )
        for request_id in range(400)
    ]


def orders() -> list[tuple]:
    rng = Random(6)
    prices = [
        0.005,
        -0.005,
        1.005,
        2.675,
        10.0,
        10.0,
        -25.5,
        1e9,
        float("nan"),
        float("inf"),
        None,
    ]
    order_dates = [
        datetime(1969, 12, 31, 23, 59),
        None,
        *(datetime(1998, 8, day, 23, 30) for day in range(1, 9)),
    ]
    return [
        (rng.choice([None, *range(30)]), rng.choice(order_dates), rng.choice(prices))
        for _ in range(200)
    ]


def tables() -> dict[str, list[tuple]]:
    """Return all raw input tables, keyed by name."""
    return {
        "behavior_log": behavior_log(),
        "behavior_lines": behavior_lines(),
        "category_codes": CATEGORY_CODES,
        "category_lines": list(enumerate(CATEGORY_LINES))[::-1],
        "behavior_topic": behavior_topic(),
        "submit_requests": submit_requests(),
        "lookup_requests": lookup_requests(),
        "orders": orders(),
    }
