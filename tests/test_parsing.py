"""Tests for parsing CSV lines, forms and JSON messages. All malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime
from itertools import product
from random import Random

from shoptrail.analytics import messages
from shoptrail.analytics.categories import get_latest_names
from shoptrail.analytics.cleaning import clean_behaviors, rejected_lines
from shoptrail.domain import FLAGS, ID_COLUMNS
from shoptrail.sources.csv_files import (
    BEHAVIOR_FIELDS,
    parse_behavior_lines,
    read_behavior_csv,
    read_category_csv,
    write_line_files,
)
from shoptrail.sources.inputs import SCHEMAS
from shoptrail.sources.topics import MESSAGE_SCHEMA
from tests.support import START, assert_same_rows, make_df, rows, write_lines

NOON = datetime(2017, 12, 4, 12)
TRICKY_CHARACTERS = [
    '"',
    ",",
    " ",
    "\\",
    "#",
    "'",
    "\t",
    "\x00",
    "\uffff",
    "é",
    "😀",
    "a",
    "0",
]


def tricky_texts(count: int, seed: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(TRICKY_CHARACTERS, k=rng.randint(1, 6)))
        for _ in range(count)
    ]


def test_csv_lines_split_into_five_fields(spark):
    cases = {
        "u,i,c,pv,12": ("u", "i", "c", "pv", 12),
        '"u""x",i,"c,d",pv,"12"': ('u"x', "i", "c,d", "pv", 12),
        " u , i,c, pv,-12": (" u ", " i", "c", " pv", -12),
        "u,i,c,pv,12,extra": ("u", "i", "c", "pv", 12),
        "u,i,c,pv,12" + ",x" * 30_000: ("u", "i", "c", "pv", 12),
        'u,i,c,pv,12,"cut': ("u", "i", "c", "pv", 12),
        'u,i,c,pv,"12': ("u", "i", "c", "pv", None),
        'u,i,"c,pv,12': ("u", "i", None, None, None),
        '"",i,,pv': (None, "i", None, "pv", None),
        "u,i,c,pv,2147483648": ("u", "i", "c", "pv", None),
        "u,i,c,pv, 12": ("u", "i", "c", "pv", None),
        "u,i,c,pv,١٢": ("u", "i", "c", "pv", None),
        "": (None, None, None, None, None),
    }
    parsed = parse_behavior_lines(
        make_df(spark, "line_text string", [(line,) for line in cases])
    )
    assert {
        line: tuple(fields) for line, *fields in rows(parsed.drop("timestamp_text"))
    } == cases


def test_csv_round_trip_preserves_special_characters(spark):
    values = tricky_texts(2_000, seed=1)
    records = [tuple(values[start : start + 5]) for start in range(0, len(values), 5)]
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
        lines = make_df(
            spark,
            "line_text string",
            [(line,) for line in buffer.getvalue().split("\n")[:-1]],
        )
        assert_same_rows(parse_behavior_lines(lines).select(*BEHAVIOR_FIELDS), records)


def test_unterminated_quote_does_not_consume_next_line(spark, tmp_path):
    input_dir = write_lines(tmp_path / "in" / "part.csv", ['u,"cut', "v,i,c,pv,1"])
    assert_same_rows(
        read_behavior_csv(spark, input_dir),
        [("u", None, None, None, None), ("v", "i", "c", "pv", 1)],
    )


def test_strips_carriage_return_only_at_line_end_and_bom_only_at_file_start(
    spark, tmp_path
):
    input_dir = write_lines(
        tmp_path / "in" / "a.csv",
        ['\ufeffu,"i\rj",c,pv,1', "\ufeffv,i,c,pv,2\r"],
        end="\n",
    )
    assert_same_rows(
        read_behavior_csv(spark, input_dir),
        [("u", "i\rj", "c", "pv", 1), ("\ufeffv", "i", "c", "pv", 2)],
    )


def test_line_files_round_trip_with_each_line_loaded_or_rejected(spark, tmp_path):
    line = f"u,i,c,pv,{START}"
    raw_rows = [
        ("día/" * 100, line),
        ("", f"v{line}\r"),
        ("marked", f"\ufeff{line}"),
        ("", line),
        ("", ""),
    ]
    lines = make_df(
        spark,
        SCHEMAS["behavior_lines"],
        [(line_id, *row) for line_id, row in enumerate(raw_rows)],
    )
    loaded = read_behavior_csv(spark, write_line_files(lines, str(tmp_path / "in")))
    assert_same_rows(clean_behaviors(loaded).select("user_id"), [("u",), ("\ufeffu",)])
    rejected = rejected_lines(parse_behavior_lines(lines)).select("line_id", "reason")
    assert_same_rows(
        rejected, [(1, "bad_timestamp"), (3, "duplicate"), (4, "incomplete")]
    )


def test_latest_category_name_follows_file_and_line_order(spark, tmp_path):
    write_lines(
        tmp_path / "in" / "a.csv",
        ["1,Old", "2,First", *["3,Filler"] * 1_000, "2,Second", "2,"],
    )
    input_dir = write_lines(tmp_path / "in" / "b.csv", ["1,New"])
    assert_same_rows(
        get_latest_names(read_category_csv(spark, input_dir)),
        [("1", "New"), ("2", "Second"), ("3", "Filler")],
    )


def test_decode_requires_single_json_object_and_literal_true_for_flags(spark):
    malformed = (False, None, False)
    cases = {
        '{"user_id":"7","pv_val":true}': (True, "7", True),
        ' { "pv_val" : true, "user_id" : "\\u0037" } ': (True, "7", True),
        '{"user_id":7,"pv_val":"true"}': (True, "7", False),
        '{"user_id":"","pv_val":1}': (True, "", False),
        '{"pv_val":[true],"user_id":"7"}': (True, "7", False),
        '{"more":{"user_id":"7","pv_val":true}}': (True, None, False),
        '{"user_id":"7","pv_val":true': malformed,
        '{"user_id":"7","pv_val":true} x': malformed,
        '{"user_id":"7"},{"user_id":"8"}': malformed,
        '{"user_id":"7"},null]': malformed,
        '[{"user_id":"7"}]': malformed,
        "{'user_id':'7'}": malformed,
        "null": malformed,
        "": malformed,
        None: malformed,
    }
    decoded = messages.decode(
        make_df(spark, MESSAGE_SCHEMA, [(0, 0, NOON, value) for value in cases])
    )
    actual = rows(decoded.select("msg_value", "well_formed", "user_id", "pv_val"))
    assert {value: tuple(fields) for value, *fields in actual} == cases


def test_compact_and_spaced_json_decode_identically(spark):
    id_tuples = [("7", "a-b_c", ""), ("pv_val", "true", "false")]
    records = [
        (*ids, *flags)
        for ids in id_tuples
        for flags in product([True, False], repeat=4)
    ]
    fields = [*ID_COLUMNS, *FLAGS.values()]
    for separators in ((",", ":"), (", ", ": ")):
        values = [
            json.dumps(dict(zip(fields, record, strict=True)), separators=separators)
            for record in records
        ]
        decoded = messages.decode(
            make_df(spark, MESSAGE_SCHEMA, [(0, 0, NOON, value) for value in values])
        )
        assert_same_rows(decoded.select(*fields), records)


def test_valid_form_is_encoded_as_compact_json(spark):
    forms = [
        (1, NOON, "111", "5", "42", "1", "", None, "0"),
        (2, NOON, "111", "", "42", "1", None, None, None),
    ]
    encoded = messages.encode_forms(make_df(spark, SCHEMAS["submit_requests"], forms))
    assert rows(encoded.select("msg_value")) == [
        (
            '{"user_id":"111","item_id":"5","category_id":"42",'
            '"pv_val":true,"fav_val":false,"cart_val":false,"buy_val":true}',
        )
    ]


def test_message_round_trip_preserves_special_characters_in_ids(spark):
    id_tuples = list(
        zip(
            tricky_texts(300, 2),
            tricky_texts(300, 3),
            tricky_texts(300, 4),
            strict=True,
        )
    )
    forms = make_df(
        spark,
        SCHEMAS["submit_requests"],
        [(0, NOON, *ids, None, "on", None, None) for ids in id_tuples],
    )
    encoded = messages.encode_forms(forms).selectExpr(
        "0 AS msg_partition",
        "request_id AS msg_offset",
        "requested_at AS msg_time",
        "msg_value",
    )
    decoded = messages.decode(encoded).select(*ID_COLUMNS, *FLAGS.values())
    assert_same_rows(decoded, [(*ids, False, True, False, False) for ids in id_tuples])
