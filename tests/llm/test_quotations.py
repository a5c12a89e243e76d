"""All chat turns in these tests are synthetic."""

from __future__ import annotations

import re
from random import Random

from pyspark.sql import functions as F

from shoptrail.llm.quotations import (
    link_quotations,
    parse_quote_blocks,
    render_transcripts,
    strip_quotes,
)
from tests.llm.corpus import random_text
from tests.support import assert_same_rows, make_df, rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
THREAD = [
    "Which oven should I buy?\nMy kitchen is very small. Money is no object.",
    "> Which oven should I buy?\nTake the compact one with a fan.",
    "On Monday, Kim wrote:\n> my KITCHEN is\n> very small!\n\nThen cook outside more often.",
    "> > Which oven should I buy?\r\n> Take the compact one with a fan.\r\nThe fan is loud, and 3 > 2.",
    "It rains too much for that.",
    ">> Then cook outside more often.\n> It rains too much for that.\nBuy an awning.",
    "> Nobody here ever said this.\nThanks, all.",
]


def test_quote_levels_are_parsed_into_blocks(spark):
    (blocks,) = (
        spark.range(1)
        .select(parse_quote_blocks(F.lit("a\n > b\n>c\n> > d\n  e")))
        .first()
    )
    assert [tuple(block) for block in blocks] == [
        (0, ["a"]),
        (1, ["b", "c"]),
        (2, ["d"]),
        (0, ["  e"]),
    ]


def test_strips_quotes_and_attributions_with_mixed_line_endings(spark):
    def reference_strip_quotes(text: str) -> str:
        normalized = re.sub("\r\n?|\x85", "\n", text)
        return re.sub(
            r"(?m)^(.*\bwrote:[ \t]*\n+(?=[ \t]*>)|[ \t]*>.*\n?)", "", normalized
        ).strip("\n")

    rng = Random(0)
    tokens = [
        "\n",
        "\n",
        "\r",
        "\r\n",
        "\x85",
        " ",
        "\t",
        ">",
        "\n> ",
        "wrote:",
        "Kim wrote:",
        "re",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 12))) for _ in range(3_000)]
    result_df = make_df(spark, "text string", zip(texts)).select(
        "text", strip_quotes(F.col("text"))
    )
    assert_same_rows(
        result_df, [(text, reference_strip_quotes(text)) for text in texts]
    )


def test_links_replies_to_quoted_turns_and_strips_quotes(spark):
    linked_df = link_quotations(
        make_df(
            spark, SCHEMA, [(1, turn, "user", text) for turn, text in enumerate(THREAD)]
        )
    )
    assert rows(
        linked_df.orderBy("position").select(
            "turn", "depth", "reply_to", "link", "text"
        )
    ) == [
        (0, 0, None, None, THREAD[0]),
        (1, 1, 0, "quote", "Take the compact one with a fan."),
        (3, 2, 1, "quote", "The fan is loud, and 3 > 2."),
        (2, 1, 0, "quote", "Then cook outside more often."),
        (4, 2, 3, "nested", "It rains too much for that."),
        (5, 3, 4, "quote", "Buy an awning."),
        (6, 4, 5, "turn", "Thanks, all."),
    ]
    parts = rows(
        render_transcripts(linked_df, "%s: %s|", part_messages=5).orderBy("part")
    )
    assert [part[1:5] for part in parts] == [(0, 5, 4, "0,1,3,2,4"), (1, 2, 1, "5,6")]
    assert parts[1][5] == "user: Buy an awning.|user: Thanks, all.|"


def test_random_reply_trees_are_ordered_depth_first(spark, without_broadcasts):
    rng, messages, expected = Random(0), [], []
    for conv_id, size in enumerate([1, 2, 4, 5, 16, 5_000]):
        parents = [None] + [
            rng.choice([0, turn - 1, rng.randrange(turn)]) for turn in range(1, size)
        ]
        children = [[] for _ in parents]
        for turn, parent in enumerate(parents):
            messages.append(
                (
                    conv_id,
                    turn,
                    "user",
                    f"> this is message {parent}\nthis is message {turn}",
                )
            )
            children[parent or 0] += [turn] * bool(turn)
        stack = [(0, 0)]
        for position in range(size):
            turn, depth = stack.pop()
            expected.append((conv_id, turn, position, depth))
            stack += [(child, depth + 1) for child in reversed(children[turn])]
    linked_df = link_quotations(make_df(spark, SCHEMA, messages))
    assert_same_rows(linked_df.select("conv_id", "turn", "position", "depth"), expected)


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 100_000)
    edge_cases = [
        (None, 0, None, None),
        (None, None, "user", "> an early quote of a later turn"),
        (1, 0, "user", "> said only later on"),
        (1, 1, "assistant", "said only later on"),
        (1, 1, "assistant", "said only later on"),
        (1, 1, "user", ""),
        (2, -5, "user", long_text),
        (2, 2**62, "user", "> " + long_text.replace("\n", "\nyes\n> ")),
    ]
    conflicting_cols = {
        name: F.lit("theirs")
        for name in ("id", "position", "level", "copies", "blocks", "parent")
    }
    linked_df = link_quotations(
        make_df(spark, SCHEMA, edge_cases).withColumns(conflicting_cols)
    )
    assert_same_rows(
        linked_df.select(
            "conv_id", "turn", "copies", "position", "link", F.length("text")
        ),
        [
            (None, 0, 1, 0, None, 0),
            (None, None, 1, 1, "turn", 0),
            (1, 0, 1, 0, None, 0),
            (1, 1, 2, 1, "turn", 18),
            (1, 1, 1, 2, "turn", 0),
            (2, -5, 1, 0, None, len(long_text)),
            (2, 2**62, 1, 1, "quote", 4 * long_text.count("\n") - 1),
        ],
    )
    (null_id_row,) = rows(
        render_transcripts(linked_df, "%s:%s;")
        .filter("conv_id IS NULL")
        .select("turns", "transcript")
    )
    assert null_id_row == ("0,?", "unknown:;user:;")


def test_handles_empty_input(spark):
    assert (
        render_transcripts(link_quotations(make_df(spark, SCHEMA, []))).collect() == []
    )
