"""Small synthetic corpora for the operator tests."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SCHEMA = "doc_id bigint, text string, lang string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Names that collide with the operators' output or internal columns, plus some that need escaping.
CONFLICTING_COLUMNS = """size count shard slot score spans kept depleted target repeats epoch row file node digest others host page
    lines component_id n_words label lot length start copy text_hash weight _slice __slice _facts _metadata
    a.b c`d""".split()


def split_words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghij") -> str:
    """Generate text of random words, twelve per line."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, num_words, 12)
    )


def replace_random_words(text: str, num_edits: int, rng: Random) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    sources: Sequence[str | None] = ("web",),
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0 and sources assigned round-robin."""
    return make_df(
        spark,
        SCHEMA,
        [(n, text, "en", sources[n % len(sources)]) for n, text in enumerate(texts)],
    )


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\x0c\r", "en", "a"),
    (4, random_text(4, 60), "en", None),
    (5, random_text(5, 60), "en", "b"),
    (5, random_text(5, 60), "en", "b"),
    (6, random_text(6, 60), None, "b"),
    (6, random_text(7, 60), "de", "b"),
    (None, random_text(8, 60), "en", "a"),
    (-(2**63), "Ünï côde 😀 \x00 𝒜   x", "fr", ""),
    (2**63 - 1, random_text(9, 120_000), "en", "a"),
    (7, "z" * 1_200_000, "en", "a"),
]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of ``EDGE_CASE_ROWS`` with a sentinel column for each name in ``CONFLICTING_COLUMNS``."""
    return make_df(spark, SCHEMA, EDGE_CASE_ROWS).withColumns(
        {name: F.lit("theirs") for name in CONFLICTING_COLUMNS}
    )


def assert_keeps_other_columns(
    result_df: DataFrame, added_columns: Iterable[str] = ()
) -> list[dict]:
    """Assert that all conflicting columns not in ``added_columns`` are unchanged, and return the collected rows."""
    records = result_df.toArrow().to_pylist()
    assert sorted(result_df.columns) == sorted(
        {"doc_id", "text", "lang", "source", *CONFLICTING_COLUMNS, *added_columns}
    )
    assert all(
        row[name] == "theirs"
        for row in records
        for name in set(CONFLICTING_COLUMNS) - set(added_columns)
    )
    return records
