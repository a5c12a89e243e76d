"""Synthetic annotated sentences for training the tagger when no hand-labelled data is available.

All names, numbers, addresses and keys are randomly generated; none are taken from real people.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

from shoptrail.llm.personal_patterns import Span

# Entity kind -> (prefixes, value templates). ``#`` is a digit; see ``_fill_template`` for the other placeholders.
_ENTITY_TEMPLATES = {
    "email": (
        ["", "", "email ", "contact: ", "write to "],
        [
            "{word}@{word}.com",
            "{word}.{word}@{word}.org",
            "{word}.##@{word}#.{word}.com",
            "{word}_{word}#@{word}-{word}.net",
            "{word} [at] {word} [dot] com",
            "{word}(at){word}.org",
        ],
    ),
    "ip": (
        ["", "", "from ", "host ", "ip: "],
        [
            "{byte}.{byte}.{byte}.{byte}",
            ":".join(["{hex4}"] * 8),
            "{hex4}:{hex4}::{hex4}:{hex4}",
        ],
    ),
    "card": (
        ["", "", "card ", "visa ", "card number: "],
        [
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "#### ###### #####",
        ],
    ),
    "phone": (
        ["", "", "call ", "tel: ", "phone "],
        [
            "+# (###) ###-####",
            "+## ## #### ####",
            "+###########",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
        ],
    ),
    "national_id": (["", "ssn ", "SSN: "], ["###-##-####"]),
    "secret": (
        ['token = "', 'api_key = "', "password: ", "secret="],
        ["{hex40}", "{key}"],
    ),
    "name": (["Mr. ", "Mrs. ", "Ms ", "Dr. ", "Prof. "], ["{Word}", "{Word} {Word}"]),
}
# Negative examples: numbers and codes that are not PII.
_NEGATIVE_TEMPLATES = [
    "#",
    "##",
    "####",
    "#####",
    "########",
    "#.#",
    "##.##",
    "##%",
    "Version #.#.",
    "version #.",
    "v#.##.#",
    "####-##-##",
    "##.##.####",
    "##/##/####",
    "####-####",
    "##:##",
    "####-##-## ##:##:##",
    "$#,###.##",
    "#,###,###",
    "(####)",
    "pages ###-###",
    "## ## ### #",
    "ISBN ###-#-###-#####-#",
    "order ##########",
    "commit {hex40}",
    "sha1: {hex40}",
    "{word}#",
    "@{word}",
    "## @ #.##",
]


def _fill_template(template: str, rng: Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    generators = {
        "#": lambda: random_string(string.digits, 1, 1),
        "{word}": lambda: random_string(string.ascii_lowercase, 2, 10),
        "{Word}": lambda: random_string(string.ascii_lowercase, 3, 9).title(),
        "{WORD}": lambda: random_string(string.ascii_uppercase, 2, 9),
        "{byte}": lambda: str(rng.randrange(256)),
        "{hex4}": lambda: random_string(string.digits, 1, 1)
        + random_string("0123456789abcdef", 3, 3),
        "{hex40}": lambda: random_string("0123456789abcdef", 32, 40),
        "{key}": lambda: random_string(string.ascii_letters + string.digits, 18, 40)
        + random_string(string.digits, 1, 1),
    }
    return re.sub(r"#|\{\w+\}", lambda match: generators[match[0]](), template)


def generate_examples(count: int, seed: int = 0) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``(text, entity spans)`` pairs. Each short text contains one or two entities or hard negatives."""
    rng = Random(seed)
    for _ in range(count):
        text = _fill_template(
            rng.choice(["", "{word} ", "{Word} {word} ", "{word}. ", "{WORD}! "]), rng
        )
        spans = []
        for _ in range(rng.choice([1, 1, 1, 2])):
            if rng.random() < 0.4:
                text += _fill_template(rng.choice(_NEGATIVE_TEMPLATES), rng)
            else:
                kind = rng.choice(list(_ENTITY_TEMPLATES))
                prefix, value = (
                    _fill_template(rng.choice(options), rng)
                    for options in _ENTITY_TEMPLATES[kind]
                )
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
                text += prefix + value + '"' * prefix.endswith('"')
            text += rng.choice([" ", " ", " ", ", ", ". ", "! ", " | ", "; "])
        yield text + _fill_template(
            rng.choice(["", "{word}", "{word} {word}.", "{word} {Word}", "{WORD}"]), rng
        ), spans
