"""PII detection and masking with a semi-Markov conditional random field (CRF).

An entity has at most ``MAX_TOKENS`` tokens, is on a single line, and contains an anchor: a digit, an at sign, or the
first letter after a title. Text far from any anchor cannot be part of an entity, so decoding only the windows
around the anchors gives the same result as decoding the whole text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.frames import apply_text_udf, text_or_empty
from shoptrail.llm.personal_examples import generate_examples
from shoptrail.llm.personal_patterns import (
    BASE_KINDS,
    PATTERNS,
    Span,
    find_base_spans,
    is_valid_match,
)
from shoptrail.llm.semi_crf import Candidate, Example, SemiMarkovCrf, fit_crf

MAX_TOKENS = 15

_CONTEXT_TOKENS = 3
_TOKEN = re.compile(r"[^\W_]+|\S")
_TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof")
_ANCHOR = re.compile(rf"[0-9]+|@|[\[(]at[\])]|\b(?:{'|'.join(_TITLES)})\.? +\w")
_ANCHOR_HINTS = (*string.digits, "@", "at]", "at)", *_TITLES)
_SHAPE_TABLE = str.maketrans(
    string.ascii_lowercase + string.ascii_uppercase + string.digits,
    "a" * 26 + "A" * 26 + "9" * 10,
)
_OTHER_LETTERS = re.compile(r"[^\W\x00-\x7f]")
_LETTER_RUNS = re.compile(r"(?<=a)a+|(?<=A)A+")
_DIGIT_RUNS = re.compile(r"9+")
_WORDS = re.compile(r"[aA9]+")


def _word_shape(text: str) -> str:
    """Return the word shape: each digit becomes 9, and each run of letters collapses to a or A."""
    return _LETTER_RUNS.sub("", _OTHER_LETTERS.sub("a", text.translate(_SHAPE_TABLE)))


@dataclass(frozen=True)
class CandidateWindow:
    """A window of consecutive tokens as (start, end) offsets, with a flag for each token that contains an anchor."""

    text: str
    tokens: Sequence[tuple[int, int]]
    anchored: Sequence[bool]

    def candidates(self) -> Iterator[Candidate]:
        """Yield candidate entity segments with their span-level features, ordered by end position."""
        words = [self.text[start:end] for start, end in self.tokens]
        left_contexts = [self._lead(words, start) for start in range(len(words))]
        last_anchor = -1
        for last, word in enumerate(words):
            last_anchor = last if self.anchored[last] else last_anchor
            if not word.isalnum():
                continue
            end, alpha_pairs = self.tokens[last][1], 0
            right_shape = _word_shape(self.text[end : end + 2])
            for first in range(last, max(last - MAX_TOKENS, -1), -1):
                # Exclude ordinary prose: a segment may contain at most one pair of adjacent alphabetic words.
                alpha_pairs += (
                    first < last
                    and words[first].isalpha()
                    and words[first + 1].isalpha()
                )
                if alpha_pairs > 1:
                    break
                if first <= last_anchor and (
                    words[first].isalnum() or words[first] in "+("
                ):
                    span_text = self.text[self.tokens[first][0] : end]
                    yield Candidate(
                        first,
                        last + 1,
                        _extract_features(
                            span_text, *left_contexts[first], right_shape
                        ),
                    )

    def _lead(self, words: Sequence[str], index: int) -> tuple[str, str]:
        """Return a token's left context: the shape of the two preceding characters and the nearest preceding word."""
        start = self.tokens[index][0]
        cues = [
            word.lower()
            for word in words[max(index - _CONTEXT_TOKENS, 0) : index]
            if word.isalnum()
        ]
        return _word_shape(self.text[max(start - 2, 0) : start]), (
            cues[-1] if cues else ""
        )


def _extract_features(
    span_text: str, left_shape: str, cue: str, right_shape: str
) -> list[str]:
    shape = _word_shape(span_text)
    short_shape = _DIGIT_RUNS.sub("9", shape)
    coarse_shape = _WORDS.sub("w", shape)
    n_digits = shape.count("9")
    matched_kind = next(
        (kind for kind, pattern in PATTERNS.items() if pattern.fullmatch(span_text)),
        None,
    )
    return [
        "entity",
        f"shape={shape}",
        f"outline={short_shape}",
        f"skeleton={coarse_shape}",
        f"digits={min(n_digits, 20)},letters={'a' in shape.lower()}",
        f"length={len(span_text).bit_length()},spaces={min(shape.count(' '), 3)}",
        f"pattern={matched_kind},valid={matched_kind and is_valid_match(matched_kind, span_text)}",
        f"cue={cue}",
        f"before={left_shape}",
        f"after={right_shape}",
        f"left edge={left_shape}|{short_shape[:2]}",
        f"right edge={short_shape[-2:]}|{right_shape}",
    ]


def iter_candidate_windows(text: str) -> Iterator[CandidateWindow]:
    """Yield the token windows that may contain an entity, including the context needed for feature extraction."""
    if not any(hint in text for hint in _ANCHOR_HINTS):
        return
    for line in re.finditer(r"[^\n]+", text):
        anchors = [anchor.end() - 1 for anchor in _ANCHOR.finditer(text, *line.span())][
            ::-1
        ]
        tokens = (
            [token.span() for token in _TOKEN.finditer(text, *line.span())]
            if anchors
            else []
        )
        anchored, ranges = [False] * len(tokens), []
        for index, (_, end) in enumerate(tokens):
            while anchors and anchors[-1] < end:
                anchored[index] = True
                anchors.pop()
            if anchored[index]:
                low = max(index + 1 - MAX_TOKENS - _CONTEXT_TOKENS, 0)
                ranges.append(
                    (
                        ranges.pop()[0] if ranges and low <= ranges[-1][1] else low,
                        index + MAX_TOKENS,
                    )
                )
        yield from (
            CandidateWindow(text, tokens[low:high], anchored[low:high])
            for low, high in ranges
        )


@dataclass(frozen=True)
class Tagger:
    """A trained CRF and the entity kind for each of its entity labels."""

    kinds: tuple[str, ...]
    field: SemiMarkovCrf

    def tag(self, text: str) -> list[Span]:
        """Return the entity spans of the highest-scoring segmentation."""
        return [
            Span(
                self.kinds[label - 1],
                window.tokens[start][0],
                window.tokens[end - 1][1],
            )
            for window in iter_candidate_windows(text)
            for start, end, label in self.field.decode(
                len(window.tokens), window.candidates()
            )
        ]

    def find(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Return the regex spans (flagged True) and any CRF spans they do not fully cover (flagged False)."""
        base_spans = find_base_spans(text)
        covered = {
            position for span in base_spans for position in range(span.start, span.end)
        }
        crf_spans = [
            span
            for span in self.tag(text)
            if not covered.issuperset(range(span.start, span.end))
        ]
        all_spans = [(*span, True) for span in base_spans] + [
            (*span, False) for span in crf_spans
        ]
        return sorted(
            all_spans, key=lambda span: (span[1], self.kinds.index(span[0]), span[2])
        )


def train_tagger(
    annotated: Iterable[tuple[str, Sequence[Span]]], max_examples: int = 5_000
) -> Tagger:
    """Train a tagger on the first ``max_examples`` annotated texts. Spans that match no candidate are ignored."""
    annotated = list(islice(annotated, max_examples))
    kinds = (
        *BASE_KINDS,
        *sorted(
            {span.kind for _, spans in annotated for span in spans} - set(BASE_KINDS)
        ),
    )
    examples = []
    for text, spans in annotated:
        labels = {(span.start, span.end): kinds.index(span.kind) + 1 for span in spans}
        for window in iter_candidate_windows(text):
            candidates, tokens = list(window.candidates()), window.tokens
            segments = [
                (start, end, labels.get((tokens[start][0], tokens[end - 1][1])))
                for start, end, _ in candidates
            ]
            examples.append(
                Example(
                    len(tokens),
                    candidates,
                    [segment for segment in segments if segment[2]],
                )
            )
    return Tagger(kinds, fit_crf(examples, len(kinds)))


@cache
def default_tagger() -> Tagger:
    """Return a tagger trained on synthetic data. It also detects national IDs, secrets, and names after a title."""
    return train_tagger(generate_examples(1_500))


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Add ``spans``: an array of ``kind, start, end, base`` with code point offsets, ordered by start and then kind.

    ``base`` is true for strict regex matches. The tagger adds what those miss, such as national phone numbers,
    mistyped card numbers and obfuscated email addresses. Each row's result depends only on its own text; empty
    text yields no spans.
    """
    return_type = "array<struct<kind: string, start: int, end: int, base: boolean>>"
    return docs.withColumn(
        "spans",
        apply_text_udf((tagger or default_tagger()).find, return_type, text_or_empty()),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[kind]``. Overlapping spans are merged and use the kind of the first span."""

    def mask_span(acc: Column, span: Column) -> Column:
        gap = text.substr(acc["end"] + 1, span["start"] - acc["end"])
        chunk = F.when(
            span["start"] >= acc["end"],
            F.concat(gap, F.lit("["), span["kind"], F.lit("]")),
        ).otherwise("")
        return F.struct(
            F.concat(acc["text"], chunk).alias("text"),
            F.greatest(acc["end"], span["end"]).alias("end"),
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.aggregate(
        spans,
        initial,
        mask_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )
