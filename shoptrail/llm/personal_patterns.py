"""PII detection with strict regex patterns. These spans are always reported, regardless of model predictions."""

from __future__ import annotations

from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")

# The leading assertions in the first two patterns do not affect matches. They keep search time linear on very long words.
PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGIT = regex.compile("[0-9]")


class Span(NamedTuple):
    """An entity span covering the half-open code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> list[str]:
    """Return the ASCII digits in the text."""
    return _DIGIT.findall(text)


def passes_luhn(digits: list[str]) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment card numbers."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def is_valid_match(kind: str, match: str) -> bool:
    """Return whether a regex match passes the extra validation for its kind: octet range, digit count or checksum."""
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in match.split(".")
        )
    if kind == "card":
        return 14 <= len(digits := extract_digits(match)) <= 19 and passes_luhn(digits)
    return kind != "phone" or 10 <= len(extract_digits(match)) <= 15


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each kind, excluding those that fail validation."""
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if is_valid_match(kind, match[0])
    ]
