"""Regex-based detection of email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A labeled text span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return regex.sub("[^0-9]", "", text)


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = [int(digit) for digit in reversed(extract_digits(text))]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 8 <= len(extract_digits(text)) <= 15


# Maps each kind to its regex and validator. When a match fails after the leading run, (*SKIP)
# prevents a retry from each character of that run, which would take quadratic time.
PATTERNS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's valid leftmost non-overlapping matches, ordered by kind and start."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
