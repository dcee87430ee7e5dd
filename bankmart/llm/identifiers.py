"""Detects identifiers in text: known formats (seeds) and other identifier-like tokens."""

import re
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

# Maximum number of context characters kept on each side of an identifier.
CONTEXT_CHARS = 80


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


@dataclass(frozen=True)
class IdentifierFormat:
    """The pattern and validator for one kind of identifier.

    Matches are leftmost and non-overlapping. Invalid matches are dropped, not retried.
    """

    kind: str
    pattern: re.Pattern
    is_valid: Callable[[str], bool]
    needs: str = ""


# Seed entity formats. Each pattern scans a run of characters only once to avoid quadratic time.
# This is why the e-mail pattern also consumes runs that turn out not to be an address.
FORMATS = (
    IdentifierFormat(
        "email",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        lambda text: "@" in text,
        needs="@",
    ),
    IdentifierFormat("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    IdentifierFormat("card", re.compile(r"[0-9]++(?:[ -][0-9]++)*"), _is_card),
    IdentifierFormat(
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
        needs="+",
    ),
)
KINDS = tuple(fmt.kind for fmt in FORMATS)

_DIGIT_OR_AT = re.compile(r"[0-9@]")
# Groups of digits, or letters and digits joined by single punctuation marks.
_TOKEN = re.compile(
    r"[+(]?[0-9]++(?:(?:[ ./-]|\) ?| \()[0-9]++)+(?![\w@])|\w++(?:[.@/+-]\w++)*"
)
_MIN_CHARS = 6
_MIN_DIGITS = 3


class Mention(NamedTuple):
    """An identifier and its context, up to the adjacent mentions. Only seeds have a ``kind``."""

    kind: str | None
    start: int
    end: int
    value: str
    before: str
    after: str


def mentions_in(text: str) -> list[Mention]:
    """Return seed and candidate mentions, sorted by start and then by kind in ``KINDS`` order."""
    if not _DIGIT_OR_AT.search(text):
        return []
    seeds = [
        (fmt.kind, *match.span())
        for fmt in FORMATS
        if fmt.needs in text
        for match in fmt.pattern.finditer(text)
        if fmt.is_valid(match[0])
    ]
    seeds.sort(key=lambda seed: seed[1])
    spans = sorted(
        seeds + _find_candidate_tokens(text, seeds), key=lambda span: span[1]
    )
    prev_ends = accumulate([end for _, _, end in spans], max, initial=0)
    next_starts = [start for _, start, _ in spans[1:]] + [len(text)]
    return [
        Mention(
            kind,
            start,
            end,
            text[start:end],
            text[max(prev_end, start - CONTEXT_CHARS) : start],
            text[end : min(next_start, end + CONTEXT_CHARS)],
        )
        for (kind, start, end), prev_end, next_start in zip(
            spans, prev_ends, next_starts
        )
    ]


def _find_candidate_tokens(
    text: str, seeds: list[tuple[str, int, int]]
) -> list[tuple[None, int, int]]:
    """Return the spans of tokens that contain several digits or an @ and overlap no seed."""
    starts = [start for _, start, _ in seeds]
    max_ends = list(accumulate([end for _, _, end in seeds], max, initial=0))
    return [
        (None, *token.span())
        for token in _TOKEN.finditer(text)
        if not token[0].isalpha() and len(token[0]) >= _MIN_CHARS
        if "@" in token[0] or len(_DIGIT_OR_AT.findall(token[0])) >= _MIN_DIGITS
        if max_ends[bisect_left(starts, token.end())] <= token.start()
    ]
