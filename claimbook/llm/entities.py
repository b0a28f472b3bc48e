"""Detect PII and secrets in text and normalize each mention to a canonical value."""

import ipaddress
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

from claimbook.llm.names import (
    FAMILY,
    GIVEN_NAMES,
    LETTERS_BY_SCRIPT,
    TITLES,
    script_of,
)

# Entity kinds whose mentions can have arbitrary spacing and punctuation.
NUMERIC_KINDS = ("phone", "card", "iban", "ssn")

# Capture group 1 is the span that gets replaced. When matches overlap, the earliest one is kept.
PATTERNS = (
    ("secret", r"\b(?:AKIA|ASIA)([A-Z0-9]{16})\b"),
    ("secret", r"\b(?:gh[opsu]_|[ps]k_(?:live|test)_|xox[abp]-)([A-Za-z0-9-]{16,})"),
    (
        "secret",
        r"(?i:pass(?:word|wd)|secret|token|api[_-]?key)[\"']?(?: ?= ?[\"']?|: ?[\"']|: ?(?=\S*\d))"
        r"([^\s\"',;]{5,}[^\s\"',;.])",
    ),
    ("email", r"(?<![\w.%+-])([\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{2,})"),
    ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
    (
        "card",
        r"(?<![\w+])(\d{13,19}|\d{4}([ -])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{4,5}))\b",
    ),
    ("ssn", r"(?<![\w-])(\d{3}-\d\d-\d{4})(?![\w-])"),
    ("ipv4", r"(?<![\w.])((?:[0-9]{1,3}\.){3}[0-9]{1,3})(?!\w|\.\d)"),
    ("ipv6", r"(?<![\w:])([0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])"),
    (
        "phone",
        r"(?<![\w+])\+(?:\d{1,3}[ .-]|[17]|\d\d)(\(?\d(?:\)?[ .-]?\d){6,11})(?!\w|[.-]\d)",
    ),
    (
        "phone",
        r"(?<![\w+.-])(?:1[.-])?((?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})(?![\w-])",
    ),
    (
        "phone",
        r"(?<![\w+.-])(0\d(?:[ .]\d\d){4}|0\d{2,4}[ /]\d{3,4} ?\d{3,4})(?![\w-])",
    ),
)

_GENDERS = {name: kind for (_, kind), names in GIVEN_NAMES.items() for name in names}
_NAME_WORD = r"[^\W\d_a-z][^\W\d_]*(?:[-'’][^\W\d_a-z][^\W\d_]+)*"
_FIRST_WORDS = "|".join([*TITLES, *(name.title() for name in _GENDERS)])

# Cheap prefilters in RE2 syntax. No match rules out pattern mentions or names, respectively.
PATTERN_PREFILTER = r"[\p{Nd}@:=_]|AKIA|ASIA|xox"
NAME_PREFILTER = rf"(?:{_FIRST_WORDS})\.? \p{{Lu}}"


class Mention(NamedTuple):
    """The character span ``start:end`` of a text. Mentions of one entity share a kind and value."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(
    text: str, patterns: bool = True, names: bool = True
) -> list[Mention]:
    """Return the non-overlapping mentions in a text, ordered by position."""
    candidates = chain(
        _find_pattern_mentions(text) if patterns else (),
        _find_name_mentions(text) if names else (),
    )
    mentions = []
    for mention in sorted(
        candidates, key=lambda mention: (mention.start, -mention.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum remainder, which is 0 for a valid card number."""
    values = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in values) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    for kind, pattern in PATTERNS:
        for match in re.finditer(pattern, text):
            if value := _canonical_value(kind, match[1]):
                yield Mention(*match.span(1), kind, value)


def _canonical_value(kind: str, raw_value: str) -> str | None:
    """Return the normalized value that identifies an entity, or None if it fails validation."""
    if kind in ("ipv4", "ipv6"):
        try:
            return str(ipaddress.ip_address(raw_value))
        except ValueError:
            return None
    if kind == "email":
        return raw_value.lower()
    if kind == "secret":
        return raw_value if any(map(str.isalnum, raw_value)) else None
    value = "".join(
        str(int(c)) if c.isdecimal() else c for c in raw_value if c.isalnum()
    )
    if (
        kind == "card"
        and luhn_remainder(value)
        or kind == "iban"
        and iban_remainder(value) != 1
    ):
        return None
    return value


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Yield all occurrences of words from names after a title or led by a known given name."""
    kinds = {}
    name_pattern = (
        rf"(?<![\w-])({_FIRST_WORDS})(\.?) (?=({_NAME_WORD})(?: ({_NAME_WORD}))?)"
    )
    for first, period, *following in re.findall(name_pattern, text):
        words = [word.lower() for word in following if _is_name(word)]
        if (
            not _is_name(following[0])
            or following[0] == first
            or (period and first not in TITLES)
        ):
            continue
        if first not in TITLES:
            words = [first.lower(), *words[: 2 if words[0] in _GENDERS else 1]]
        elif len(words) == 2:
            kinds[words[0]] = _GENDERS.get(words[0], TITLES[first])
        for word in words:
            kinds.setdefault(word, _GENDERS.get(word, FAMILY))
    for match in re.finditer(rf"(?<!\w){_NAME_WORD}", text) if kinds else ():
        word = match[0].lower()
        if word in kinds and match[0][0].isupper():
            yield Mention(*match.span(), kinds[word], word)


def _is_name(word: str) -> bool:
    is_capitalized = len(word) > 1 and word[0].isupper()
    return (
        is_capitalized
        and script_of(word[0]) in LETTERS_BY_SCRIPT
        and word not in TITLES
    )
