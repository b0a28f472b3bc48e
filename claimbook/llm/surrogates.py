"""Generate surrogates that preserve the kind, gender, script and format of a real entity."""

import hashlib
import hmac
import ipaddress
import string
import unicodedata
from collections.abc import Callable, Sequence
from itertools import count

from claimbook.llm.entities import NUMERIC_KINDS, iban_remainder, luhn_remainder
from claimbook.llm.names import (
    FAMILY,
    FEMALE,
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    MALE,
    LETTERS_BY_SCRIPT,
    script_of,
)

# After this many consecutive collisions, assume the value space is saturated and widen the format.
ATTEMPTS_PER_WIDTH = 6

ChoiceFn = Callable[[Sequence], object]


def digest(key: bytes, kind: str, value: str) -> bytes:
    """Return the HMAC that identifies an entity in tables. It reveals nothing without the key."""
    return hmac.digest(key, f"{kind}:{value}".encode(), "sha256")[:16]


def mask_value(kind: str, value: str) -> str:
    """Mask a value, preserving only its format."""
    return _randomize_value(kind, value, lambda choices: choices[-1], 0)


def generate_surrogate(
    kind: str, masked_value: str, entity_digest: bytes, attempt: int
) -> str:
    """Generate the entity's surrogate candidate for this attempt from its ``mask_value`` output."""
    hashes = (
        hashlib.sha256(entity_digest + f"{attempt}:{n}".encode()).digest()
        for n in count()
    )

    def choose(choices: Sequence) -> object:
        return choices[int.from_bytes(next(hashes)) % len(choices)]

    return _randomize_value(kind, masked_value, choose, attempt // ATTEMPTS_PER_WIDTH)


def match_mention_format(kind: str, surrogate: str, mention: str) -> str:
    """Format a surrogate to match the spacing, digit script and case of the original mention."""
    if kind in NUMERIC_KINDS:
        chars = iter(surrogate)
        formatted = [
            _match_digit_script(next(chars), c) if c.isalnum() else c for c in mention
        ]
        return "".join([*formatted, *chars])
    if kind == "secret":
        return surrogate
    if mention.isupper():
        return surrogate.upper()
    if kind in (FEMALE, MALE, FAMILY):
        return surrogate.title()
    return "".join(
        c.upper() if mention[n : n + 1].isupper() else c
        for n, c in enumerate(surrogate)
    )


def _match_digit_script(character: str, reference: str) -> str:
    return (
        chr(ord(reference) - int(reference) + int(character))
        if reference.isdecimal()
        else character
    )


def _randomize_value(kind: str, value: str, choose: ChoiceFn, extra_width: int) -> str:
    """Generate a value of the same format, using ``choose`` for every unconstrained part."""
    if kind in (FEMALE, MALE):
        return "-".join(
            choose(GIVEN_NAMES[script_of(value[0]), kind])
            for _ in range(1 + extra_width)
        )
    if kind == FAMILY:
        suffix = next(
            (suffix for suffix in GENDERED_ENDINGS if value.endswith(suffix)), ""
        )
        # If there is a suffix, force an odd stem length so the stem ends in a consonant.
        length = max(len(value) - len(suffix), 3) + 2 * extra_width | bool(suffix)
        return (
            "".join(
                choose(LETTERS_BY_SCRIPT[script_of(value[0])][n % 2])
                for n in range(length)
            )
            + suffix
        )
    if kind == "ipv4":
        octets = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
        choices = [
            range(256) if extra_width else octets[len(octet)]
            for octet in value.split(".")
        ]
        return ".".join(str(choose(octet_range)) for octet_range in choices)
    if kind == "ipv6":
        network, rest = value.split(":", 1)
        groups = ":".join(
            group and f"{choose(range(0x1000, 0x10000)):x}" for group in rest.split(":")
        )
        full_groups = ":".join(f"{choose(range(1, 0x10000)):x}" for _ in range(7))
        return str(
            ipaddress.ip_address(
                f"{network or 0}:{full_groups if extra_width else groups}"
            )
        )
    if kind == "card":
        body = value[0] + _randomize_characters(value[1:-1], choose)
        return body + str(-luhn_remainder(body + "0") % 10)
    if kind == "iban":
        body = _randomize_characters(value[4:], choose)
        return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{body}'):02}{body}"
    if kind == "email":
        prefix, tld = value.rsplit(".", 1)
        return f"{_randomize_characters('z' * extra_width + prefix, choose)}.{tld}"
    if kind == "phone":
        first_digit = "0" if value[0] == "0" else choose("23456789")
        return first_digit + _randomize_characters(
            value[1:] + "9" * extra_width, choose
        )
    is_hex = set(value) <= set(string.hexdigits + "-")
    return _randomize_characters(value + "9" * extra_width, choose, is_hex)


def _randomize_characters(text: str, choose: ChoiceFn, is_hex: bool = False) -> str:
    """Replace each letter and digit with one of the same script and case."""
    alphabets = {c: _alphabet(c, is_hex) for c in set(text) if c.isalnum()}
    return "".join(choose(alphabets[c]) if c in alphabets else c for c in text)


def _alphabet(character: str, is_hex: bool) -> str:
    if character in string.digits:
        return string.digits
    if character.isascii() or script_of(character) == "LATIN":
        letters = (
            string.ascii_uppercase if character.isupper() else string.ascii_lowercase
        )
        return letters[:6] if is_hex else letters
    if script_of(character) in LETTERS_BY_SCRIPT:
        letters = "".join(LETTERS_BY_SCRIPT[script_of(character)])
        return letters.upper() if character.isupper() else letters

    def classify_char(c: str) -> tuple[str, str]:
        return script_of(c), unicodedata.category(c)

    nearby_chars = map(chr, range(ord(character) & ~0x3F, (ord(character) | 0x3F) + 1))
    return "".join(
        c for c in nearby_chars if classify_char(c) == classify_char(character)
    )
