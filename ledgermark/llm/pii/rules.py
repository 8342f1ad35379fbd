"""Rule-based detection of PII that is identifiable by format alone. Every rule runs in linear time."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

# This order breaks ties between spans with the same start offset.
PII_TYPES = ("email", "ip", "card", "phone", "iban", "ssn", "secret")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_SEQUENCE_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A text span with its PII type and end-exclusive code point offsets."""

    kind: str
    start: int
    end: int


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each PII type's pattern that pass validation.

    A match that fails validation is not retried with a shorter span.
    """
    spans = list(_find_emails(text)) if "@" in text else []
    if contains_any(text, string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IPV4_PATTERN, is_ipv4),
            (
                "card",
                _DIGIT_SEQUENCE_PATTERN,
                lambda value: 14 <= len(extract_digits(value)) <= 19
                and passes_luhn(value),
            ),
            (
                "phone",
                _INTERNATIONAL_PHONE_PATTERN,
                lambda value: 10 <= len(extract_digits(value)) <= 15,
            ),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def contains_any(text: str, substrings: str | tuple[str, ...]) -> bool:
    """Return whether the text contains any of the substrings. Much faster than a regex search."""
    return any(substring in text for substring in substrings)


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in the value."""
    return _NON_DIGIT_PATTERN.sub("", value)


def passes_luhn(value: str) -> bool:
    """Return whether the value passes the Luhn checksum used by payment cards."""
    digits = list(map(int, reversed(extract_digits(value))))
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_ipv4(value: str) -> bool:
    """Return whether the value consists of four octets in the range 0-255."""
    octets = [octet.lstrip("0") for octet in _NON_DIGIT_PATTERN.split(value)]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def iban_remainder(value: str) -> int:
    """Compute the IBAN mod-97 checksum, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning outwards from each @, as trying every start in a long word would be quadratic."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()
