"""High-recall generation of possibly overlapping PII candidates, and feature extraction for classifying them."""

import ipaddress
import math
import re
import string
from collections import Counter

from ledgermark.llm.pii.rules import (
    PII_TYPES,
    Span,
    extract_digits,
    contains_any,
    iban_remainder,
    is_ipv4,
    passes_luhn,
)

_AT_PATTERN = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT_PATTERN = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"
# Access key prefixes used by well-known services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")

# Each generator has a PII type, prefilter substrings (the text must contain at least one), and a regex whose capture
# group is the candidate. All quantifiers are bounded. A pattern inside a lookahead yields a candidate at every start
# position, even within an earlier candidate.
_GENERATORS = [
    (kind, substrings, re.compile(pattern))
    for kind, substrings, pattern in (
        (
            "email",
            ("@", "at]", "at)", "at}", " dot ", "AT]", "AT)", " DOT "),
            rf"(?i)(?<![\w.%+-])(?=([\w.%+-]{{1,64}}+{_AT_PATTERN}[\w-]{{1,63}}+(?:{_DOT_PATTERN}[\w-]{{1,63}}+){{1,6}}))",
        ),
        (
            "ip",
            string.digits,
            rf"(?<![0-9])([0-9]{{1,3}}(?:{_DOT_PATTERN}[0-9]{{1,3}}){{3}})(?![0-9])",
        ),
        ("ip", ":", r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])"),
        ("card", string.digits, r"(?<![0-9])([0-9]{13,19})(?![0-9])"),
        (
            "card",
            string.digits,
            r"(?<![0-9])(?=([0-9]{4}(?:[ .-][0-9]{4,6}){2,3})(?![0-9]))",
        ),
        (
            "phone",
            string.digits,
            r"(?<![\w+(])(\+?\(?[0-9][0-9 ()./-]{5,20}[0-9])(?![0-9])",
        ),
        (
            "phone",
            string.digits,
            r"(?<![0-9])((?:\+?1[ .-])?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4})(?![0-9])",
        ),
        (
            "iban",
            string.digits,
            r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        ),
        (
            "ssn",
            string.digits,
            r"(?<![0-9])([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4})(?![0-9])",
        ),
        ("secret", "=:", r"""[=:] ?["']?([^\s"',;=:]{5,200}[^\s"',;=:.]={0,2})"""),
        (
            "secret",
            (*string.digits, *KEY_PREFIXES),
            r"(?a)(?<![\w-])(?![A-Z]?[a-z]++\b)([\w-]{20,200}+)(?![\w-])",
        ),
    )
]

# Context keywords that indicate each PII type, and negative keywords that indicate non-PII numbers and codes.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write", "reach"),
    "ip": ("ip", "host", "client", "address", "login", "server"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social", "security", "taxpayer"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "apikey",
        "bearer",
        "passwort",
    ),
}
NEGATIVE_KEYWORDS = (
    *(
        "order",
        "invoice",
        "ticket",
        "serial",
        "isbn",
        "sku",
        "part",
        "tracking",
        "ref",
        "id",
    ),
    *(
        "version",
        "release",
        "build",
        "commit",
        "sha",
        "checksum",
        "hash",
        "section",
        "page",
        "price",
        "total",
        "date",
    ),
)

_CONTEXT_CHARS = 32
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_ALPHANUMERIC_PATTERN = re.compile(r"[^\W_]+")
_DATE_PATTERN = re.compile(
    r"(?:19|20)\d\d([./-])\d\d?\1\d\d?\b|\d\d?([./-])\d\d?\2(?:19|20)?\d\d\b|(?:1[89]|20)\d\d\b.{1,3}\d{4}\b"
)
_AMOUNT_PATTERN = re.compile(r"[1-9]\d{0,2}(?:[ .]\d{3})+|\d+\.\d+")
_MORE_BEFORE = re.compile(r"\w[./-]?$")
_MORE_AFTER = re.compile(r"[./-]?\w")


def generate_candidates(text: str) -> list[Span]:
    """Return the deduplicated candidate spans from all generators."""
    spans = (
        Span(kind, *match.span(1))
        for kind, substrings, pattern in _GENERATORS
        if contains_any(text, substrings)
        for match in pattern.finditer(text)
    )
    return list(dict.fromkeys(spans))


def extract_features(text: str, span: Span) -> list[float]:
    """Encode a span's PII type, format and context as a feature vector."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    words_before = _LETTERS_PATTERN.findall(before.lower())[::-1]
    group_lengths = [len(group) for group in _ALPHANUMERIC_PATTERN.findall(value)] or [
        0
    ]
    separators = _ALPHANUMERIC_PATTERN.sub("", value)
    num_digits = len(extract_digits(value))
    char_frequencies = [count / len(value) for count in Counter(value).values()]
    return [
        *(span.kind == kind for kind in PII_TYPES),
        *(
            len(value),
            num_digits,
            num_digits / len(value),
            sum(map(str.isupper, value)) / len(value),
        ),
        *(
            len(group_lengths),
            group_lengths[0],
            group_lengths[-1],
            min(group_lengths),
            max(group_lengths),
        ),
        *(len(set(separators)), *map(separators.count, " .-/:@[(")),
        *(
            value.startswith("+"),
            value.lstrip("(").startswith("0"),
            value.startswith(KEY_PREFIXES),
        ),
        *(
            bool(_DATE_PATTERN.match(value)),
            bool(_AMOUNT_PATTERN.fullmatch(value)),
            " dot " in value.lower(),
        ),
        -sum(frequency * math.log2(frequency) for frequency in char_frequencies),
        _is_well_formed(span.kind, value),
        *(bool(_MORE_BEFORE.search(before[-2:])), bool(_MORE_AFTER.match(after))),
        before.rstrip(" \"'").endswith(("=", ":")),
        *(
            _keyword_proximity(words_before, CONTEXT_KEYWORDS[span.kind]),
            _keyword_proximity(words_before, NEGATIVE_KEYWORDS),
        ),
    ]


def _keyword_proximity(words: list[str], keywords: tuple[str, ...]) -> float:
    return next(
        (1 / distance for distance, word in enumerate(words, 1) if word in keywords), 0
    )


def _is_well_formed(kind: str, value: str) -> bool:
    if kind == "card":
        return passes_luhn(value)
    if kind == "iban":
        return iban_remainder(value) == 1
    if kind == "ip":
        return _is_ipv6(value) if ":" in value else is_ipv4(value)
    return False


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True
