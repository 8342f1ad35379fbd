"""Synthetic labelled sentences for training a detector before any real text has been annotated.

Each sentence contains one random value, either PII or a hard negative, optionally preceded by a context keyword.
"""

import random
import string
from collections.abc import Iterator

from ledgermark.llm.pii.candidates import (
    NEGATIVE_KEYWORDS,
    CONTEXT_KEYWORDS,
    KEY_PREFIXES,
)
from ledgermark.llm.pii.rules import Span, iban_remainder, passes_luhn

# Template placeholders: each expands to a random character from its alphabet, and ~ expands to a random word.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "^": string.ascii_uppercase + "234567",
    "&": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
# Templates that are PII regardless of context.
_PII_TEMPLATES = {
    "email": (
        *(
            "~@~.com",
            "~.~##@~.~.org",
            "~é~@~.fr",
            "~ @ ~.net",
            "~ [at] ~ [dot] com",
            "~(at)~.de",
            "~.~[at]~[.]org",
        ),
        *("~ at ~ dot com", "~ AT ~ DOT org"),
    ),
    "ip": (
        "1##.%#.#.1##",
        "%#[.]1##[.]%#[.]%",
        "2001:db8:&&&&::&&&",
        "2&&&:&&&&:&&:&&&&:&&&&:&&&:&&&&:&&&&",
    ),
    "card": (
        "4" + "#" * 15,
        "4" + "#" * 12,
        "5### #### #### ####",
        "4###-####-####-####",
        "4###.####.####.####",
    ),
    "phone": (
        *(
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "%## %## ####",
            "1-%##-%##-####",
            "+1 (%##) %##-####",
        ),
        *(
            "+%# %## ######",
            "+%# % ## ## ## ##",
            "+%##########",
            "0%# #### ####",
            "0% ## ## ## ##",
            "0%##/#######",
        ),
    ),
    "iban": (
        "DE" + "#" * 20,
        "DE## #### #### #### #### ##",
        "GB## ^^^^ #### #### #### ##",
        "FR" + "#" * 25,
    ),
    "ssn": ("%##-##-####",),
    "secret": tuple(
        prefix + ("^" * 16 if prefix.isupper() else "*" * 32) for prefix in KEY_PREFIXES
    ),
}
# Templates that are PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("%#########", "%##-####", "%## ### ###", "%#######"),
    "ssn": ("%########", "%## ## ####"),
    "secret": (
        "&" * 16,
        "&" * 20,
        "&" * 32,
        "&" * 40,
        "&" * 64,
        "*" * 12,
        "*" * 24,
        "*" * 44,
        "~##!~",
        "~####",
    ),
}
_NON_PII_TEMPLATES = (
    *(
        "20##-0%-1#",
        "1#.0%.20##",
        "0%/2#/19##",
        "20##-0%-1# 1#:3#:0#",
        "19##-20##",
        "19## - 20##",
        "1#:2#:4#",
    ),
    *(
        "% ### ###",
        "%#.###.###",
        "%.######",
        "%###.####",
        "%# %# %# %# %#",
        "%## %# % %###",
        "(20##) %##-%##",
    ),
    *(
        "%.%.%#",
        "%.1#.####.%#",
        "%.%##.9##.#",
        "978-%-###-#####-#",
        "%####-####",
        "%" + "#" * 12,
        "%" + "#" * 17,
    ),
    *(
        "%### #### #### ####",
        "%###-####-####",
        "AB##" + "^" * 12,
        "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
    ),
    *(
        "~ at ~.com",
        "~ at ~.~",
        "~@%.#.#",
        "https://~.org/~/~",
        "~: ~~",
        "~=~",
        "~: ~-~",
        "~_~_~_~",
        "~-~-~-~-20##",
    ),
    *("~~~~", "~~~~~"),
)
_CONTEXT_TEMPLATES = (
    ("{} ", ""),
    ("{}: ", ""),
    ("{}=", ""),
    ('{} = "', '"'),
    ("{} is ", ""),
    ("{} number ", ""),
)


def generate_synthetic_examples(
    count: int = 9000, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield synthetic texts with their PII spans. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    for _ in range(count):
        templates = rng.choices(
            [_PII_TEMPLATES, _AMBIGUOUS_TEMPLATES, None], [4, 3, 4]
        )[0]
        kind = rng.choice(list(templates)) if templates else None
        value = _fill_template(
            rng.choice(templates[kind] if templates else _NON_PII_TEMPLATES), rng
        )
        has_keyword = rng.random() < 0.5
        if templates is _AMBIGUOUS_TEMPLATES and not has_keyword:
            kind = None
        if kind:
            value = _with_check_digits(kind, value)
            keyword = has_keyword and rng.choice(CONTEXT_KEYWORDS[kind])
        else:
            value = value.upper() if value.isalpha() else value
            keyword = rng.random() < 0.4 and rng.choice(NEGATIVE_KEYWORDS)

        prefix, suffix = rng.choice(_CONTEXT_TEMPLATES) if keyword else ("", "")
        before = _generate_filler(rng) + prefix.format(keyword)
        text = (
            before
            + value
            + suffix
            + rng.choice([" ", ". ", ", ", "\n", "! "])
            + _generate_filler(rng)
        )
        yield text, [Span(kind, len(before), len(before) + len(value))] if kind else []


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        return rng.choice(_ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))


def _generate_filler(rng: random.Random) -> str:
    return _fill_template("~ " * rng.randint(0, 4), rng)


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        return next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(value[:-1] + digit)
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + value[4:]):02d}{value[4:]}"
    return value
