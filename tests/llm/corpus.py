"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = [
    *("row", "row_key", "shard", "slot", "content", "run", "opening", "route"),
    *("matches", "statistics", "score", "kept", "node", "spans", "hash", "range"),
]

_SYLLABLES = "an ber ço del en for gü hin is ka lo mé nu or pa qui re st tho ul".split()
_WORDS = [
    "".join(random.Random(i).choices(_SYLLABLES, k=1 + min(i // 20, 2)))
    for i in range(3000)
]
_WEIGHTS = [1 / (rank + 5) for rank in range(len(_WORDS))]


def generate_prose(seed: int | str, num_words: int) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    sampled_words = rng.choices(_WORDS, _WEIGHTS, k=num_words)
    return " ".join(
        word.capitalize() + "." if rng.random() < 0.1 else word
        for word in sampled_words
    )


def apply_random_edits(text: str, num_edits: int, seed: int | str) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to the text."""
    rng, words = random.Random(seed), text.split()
    for position in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        new_word = f"x{rng.randrange(10**9)}"
        words[position : position + 1] = rng.choice(
            [[new_word], [new_word, words[position]], []]
        )
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build rows with exact and near duplicates, shared passages, nulls, blanks, duplicate ids and very long text."""
    base_text = generate_prose("base", 150)
    passage = generate_prose("passage", 60)
    long_text = generate_prose("long", 40_000)
    texts = [
        *(generate_prose(i, 20 + 7 * i) for i in range(30)),
        *[base_text] * 5,
        *(apply_random_edits(base_text, i % 7, i) for i in range(40)),
        *(
            f"{generate_prose(f'a{i}', i)} {passage} {generate_prose(f'b{i}', 3)}"
            for i in range(12)
        ),
        *(
            base_text.replace(" ", " \t\n", 3),
            base_text.upper(),
            f" {base_text}",
            long_text,
            apply_random_edits(long_text, 50, 0),
        ),
        *(
            None,
            None,
            "",
            " ",
            "\n\t",
            "one",
            "ONE",
            "one two three",
            "one  two\rthree",
            "a\x00b",
            "語 😀 é",
        ),
        *("ha " * 400, "ha " * 300, "z" * 5000, "z" * 70, "y" * 49, "y" * 49),
    ]
    ids = random.Random(0).sample(range(-20, 500), len(texts))
    duplicate_row = (900, generate_prose("twice", 40))
    null_or_duplicate_id_rows = [
        (None, base_text),
        (None, generate_prose("stray", 30)),
        (None, generate_prose("stray", 30)),
        (ids[0], generate_prose("same id", 30)),
    ]
    return [
        *zip(ids, texts, strict=True),
        duplicate_row,
        duplicate_row,
        *null_or_duplicate_id_rows,
    ]


def create_documents_df(
    spark: SparkSession,
    rows: list[tuple[int | None, str | None]],
    id_column: str = "doc_id",
) -> DataFrame:
    """Create a DataFrame of ids and texts, with ``CONFLICTING_COLUMNS`` added to expose name collisions."""
    columns = {id_column: pa.array([row[0] for row in rows], pa.int64())}
    columns["text"] = pa.array([row[1] for row in rows], pa.string())
    columns |= {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def words_of(text: str | None) -> list[bytes]:
    """Split the text on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()


def normalize_whitespace(text: str | None) -> str:
    """Collapse each run of ASCII whitespace to a single space."""
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def min_id(ids: Iterable[int | None]) -> int | None:
    """Return the smallest non-null id, or None if there is none."""
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns).collect()))
