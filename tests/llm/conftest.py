"""Shared fixtures for the corpus operator tests."""

import base64
import os
from pathlib import Path

import pytest
import tiktoken

from ledgermark.llm.queries import RANK_FILE
from tests.llm.corpus import create_documents_df, make_edge_case_documents
from tests.support import settings

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="package")
def spark(spark):
    """Yield the shared session with fewer shuffle partitions, since each partition here starts a Python task."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield spark


@pytest.fixture(scope="package")
def rows():
    return make_edge_case_documents()


@pytest.fixture(scope="package")
def docs(spark, rows):
    return create_documents_df(spark, rows)


@pytest.fixture(scope="package")
def no_docs(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="package")
def ranks():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="package")
def tiktoken_ids(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
