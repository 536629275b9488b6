"""Fixtures for the corpus operators."""

import os

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, write_documents


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """Return the directory containing the public tokenizer vocabulary files."""
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> list[tuple]:
    """Return (doc_id, text, lang) rows for about a thousand realistic documents."""
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "lang"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def odd_docs(sample_docs) -> list[tuple]:
    """Return sample and edge-case documents, with nulls in every column, duplicate rows and an ID collision."""
    edge_cases = [
        (10_000 + i, text, ["en", None][i % 2])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicates = [
        sample_docs[3],
        sample_docs[3],
        (sample_docs[5][0], sample_docs[400][1], "en"),
    ]
    return [
        *sample_docs[:300],
        *edge_cases,
        *duplicates,
        (None, sample_docs[401][1], "en"),
        (None, None, None),
    ]


@pytest.fixture(scope="session")
def odd_dir(odd_docs, tmp_path_factory) -> str:
    """Return a data directory of the edge-case documents, with extra columns to test name collisions."""
    return write_documents(tmp_path_factory.mktemp("odd"), odd_docs)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory with an empty documents table."""
    return write_documents(tmp_path_factory.mktemp("empty"), [])
