"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tillroll.llm.tokenization import DEFAULT_VOCABULARY, load_codec


@pytest.fixture(autouse=True)
def few_partitions(request):
    if "spark" in request.fixturenames:
        request.getfixturevalue("configure")({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def codec():
    return load_codec()


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


@pytest.fixture(scope="session")
def small_texts(small_dir) -> dict[int, str]:
    """Texts of the 200 generated documents, keyed by ``doc_id``."""
    return _read_texts(small_dir)


@pytest.fixture(scope="session")
def medium_texts(medium_dir) -> dict[int, str]:
    """Texts of the 1,000 generated documents, keyed by ``doc_id``."""
    return _read_texts(medium_dir)


def _read_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
