"""Fixtures for the corpus operator tests."""

import pytest

from revloom.llm.lookups import MAX_BROADCAST_BYTES_KEY
from tests.llm import corpus
from tests.support import setting


@pytest.fixture
def at_scale(spark, tiny_slices):
    """Force the large-data code paths: disable lookup broadcasts and split hot keys."""
    with setting(spark, MAX_BROADCAST_BYTES_KEY, "0"):
        yield


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory) -> str:
    """Small edge-case corpus tables with nulls in every column, duplicate rows and duplicate IDs."""
    return corpus.write_tables(
        tmp_path_factory.mktemp("odd-corpus"), **corpus.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory) -> str:
    """Empty corpus tables."""
    return corpus.write_tables(tmp_path_factory.mktemp("empty-corpus"))
