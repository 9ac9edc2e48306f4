import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ITEMS,
    EDGE_CASE_PAGES,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write a corpus with nulls in every column, blank and unusual texts, and duplicate rows and IDs."""
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    return write_corpus(
        corpus_dir,
        documents=EDGE_CASE_DOCUMENTS,
        benchmark=EDGE_CASE_ITEMS,
        pages=EDGE_CASE_PAGES,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
