import os

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    """Corpus directory of edge cases: nulls, duplicates, very long texts and special characters."""
    return corpora.write_corpus(
        tmp_path_factory.mktemp("awkward-corpus"), corpora.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    """Corpus directory in which every table is empty."""
    return corpora.write_corpus(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(scope="session")
def labelled_corpus():
    """Shared data directory with enough labelled documents to train a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
