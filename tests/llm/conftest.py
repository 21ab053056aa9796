import pytest

from orelens.llm.queries import WORD_VOCABULARY
from orelens.llm.tokens import vocabulary_file


@pytest.fixture(scope="session")
def small_corpus(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_corpus(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def word_vocabulary():
    return vocabulary_file(WORD_VOCABULARY)
