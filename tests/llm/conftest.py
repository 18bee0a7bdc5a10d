import pytest

from flowsift.llm.bpe import Tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.load()
