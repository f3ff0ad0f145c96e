"""Tokenizer fixtures shared by the corpus tests."""

import pytest
from tokenizers import Tokenizer

from rowmill.llm.vocabulary import BYTE_BPE_FILE, vocabulary_path


@pytest.fixture(scope="session")
def tokenizer_path():
    return vocabulary_path(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def token_ids(tokenizer_path):
    """Return a function that encodes a full text to token ids by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
