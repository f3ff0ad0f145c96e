"""Test the per-word BPE encoder against the reference tokenizer."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowmill.errors import SettingsError
from rowmill.llm.vocabulary import ByteBpeEncoder, broadcast_encoder, vocabulary_path
from tests.llm.corpora import prose

WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return ByteBpeEncoder(Path(tokenizer_path).read_bytes())


def encode(encoder, texts):
    encoded = encoder.encode(pa.array(texts, pa.large_binary()))
    return [np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(WHITE_SPACE + "    \n\n'sta1.éà᠎​") | st.text(), max_size=5))
def test_token_ids_match_full_text_encoding(encoder, token_ids, texts):
    assert encode(encoder, texts) == list(map(token_ids, texts))


def test_handles_any_whitespace_before_split_point(encoder, token_ids):
    separators = (" ", "  ", "\n", "\n\n", " \n ")
    texts = [
        f"a{space}{separator}b" for space in WHITE_SPACE for separator in separators
    ]
    assert encode(encoder, texts) == list(map(token_ids, texts))


def test_full_word_cache_does_not_change_token_ids(encoder, token_ids, monkeypatch):
    monkeypatch.setattr(encoder, "remembered_words", 50)
    for text in map(prose, range(10)):
        assert encode(encoder, [text]) == [token_ids(text)]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(SettingsError, match="byte-level"):
        broadcast_encoder(spark, vocabulary_path("word_bpe_49k.json"))


def test_vocabulary_path_requires_directory_argument_or_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    assert vocabulary_path("a.json", "/models") == "/models/a.json"
    with pytest.raises(SettingsError, match="TOKENIZER_DIR"):
        vocabulary_path("a.json")
