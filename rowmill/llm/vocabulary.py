"""Vocabulary file loading, and encoders that tokenize each distinct word once."""

import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from rowmill.errors import SettingsError
from rowmill.llm.texts import binary_array, unpack_binary_array, lengths_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

# Cache lookups have a per-batch overhead, so the encoder uses larger batches than other operators.
ENCODER_BATCH_BYTES = 4 * 2**20
# The cached words and their token ids take about 50 MB.
WORD_CACHE_SIZE = 1_000_000
WORDS_PER_CALL = 500

_SPACE = ord(" ")
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(character.encode()[-2:])
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace()
]


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise SettingsError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(directory, name))


class BroadcastModel:
    """A model built lazily from a file's contents, once per worker, and cached across tasks.

    Only the contents are broadcast, so executors need neither the file nor this package.
    """

    def __init__(
        self, spark: SparkSession, contents: bytes, build: Callable[[bytes], Any]
    ):
        self._build = build
        self._holder = spark.sparkContext.broadcast({"contents": contents})

    @property
    def value(self) -> Any:
        """The current worker's model, built on first access."""
        cache = self._holder.value
        if "model" not in cache:
            cache["model"] = self._build(cache["contents"])
        return cache["model"]


def broadcast_encoder(spark: SparkSession, tokenizer_path: str) -> BroadcastModel:
    """Broadcast a byte-level BPE encoder. Raise ``SettingsError`` for unsupported tokenizers."""
    tokenizer_json = Path(tokenizer_path).read_bytes()
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    if not is_byte_level or pre_tokenizer.add_prefix_space or tokenizer.normalizer:
        raise SettingsError(
            "the tokenizer must be byte-level and must not alter its input"
        )
    return BroadcastModel(spark, tokenizer_json, ByteBpeEncoder)


class WordEncoder(ABC):
    """Base class for encoding texts to token ids with a per-worker word cache.

    Only cache misses are tokenized. The tokenizer must never merge across ``split_words`` splits.
    """

    def __init__(self, cache_size: int):
        self.remembered_words = cache_size
        self._words = self._ids = pa.array([], pa.large_binary())

    @abstractmethod
    def _tokenize(self, words: list[str]) -> tuple[Sequence[int], Sequence[int]]:
        """Return the flattened token ids and the token count of each word."""

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a binary value of little-endian uint32 token ids."""
        words, text_offsets = split_words(texts)
        ids, offsets = unpack_binary_array(self.encode_words(words))
        return binary_array(ids, offsets[text_offsets])

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word from ``split_words`` in the same binary format as ``encode``."""
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        # Build the hash table on the small side (this batch) and probe it with the larger cache.
        matches = pc.index_in(self._words, distinct_words)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        new_words = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))

        chunk_starts = range(0, len(new_words), WORDS_PER_CALL)
        new_ids = [
            self._encode_new(new_words[i : i + WORDS_PER_CALL]) for i in chunk_starts
        ]
        ids = pa.concat_arrays([self._ids, *new_ids])
        # Frequent words tend to be seen first, so a full cache retains its older half.
        size = (
            len(ids)
            if len(ids) <= self.remembered_words
            else self.remembered_words // 2
        )
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words])[:size],
            ids[:size],
        )
        return ids.take(cache_idx).take(dict_encoded.indices)

    def _encode_new(self, words: pa.Array) -> pa.Array:
        strings = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        ids, counts = self._tokenize(strings)
        return binary_array(
            np.array(ids, ID_TYPE), lengths_to_offsets(counts) * ID_BYTES
        )


class ByteBpeEncoder(WordEncoder):
    """A byte-level BPE encoder loaded from a JSON tokenizer definition.

    Special tokens are not added, but any in the text map to their ids, as in the tokenizer itself.
    """

    def __init__(self, tokenizer_json: bytes):
        super().__init__(WORD_CACHE_SIZE)
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _tokenize(self, words: list[str]) -> tuple[Sequence[int], Sequence[int]]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.bincount(encoding.word_ids, minlength=len(words))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space or line feed that follows a non-whitespace character.

    Returns a flat array of all words, and each text's offset into that array.
    """
    data, offsets = unpack_binary_array(texts)
    ends = np.flatnonzero(
        ((data[1:] == _SPACE) | (data[1:] == ord("\n"))) & (data[:-1] > _SPACE)
    )
    suffixes = data[ends - 1].astype(np.uint16) << 8 | data[ends]
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[ends[~np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)] + 1] = is_boundary[
        offsets
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
