"""Batch encoding and decoding with a SentencePiece model."""

import itertools
import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from rowmill.llm.texts import binary_array, unpack_binary_array
from rowmill.llm.vocabulary import ID_BYTES, WordEncoder

SPACE_MARK = "▁"
# SentencePiece encodes cache misses quickly, so a larger cache is not worth the memory.
WORD_CACHE_SIZE = 250_000

# Appending this protobuf message to a model disables its normaliser: the character map, the dummy
# prefix space and the removal of extra whitespace.
_NO_NORMALISER = bytes.fromhex("1a06 1200 1800 2000")
_CROSS_WORD_PATTERN = re.compile(f"[^{SPACE_MARK}\n][{SPACE_MARK}\n]")


class PieceModel(WordEncoder):
    """A BPE or unigram model with byte fallback and no pieces that cross word boundaries."""

    def __init__(self, model_bytes: bytes):
        super().__init__(WORD_CACHE_SIZE)
        self._library = SentencePieceProcessor(model_proto=model_bytes)
        self._verbatim = SentencePieceProcessor(
            model_proto=model_bytes + _NO_NORMALISER
        )

    def is_supported(self) -> bool:
        """Return whether the model has byte fallback and no pieces that cross word boundaries."""
        has_byte_fallback = self._library.is_byte(self._library.piece_to_id("<0x00>"))
        return has_byte_fallback and not any(
            map(_CROSS_WORD_PATTERN.search, self.scores())
        )

    def scores(self) -> dict[str, float]:
        """Return scores by piece, excluding byte, control, unknown and unused tokens."""
        processor = self._library
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = (
            n
            for n in range(processor.piece_size())
            if not any(check(n) for check in special_checks)
        )
        return {processor.id_to_piece(n): processor.get_score(n) for n in normal_ids}

    def normalize(self, text: str) -> str:
        """Apply the model's normaliser to a text."""
        return self._library.normalize(text)

    def encode_span(self, normalized: str) -> list[int]:
        """Encode any span of normalised text in isolation, without normalising it again."""
        return self._verbatim.encode(normalized)

    def encode_texts(self, texts: list[str]) -> pa.Array:
        """Normalise each text and encode it as a list of token ids."""
        normalized = [self.normalize(text).replace(SPACE_MARK, " ") for text in texts]
        ids, offsets = unpack_binary_array(
            self.encode(pa.array(normalized, pa.large_binary()))
        )
        return pa.ListArray.from_arrays(offsets // ID_BYTES, ids.view(np.int32))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Null lists stay null and null ids are skipped."""
        data, offsets = unpack_binary_array(self._spellings.take(id_lists.flatten()))
        list_offsets = id_lists.offsets.to_numpy()
        text_bytes = binary_array(
            data, offsets[list_offsets - list_offsets[0]]
        ).to_pylist()
        return pa.array(map(self._finish, id_lists, text_bytes), pa.string())

    def _finish(self, id_list: pa.ListScalar, text_bytes: bytes) -> str | None:
        """Decode the bytes and strip the dummy prefix space.

        Falls back to SentencePiece for invalid UTF-8 or a first token that decodes to nothing.
        """
        if not text_bytes:
            return "" if id_list.is_valid else None
        ids = id_list.values.drop_null()
        first_id = ids[0].as_py()
        text = text_bytes.decode(errors="replace")
        prefix = self._library.decode([first_id])
        if not prefix or "�" in prefix or "�" in text:
            return self._library.decode(ids.to_numpy().tolist())
        return prefix + text.removeprefix(self._spellings[first_id].as_py().decode())

    def _tokenize(self, words: list[str]) -> tuple[Sequence[int], Sequence[int]]:
        ids_by_word = self._verbatim.encode(words, num_threads=1)
        return list(itertools.chain.from_iterable(ids_by_word)), list(
            map(len, ids_by_word)
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from token id to the bytes it decodes to in the middle of a text."""

        def token_to_bytes(token_id: int) -> bytes:
            piece = self._library.id_to_piece(token_id)
            if self._library.is_byte(token_id):
                return bytes.fromhex(piece[3:5])
            if self._library.is_control(token_id) or self._library.is_unknown(token_id):
                return self._library.decode([token_id]).encode()
            return piece.replace(SPACE_MARK, " ").encode()

        return pa.array(
            map(token_to_bytes, range(self._library.piece_size())), pa.large_binary()
        )
