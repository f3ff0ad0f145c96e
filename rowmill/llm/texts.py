"""Helpers for processing text in size-bounded Arrow batches and classifying characters."""

import itertools
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BATCH_BYTES = 2**20
# Shorter texts count as this many bytes, which also bounds the number of rows per batch.
MIN_ROW_BYTES = 1024

OTHER, LOWER, UPPER, DIGIT, PUNCTUATION = CHARACTER_CLASSES = range(5)

# No letter or digit has a higher code point.
_MAX_CLASSIFIED_CODE_POINT = 0x33FFF


def text_udf(
    func: Callable[..., pa.Array], return_type: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` in batches, with text as the first argument.

    Each batch holds whole texts as UTF-8 bytes, with nulls replaced by empty values, so task memory
    scales with the batch size or the longest text. Additional arguments are sliced the same way.
    """

    def apply_in_batches(texts: pa.Array, *extra_args: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        results = [
            func(texts[span], *(arg[span] for arg in extra_args))
            for span in iter_batch_slices(
                pc.binary_length(texts).to_numpy(), batch_bytes
            )
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_batches, return_type)


def iter_batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield row slices totalling about ``target_size``, releasing unused memory after each."""
    batch_ids = (
        np.cumsum(np.maximum(sizes, MIN_ROW_BYTES), dtype=np.int64) // target_size
    )
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(sizes)]
    for span in map(slice, boundaries, boundaries[1:]):
        yield span
        # Arrow's memory pool would otherwise retain its peak allocation, even in an idle worker.
        pa.default_memory_pool().release_unused()


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode a batch to strings, substituting replacement characters for invalid UTF-8."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def word_windows(words: list[bytes], width: int) -> Iterator[tuple[bytes, ...]]:
    """Iterate lazily over n-grams of ``width`` words without copying the list."""
    return zip(
        *(itertools.islice(words, offset, None) for offset in range(width)),
        strict=False
    )


def code_points(text: str) -> np.ndarray:
    """Return a text's Unicode code points as a uint32 array."""
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


def character_classes(codes: np.ndarray) -> np.ndarray:
    """Classify each code point. Caseless letters and combining marks count as lowercase."""
    return _CHARACTER_CLASS_TABLE.take(codes, mode="clip")


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an array's byte buffer and value offsets. Inverse of ``binary_array``."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _build_character_class_table() -> np.ndarray:
    by_category = {"Lu": UPPER, "Lt": UPPER}
    by_prefix = {"L": LOWER, "M": LOWER, "N": DIGIT, "P": PUNCTUATION, "S": PUNCTUATION}
    categories = map(
        unicodedata.category, map(chr, range(_MAX_CLASSIFIED_CODE_POINT + 1))
    )
    return np.array(
        [by_category.get(c) or by_prefix.get(c[0], OTHER) for c in categories], "u1"
    )


_CHARACTER_CLASS_TABLE = _build_character_class_table()
