"""Text statistics for quality filtering, computed in a single pass over the documents."""

import itertools
import operator
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

from rowmill.llm import texts

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5

_WHITESPACE = b" \t\n\x0b\x0c\r"
_CHARS_PER_BLOCK = 2**16


class TextStatistics(NamedTuple):
    """Word, line and character counts for one text.

    Words are split on ASCII whitespace and lines on line feeds. Characters are code points.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_repeat_words: int  # words covered by a 5-gram that occurs more than once
    n_lines: int  # non-blank lines
    n_distinct_words: int
    n_echo_words: int  # words identical to the previous word
    n_upper: int
    n_digits: int
    n_punctuation: int


def text_statistics(text: Column | str) -> Column:
    """Compute a ``TextStatistics`` struct over the full text. Null or empty text yields zeros."""

    def compute_batch(batch: pa.Array) -> pa.Array:
        struct_type = pa.struct([(name, pa.int64()) for name in TextStatistics._fields])
        return pa.array(
            [_compute_statistics(doc) for doc in batch.to_pylist()], struct_type
        )

    schema = ", ".join(f"{name} bigint" for name in TextStatistics._fields)
    return texts.text_udf(compute_batch, schema)(text)


def statistic_ratio(
    statistics: Column, part: str, total: str, min_denominator: int = 1
) -> Column:
    """Divide one statistic by another. ``min_denominator`` stabilizes ratios for short texts."""
    return statistics[part] / greatest(statistics[total], lit(min_denominator))


def _compute_statistics(text: bytes) -> TextStatistics:
    words = text.split()
    lines = list(filter(bytes.strip, text.split(b"\n")))
    class_counts = _class_counts(
        text.translate(None, _WHITESPACE).decode(errors="replace")
    )
    return TextStatistics(
        n_words=len(words),
        word_chars=class_counts.sum(),
        n_symbols=len(text) - len(text.translate(None, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_words_in_repeated_windows(words),
        n_lines=len(lines),
        n_distinct_words=len(set(words)),
        n_echo_words=sum(map(operator.eq, words, words[1:])),
        n_upper=class_counts[texts.UPPER],
        n_digits=class_counts[texts.DIGIT],
        n_punctuation=class_counts[texts.PUNCTUATION],
    )


def _class_counts(text: str) -> np.ndarray:
    counts = np.zeros(len(texts.CHARACTER_CLASSES), dtype=np.int64)
    for start in range(0, len(text), _CHARS_PER_BLOCK):
        codes = texts.code_points(text[start : start + _CHARS_PER_BLOCK])
        counts += np.bincount(texts.character_classes(codes), minlength=len(counts))
    return counts


def _count_words_in_repeated_windows(words: list[bytes]) -> int:
    """Count the words covered by repeated n-grams.

    Only n-grams with duplicate hashes are held in memory and compared word by word.
    """
    hashes = np.fromiter(map(hash, texts.word_windows(words, WINDOW_WORDS)), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    is_candidate = (
        duplicate_hashes[np.searchsorted(duplicate_hashes[:-1], hashes)] == hashes
    )

    def iter_candidates() -> Iterator[tuple[bytes, ...]]:
        return itertools.compress(
            texts.word_windows(words, WINDOW_WORDS), is_candidate.tobytes()
        )

    counts = np.fromiter(
        map(Counter(iter_candidates()).get, iter_candidates()), np.int64
    )
    starts = np.flatnonzero(is_candidate)[counts > 1]
    return int(np.minimum(np.diff(starts, prepend=-WINDOW_WORDS), WINDOW_WORDS).sum())
