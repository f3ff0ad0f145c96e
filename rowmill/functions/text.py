"""String columns with a configurable width and alphabet.

Random characters are derived from hashes of a seed column, so they are deterministic across retries
and repartitioning, and are computed entirely in the JVM.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    concat,
    lit,
    pmod,
    repeat,
    split,
    transform,
    when,
    xxhash64,
)

from rowmill.functions.twister import LETTERS


def alphabet_char_at(alphabet: str, index: Column) -> Column:
    """Return the character at the 0-based ``index``, modulo the alphabet length."""
    if not alphabet:
        raise ValueError("the alphabet is empty")
    return split(lit(alphabet), "")[pmod(index, lit(len(alphabet))).cast("int")]


def random_text(seed: Column, length: Column | int, alphabet: str = LETTERS) -> Column:
    """Generate ``length`` characters, sampled uniformly and independently from the alphabet."""
    seeds = array_repeat(xxhash64(lit(alphabet), seed), length)
    characters = transform(
        seeds,
        lambda seed_hash, index: alphabet_char_at(alphabet, xxhash64(seed_hash, index)),
    )
    return array_join(characters, "")


def pad_count(number: Column, width: int) -> Column:
    """Return a number's left-padding length, based on its value rather than its digit count."""
    count = width - 1 - number.cast("bigint")
    return when(count < 0, 0).otherwise(count).cast("int")


def padded_number(
    number: Column, width: int, alphabet: str = " ", seed: Column | None = None
) -> Column:
    """Left-pad the decimal number with ``pad_count`` characters from the alphabet.

    A multi-character alphabet is sampled using ``seed``, which defaults to the number.
    """
    count = pad_count(number, width)
    if len(alphabet) == 1:
        pad = filler(alphabet, count)
    else:
        pad = random_text(number if seed is None else seed, count, alphabet)
    return concat(pad, number.cast("string"))


def filler(text: str, times: Column | int) -> Column:
    """Repeat the text the given number of times."""
    return repeat(lit(text), times)
