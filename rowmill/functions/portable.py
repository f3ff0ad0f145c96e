"""Random values that any SQL engine with MD5 can recompute from the key alone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    concat,
    conv,
    lit,
    md5,
    struct,
    substring,
    transform,
)

from rowmill.functions.text import alphabet_char_at
from rowmill.functions.twister import LETTER_COUNT, LETTERS

# 48 bits of the digest give near-uniform values and fit a positive bigint in every engine.
HEX_DIGITS = 12


def portable_hash(text: Column) -> Column:
    """Return the first 12 hexadecimal digits of the text's MD5 digest as an integer."""
    return conv(substring(md5(text), 1, HEX_DIGITS), 16, 10).cast("bigint")


def portable_draws(key: Column, highest: Column) -> Column:
    """Return a struct of a random ``number`` (0 to ``highest`` inclusive) and 50 ``letters``.

    Given the key as a decimal string K, the number is derived from the hash of K, and letter k
    (1-based) from the hash of ``K:k``.
    """
    key_text = key.cast("string")
    letters = transform(
        array_repeat(concat(key_text, lit(":")), LETTER_COUNT),
        lambda prefix, k: alphabet_char_at(
            LETTERS, portable_hash(concat(prefix, (k + 1).cast("string")))
        ),
    )
    return struct(
        (portable_hash(key_text) % (highest.cast("bigint") + 1)).alias("number"),
        array_join(letters, "").alias("letters"),
    )
