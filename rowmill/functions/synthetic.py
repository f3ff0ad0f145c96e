"""Generation and validation rules for the six synthetic columns.

Every value is a function of the row id and the size of the row's batch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, length, lit, ltrim, rint

from rowmill.functions.text import filler, padded_number
from rowmill.functions.twister import LETTER_COUNT

# The width parameter of small_vc and padding, and the character that padding repeats.
TEXT_WIDTH = 50
PADDING_CHARACTER = "x"


def clustered(row_id: Column, batch_size: Column) -> Column:
    """Return ``(id - 1) / n``, which increases linearly with the id, by 1 per batch."""
    return (row_id - 1) / batch_size


def scattered(row_id: Column, batch_size: Column) -> Column:
    """Return ``|id - (1 mod n)|``: the distance from id 1, or from 0 for a single-row batch."""
    return F.abs(row_id - 1 % batch_size).cast("double")


def randomised(random_value: Column, batch_size: Column) -> Column:
    """Reduce a random value in [0, n] modulo n, which makes 0 twice as likely as other values."""
    return (random_value % batch_size).cast("double")


def small_vc(row_id: Column) -> Column:
    """Return the decimal id, left-padded with ``max(0, 49 - id)`` spaces."""
    return padded_number(row_id, TEXT_WIDTH)


def padding() -> Column:
    """Return the constant string used to increase the row size."""
    return filler(PADDING_CHARACTER, TEXT_WIDTH)


def is_randomised(value: Column, batch_size: Column) -> Column:
    """Check whether the value is an integer from 0 to n - 1."""
    number = value.cast("double")
    return (number >= 0) & (number < batch_size) & (number == rint(number))


def is_random_string(text: Column) -> Column:
    """Check whether the text is exactly 50 ASCII letters."""
    return text.rlike(rf"\A\p{{Alpha}}{{{LETTER_COUNT}}}\z")


def is_small_vc(text: Column, row_id: Column) -> Column:
    """Check whether the text matches the id's small_vc value.

    Spaces are counted rather than generated, since a large negative id has very long padding.
    """
    digits = row_id.cast("string")
    expected_spaces = greatest(TEXT_WIDTH - 1 - row_id, lit(0))
    return (ltrim(text) == digits) & (length(text) - length(digits) == expected_spaces)
