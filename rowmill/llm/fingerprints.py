"""FracMinHash text sketches (Irber et al., 2022), built entirely from native Spark expressions.

A sketch keeps every shingle hash in the lowest 1/scale of the hash range. Its size grows with the
text, so containment works across very different lengths, such as a paragraph within a book. The
sketch of several texts is the union of their sketches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from rowmill.errors import SettingsError
from rowmill.llm.expressions import let
from rowmill.scale.joins import lookup_join
from rowmill.sources.scratch import materialize

SHINGLE_WORDS = 5
SCALE = 8

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_MAX_HASH = 2**63 - 1


def sketch(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return a text's distinct 63-bit word shingle hashes within the threshold, sorted ascending.

    A text shorter than one shingle is treated as a single shingle. The sketch is empty if the text
    is null or has no words, and may be empty by chance if it has few shingles relative to ``scale``.
    """

    def hash_shingles(words: Column) -> Column:
        num_shingles = greatest(size(words) - (shingle_words - 1), lit(1))

        def hash_shingle(word: Column, index: Column) -> Column:
            next_words = (
                get(words, index + offset) for offset in range(1, shingle_words)
            )
            return shiftrightunsigned(xxhash64(word, *next_words), 1)

        return transform(F.slice(words, 1, num_shingles), hash_shingle)

    words = array_remove(split(coalesce(text, lit("")), _WHITESPACE_PATTERN), "")
    return sort_array(
        array_distinct(downsample_sketch(let(words, hash_shingles), scale))
    )


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Downsample a sketch to a coarser scale. Equivalent to sketching the text at that scale."""
    if scale < 1:
        raise SettingsError(f"the scale of a sketch is 1 or more, not {scale}")
    return F.filter(hashes, lambda value: value <= _MAX_HASH // scale)


def merge(left: Column, right: Column) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(left, right))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the query's shingles that also occur in the reference.

    An empty query sketch carries no information: it scores 1 against an empty reference, else 0.
    """
    overlap_ratio = try_divide(size(array_intersect(query, reference)), size(query))
    return coalesce(overlap_ratio, (size(reference) == 0).cast("double"))


def serialize_sketch(hashes: Column, scale: int = SCALE) -> Column:
    """Serialize a sketch as ``<scale>:<comma-separated hexadecimal hashes>``."""
    hex_hashes = transform(hashes, lambda value: F.hex(value))
    return concat(lit(f"{scale}:"), array_join(hex_hashes, ","))


def compare_texts(
    df: DataFrame, other_columns: Sequence[str], scale: int = SCALE
) -> DataFrame:
    """Fingerprint ``text`` and ``other_columns``, and estimate the containment of ``text`` in each.

    Adds ``fingerprint``, plus ``<other>_fingerprint`` and ``near_<other>`` for each other column,
    overwriting any existing columns with those names.
    """
    output_names = {"text": "fingerprint"} | {
        other: f"{other}_fingerprint" for other in other_columns
    }
    containment_scores = {
        f"near_{other}": containment(col("fingerprint"), col(output_names[other]))
        for other in other_columns
    }
    return (
        df.withColumns(
            {name: sketch(column, scale) for column, name in output_names.items()}
        )
        .withColumns(containment_scores)
        .withColumns(
            {name: serialize_sketch(col(name), scale) for name in output_names.values()}
        )
    )


def build_corpus_sketch(documents: DataFrame, scale: int = SCALE) -> DataFrame:
    """Merge the sketches of all texts, with one row per ``hash`` as the result grows with the corpus."""
    return documents.select(explode(sketch("text", scale)).alias("hash")).distinct()


def estimate_corpus_containment(
    documents: DataFrame, corpus_sketch: DataFrame, scale: int = SCALE
) -> DataFrame:
    """Estimate the ``containment`` of each ``doc_id``'s text in a corpus.

    ``corpus_sketch`` must come from ``build_corpus_sketch`` with the same scale. Rows that share an
    id count as one document. A document with an empty sketch scores 0.
    """
    document_hashes = documents.select(
        "doc_id", explode_outer(sketch("text", scale)).alias("hash")
    )
    corpus_hashes = materialize(corpus_sketch.select("hash", lit(1.0).alias("found")))
    return (
        lookup_join(materialize(document_hashes), corpus_hashes, ["hash"])
        .groupBy("doc_id")
        .agg(avg(zeroifnull("found")).alias("containment"))
    )
