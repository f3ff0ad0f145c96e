"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the similarity search, so exact duplicates add no search cost.
Near-duplicate groups are the connected components of the fingerprint similarity graph.
"""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, min_by, struct, xxhash64

from rowmill.llm.hamming_join import BITS, find_hamming_edges
from rowmill.llm.texts import text_udf, word_windows
from rowmill.scale.components import connected_components
from rowmill.scale.joins import lookup_join
from rowmill.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# A block's unpacked bits take 2 MB, and the per-bit sums fit in uint16.
_HASHES_PER_BLOCK = 2**15


def simhash(text: Column | str, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a bigint, setting the bits found in over half its shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Shingles are space-joined,
    hashed with XXH64 and weighted by frequency. Text shorter than ``shingle_size`` words forms a
    single shingle. Null text or text without words has fingerprint 0.
    """

    def fingerprint_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(doc, shingle_size) for doc in batch.to_pylist()], pa.int64()
        )

    return text_udf(fingerprint_batch, "bigint")(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. The component
    id is the smallest ``doc_id`` in the component, and is null only if all of its ids are null.
    """
    hashed_df = _build_fingerprint_table(documents, shingle_size)
    groups = _group_fingerprints(hashed_df, max_distance)
    component_ids = groups.groupBy("group").agg(
        F.min("first.key.doc_id").alias("component_id")
    )
    lookup_df = lookup_join(
        groups.select("fingerprint", "group"), component_ids, ["group"]
    )
    joined_df = lookup_join(
        hashed_df.select("key.doc_id", "fingerprint"), lookup_df, ["fingerprint"]
    )
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Null ids sort last. Ties between rows with the same id are broken by a hash of their values.
    """
    groups = _group_fingerprints(
        _build_fingerprint_table(documents, shingle_size), max_distance
    )
    canonical_keys = groups.groupBy("group").agg(F.min("first")["key"].alias("key"))
    # An inner join reuses the aggregation's shuffle. A semi join would be pushed down below it.
    return (
        documents.select(_row_key().alias("key"), struct("*").alias("row"))
        .groupBy("key")
        .agg(min_by("row", xxhash64(col("row").cast("string"))).alias("row"))
        .join(canonical_keys, "key")
        .select("row.*")
    )


def _row_key() -> Column:
    """Build a key that distinguishes texts sharing an id, cast to the materialized key's type."""
    return struct("doc_id", xxhash64("text")).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )


def _build_fingerprint_table(documents: DataFrame, shingle_size: int) -> DataFrame:
    fingerprint = simhash("text", shingle_size)
    return materialize(
        documents.select(_row_key().alias("key"), fingerprint.alias("fingerprint"))
    )


def _group_fingerprints(hashed_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` row key and ``group`` label."""
    first_row = F.min(struct(isnull("key.doc_id").alias("lacks_id"), "key"))
    deduped_df = materialize(
        hashed_df.groupBy("fingerprint").agg(first_row.alias("first"))
    )
    components = connected_components(find_hamming_edges(deduped_df, max_distance))
    return materialize(
        deduped_df.join(components, col("fingerprint") == col("node"), "left").select(
            "fingerprint", "first", coalesce("component", "fingerprint").alias("group")
        )
    )


def _fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = map(b" ".join, word_windows(words, min(shingle_size, len(words))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "u8"
    )
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BLOCK):
        block = hashes[start : start + _HASHES_PER_BLOCK].astype(">u8")
        counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(counts > len(hashes) // 2).tobytes(), signed=True)
