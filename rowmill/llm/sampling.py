"""Held-out split and deterministic, size-bounded sampling for model training."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    create_map,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from rowmill.errors import SettingsError

NUM_FOLDS = 5


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% evaluation fold. Null ids are always held out."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % NUM_FOLDS == 0, lit(True))


def bounded_sample(df: DataFrame, max_rows: int, by: str | None = None) -> DataFrame:
    """Sample at most ``max_rows`` rows, one per id, choosing the ids with the lowest hashes.

    If ``by`` is given, stratify on that column with an equal quota per value. Rows with a null id
    or stratum are excluded. The sample does not depend on the input partitioning.
    """
    stratum = col(by) if by else lit("all")
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    df = df.filter(col("doc_id").isNotNull() & stratum.isNotNull())
    counts = dict(df.groupBy(stratum).count().take(max_rows + 1))
    if len(counts) > max_rows:
        raise SettingsError(
            f"{by} has more values than a sample of {max_rows} has rows"
        )

    def filter_by_hash(thresholds: dict) -> DataFrame:
        map_args = (lit(item) for pair in thresholds.items() for item in pair)
        return df.filter(id_hash <= create_map(*map_args)[stratum])

    quota = max_rows // max(1, len(counts))
    if max(counts.values(), default=0) > quota:
        candidates = filter_by_hash(
            {key: (2 * quota + 50) / n for key, n in counts.items()}
        )
        hashes = defaultdict(list)
        for key, hash_value in candidates.select(stratum, id_hash).distinct().collect():
            hashes[key].append(hash_value)
        df = filter_by_hash(
            {key: max(sorted(hashes[key])[:quota], default=0.0) for key in counts}
        )
    return df.groupBy("doc_id").agg(F.min(struct("*")).alias("row")).select("row.*")


def labelled_sample(df: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, adding ``label`` and dropping ``doc_id``.

    Only the labels are sampled and broadcast, so unsampled documents are never shuffled. Rows are
    deduplicated so that a text with thousands of duplicates cannot dominate the sample.
    """
    sampled_labels = bounded_sample(
        labels.select("doc_id", "label"), max_rows, by="label"
    )
    joined_df = df.join(broadcast(sampled_labels), "doc_id")
    deduped_df = joined_df.groupBy("doc_id").agg(F.min(struct("*")).alias("row"))
    return deduped_df.select("row.*").drop("doc_id").distinct()
