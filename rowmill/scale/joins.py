"""A skew-tolerant many-to-one join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from rowmill.scale.sizing import can_broadcast, get_shuffle_partitions
from rowmill.sources.scratch import materialize

# A key is hot at about 5,000 rows and gets roughly one salt per 5,000 rows. Any key outside the
# top 100 has under 1% of the rows and is left to Spark's adaptive skew handling.
PROBE_FRACTION = 0.01
HOT_PROBE_ROWS = 50
MAX_HOT_KEYS = 100


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
    lookup_bytes: int | None = None,
    probe: DataFrame | None = None,
    salt: bool = True,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    The lookup is broadcast if it fits within the session's broadcast threshold. Otherwise a
    shuffle join is used, with hot keys salted across tasks. Both strategies give the same result.

    Args:
        join_keys: Columns present on both sides with matching types. Integer widths may differ.
        how: Join type: inner, left, left_semi or left_anti.
        condition: Join predicate applied in addition to key equality.
        lookup_bytes: Upper bound on the size of an exploded lookup, which Spark underestimates. If
            the bound is too large to broadcast, the lookup is materialized to get its actual size.
        probe: A plain scan with the same keys as ``rows``, sampled to detect hot keys when
            ``rows`` is expensive to compute twice.
        salt: If False, skip sampling and leave hot keys to adaptive query execution, which splits
            them unless the next step groups or joins by the same keys.
    """
    if lookup_bytes is not None and not can_broadcast(lookup_df, lookup_bytes):
        lookup_df = materialize(lookup_df)
        lookup_bytes = None
    if can_broadcast(lookup_df, lookup_bytes):
        return _join(rows, broadcast(lookup_df), join_keys, how, condition)

    key_hash = _hash_keys(rows.select(*join_keys))
    probe = rows if probe is None else probe
    salt_counts = (
        _compute_salt_counts(probe, key_hash)
        if salt and not can_broadcast(probe)
        else {}
    )
    if not salt_counts:
        return _join(rows, lookup_df, join_keys, how, condition)

    # Salt by input partition ID, which spreads exact duplicates and is stable across retries.
    salt_count_map = expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in salt_counts.items())})"
    )
    num_salts = when(
        key_hash.isin(list(salt_counts)), salt_count_map[key_hash]
    ).otherwise(1)
    salted_df = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return _join(salted_df, replicated_df, [*join_keys, "_salt"], how, condition).drop(
        "_salt"
    )


def _join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return rows.join(lookup_df, list(join_keys), how)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    joined_df = rows.join(
        lookup_df.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    )
    return joined_df.drop(*key_aliases.values())


def _hash_keys(keys_df: DataFrame) -> Column:
    """Hash all columns, casting integers to bigint so the hash does not depend on their width."""
    key_cols = (
        (
            col(field.name).cast("bigint")
            if isinstance(field.dataType, IntegralType)
            else field.name
        )
        for field in keys_df.schema
    )
    return xxhash64(*key_cols)


def _compute_salt_counts(rows: DataFrame, value: Column) -> dict[int, int]:
    """Estimate salts per hot key from a sample. Affects partitioning, never the join result."""
    sample_df = rows.select(value.alias("value")).sample(PROBE_FRACTION, seed=0)
    hot_keys_df = (
        sample_df.groupBy("value").count().filter(col("count") >= HOT_PROBE_ROWS)
    )
    top_keys = hot_keys_df.orderBy(desc("count")).take(MAX_HOT_KEYS)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    return {
        key: min(num_partitions, count // HOT_PROBE_ROWS + 1) for key, count in top_keys
    }
