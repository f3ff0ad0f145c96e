"""Sharding with a two-pass external shuffle, using only DataFrame operations.

The first pass assigns records to buckets that fit in memory, using a seeded hash of the key. The
second applies a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly
random permutation of the table (Rao, 1961), which is split into shards. Records cross the network
only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rowmill.errors import SettingsError
from rowmill.llm.expressions import let
from rowmill.scale.joins import lookup_join
from rowmill.scale.running import with_running_totals
from rowmill.scale.sizing import get_shuffle_partitions
from rowmill.sources.scratch import materialize, materialize_with_metric

# About 8 MB of web text.
ROWS_PER_BUCKET = 2048
# A bucket this many times its target size indicates skew from duplicate keys, not random variation.
OVERFULL_FACTOR = 4


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    key: str = "doc_id",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` to a new directory ``path`` and read it back.

    Each shard is a ``shard=N`` partition directory. Reading its Parquet files by part number yields
    rows in ``slot`` order. The file count is less than ``num_shards`` plus the shuffle partitions.
    """
    sharded_df = shuffle_into_shards(df, num_shards, seed, key, rows_per_bucket)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def shuffle_into_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    key: str = "doc_id",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Assign each record a ``shard`` and a ``slot`` within it, both contiguous and zero-based.

    Shard row counts differ by at most one. Existing columns with these names are replaced. The
    input is read more than once, so it must be deterministic. With unique keys, the result depends
    only on the keys and the seed. Rows with duplicate or null keys are all retained, but their
    relative order depends on the input order.
    """
    if num_shards < 1:
        raise SettingsError(f"there must be at least one shard, not {num_shards}")
    total_rows = max(1, df.count())
    buckets = -(-total_rows // rows_per_bucket)
    input_df = df.drop("shard", "slot")
    keyed_df = input_df.select(col(key).alias("key"), struct("*").alias("record"))
    bucketed_df, sizes = _assign_buckets(
        keyed_df, buckets, OVERFULL_FACTOR * rows_per_bucket, seed
    )

    # Co-partition both join sides so each large permutation array is built in the task using it.
    permutations = (
        with_running_totals(sizes, order=["bucket"], sums={"earlier_rows": "size"})
        .transform(_assign_buckets_to_tasks, buckets)
        .withColumn(
            "places", fisher_yates(swap_targets(col("size"), col("bucket"), seed))
        )
    )
    row_in_bucket = row_number().over(
        Window.partitionBy("task", "bucket").orderBy("key")
    )
    return (
        bucketed_df.transform(_assign_buckets_to_tasks, buckets)
        .withColumn("arrival", row_in_bucket)
        .join(permutations.hint("merge"), ["task", "bucket"])
        .withColumn("position", expr("earlier_rows + element_at(places, arrival)"))
        .withColumn("shard", expr(f"position * {num_shards} div {total_rows}"))
        .selectExpr(
            "record.*",
            f"position - (shard * {total_rows} + {num_shards - 1}) div {num_shards} AS slot",
            "int(shard) AS shard",
        )
    )


def swap_targets(size: Column, bucket: Column, seed: int) -> Column:
    """Generate a bucket's swap targets: a random index in [0, i] for each zero-based step i."""
    steps = sequence(lit(0), size.cast("int") - 1)
    targets = transform(steps, lambda i: pmod(xxhash64(lit(seed), bucket, i), i + 1))
    return targets.cast("array<int>")


def fisher_yates(targets: Column) -> Column:
    """Return each record's final position when step i swaps positions i and ``targets[i]``.

    Swapping in an immutable array would take quadratic time, so each record's moves are traced
    instead (Shun et al., 2015). Step i puts record i at its target. The next step j with the same
    target moves it to position j, and it then moves again on the first step that targets its
    current position. These chains are resolved by pointer doubling in O(n log n) total time.
    """

    def resolve_pointers(moves: Column) -> Column:
        size = (F.size(moves) / 2).cast("int")
        position_moves = F.slice(moves, 1, size)
        record_moves = F.slice(moves, size + 1, size)
        chain_ends = aggregate(
            sequence(lit(0), ceil(log2(size))),
            transform(position_moves, lambda move: coalesce(move["to"], move["place"])),
            lambda pointers, _: transform(
                pointers, lambda position: pointers[position]
            ),
        )
        return let(
            chain_ends,
            lambda ends: transform(
                record_moves, lambda m: coalesce(ends[m["to"]], m["place"])
            ),
        )

    return let(
        let(let(targets, _swap_events_by_position), _next_swap_pointers),
        resolve_pointers,
    )


def _swap_events_by_position(targets: Column) -> Column:
    """Build swap events sorted by position, then step.

    Step i emits one event for record i and one for the record it displaces.
    """

    def make_event(position: Column, step: Column, is_record: bool) -> Column:
        kind = lit(is_record).alias("is_record")
        return struct(position.alias("place"), step.alias("step"), kind)

    displaced_events = transform(targets, lambda _, step: make_event(step, step, False))
    record_events = transform(
        targets, lambda target, step: make_event(target, step, True)
    )
    return sort_array(concat(displaced_events, record_events))


def _next_swap_pointers(arrivals: Column) -> Column:
    """Link each swap event to the step of the next event at the same position, if any.

    Displacement events come first, followed by record events, each sorted by step.
    """

    def make_pointer(event: Column, index: Column) -> Column:
        next_event = get(arrivals, index + 1)
        return struct(
            *(event[field].alias(field) for field in ("is_record", "step", "place")),
            when(next_event["place"] == event["place"], next_event["step"]).alias("to"),
        )

    return sort_array(transform(arrivals, make_pointer))


def _assign_buckets_to_tasks(rows: DataFrame, buckets: int) -> DataFrame:
    """Repartition so that each ``task`` has a contiguous bucket range and writes to few shards."""
    num_tasks = min(buckets, get_shuffle_partitions(rows.sparkSession))
    task_id = expr(f"int(bigint(bucket) * {num_tasks} div {buckets})")
    return rows.withColumn("task", task_id).repartitionById(num_tasks, "task")


def _assign_buckets(
    keyed_df: DataFrame, buckets: int, max_rows: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Hash rows into buckets, returning the rows with ``bucket`` and each bucket's ``size``."""

    def bucket_by_hash(rows: DataFrame, *columns: str) -> DataFrame:
        bucket = pmod(xxhash64(lit(seed), *columns), lit(buckets)).cast("int")
        return rows.select("key", "record", bucket.alias("bucket"))

    def count_by_bucket(rows: DataFrame) -> DataFrame:
        return rows.groupBy("bucket").agg(count("*").alias("size"))

    bucketed_df = bucket_by_hash(keyed_df, "key")
    sizes, largest_size = materialize_with_metric(
        count_by_bucket(bucketed_df), F.max("size")
    )
    if largest_size <= max_rows:
        return bucketed_df, sizes

    # Salt and rehash the rows in skewed buckets. Materialize the salt so that it stays stable.
    skewed_buckets = materialize(sizes.filter(col("size") > max_rows).select("bucket"))
    skewed_df = lookup_join(bucketed_df, skewed_buckets, ["bucket"], "left_semi")
    salted_df = materialize(skewed_df.withColumn("salt", monotonically_increasing_id()))
    non_skewed_df = lookup_join(bucketed_df, skewed_buckets, ["bucket"], "left_anti")
    bucketed_df = non_skewed_df.unionByName(bucket_by_hash(salted_df, "key", "salt"))
    return bucketed_df, materialize(count_by_bucket(bucketed_df))
