"""Compute which rows to insert, replace, renumber or delete to repair a target.

The jobs in ``plans.maintenance`` apply these changes to a table. None shuffles full stored rows
more than once. When that shuffle is a join, it is the last step before the write: Spark broadcasts
the changes if they are small, and otherwise splits partitions skewed by hot ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    first,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from rowmill.operators.checksums import value_hash
from rowmill.operators.coverage import get_claimed_ranges
from rowmill.operators.generate import with_synthetic_values
from rowmill.operators.id_checks import find_late_claims
from rowmill.operators.state import FIRST_ID
from rowmill.scale.id_sets import (
    count_packed_ids,
    pack_ids,
    find_missing_ids,
    with_id_rank,
    with_id_stored,
)
from rowmill.scale.joins import lookup_join
from rowmill.scale.ranges import block_index, compute_range_stats
from rowmill.scale.running import with_rank
from rowmill.scale.sizing import compute_task_count
from rowmill.schema import ROW_COLUMNS, VALUE_COLUMNS

# Sort columns for breaking ties between rows: ascending, with nulls last.
ROW_ORDER = ("op_time", *VALUE_COLUMNS, "op_type")


def generate_missing_rows(
    stored: DataFrame, runs: DataFrame, randomness: str = "seeded"
) -> DataFrame:
    """Generate the rows that stopped runs claimed but no load stored, using each run's parameters.

    An id claimed by several runs is assigned to the lowest ``run_id``.
    """
    stopped_ranges = get_claimed_ranges(runs).filter("stopped AND op_time IS NOT NULL")
    run = struct("run_id", "num_rows", "op_type", "op_time").alias("run")
    range_stats = compute_range_stats(stopped_ranges)
    missing_ids = find_missing_ids(
        stopped_ranges.select(run, "first_id", "last_id"), range_stats, stored
    )
    assigned_ids = (
        missing_ids.groupBy("id").agg(F.min("run").alias("run")).select("id", "run.*")
    )
    repartitioned = assigned_ids.repartition(
        compute_task_count(runs.sparkSession, range_stats.ids), block_index("id")
    )
    generated = with_synthetic_values(
        repartitioned, col("num_rows"), randomness=randomness
    )
    return generated.select("run_id", *ROW_COLUMNS)


def rows_with_new_ids(sent: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the row with the lowest ``send_id`` for each sent id that is not yet stored."""
    return (
        with_id_stored(sent, stored)
        .filter("NOT id_stored")
        .groupBy("id")
        .agg(F.min(struct("send_id", *ROW_COLUMNS)).alias("row"))
        .select("row.*")
    )


def unstored_rows(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct delivered rows that match no stored row on all nine columns.

    Versions of an id are compared by a 64-bit hash to avoid shuffling stored values. Both sides
    must therefore have the same column types.
    """
    version_hash = value_hash(ROW_COLUMNS[1:]).alias("version")
    candidates = delivered.select("id", version_hash, struct(*ROW_COLUMNS).alias("row"))
    # Aggregating the union of both sides collapses duplicates map-side, before the only shuffle.
    return (
        candidates.unionByName(
            stored.select("id", version_hash), allowMissingColumns=True
        )
        .groupBy("id", "version")
        .agg(bool_or(isnull("row")).alias("stored"), first("row").alias("row"))
        .filter("NOT stored")
        .select("row.*")
    )


def compute_upserts(sent: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the sent rows to upsert by id, each with a ``rows_replaced`` count.

    The candidate for each id is its latest row, with ties broken by the highest send_id. It is
    upserted if the id is new or if it is strictly later than every stored row with that id.
    """
    candidates = (
        sent.groupBy("id")
        .agg(
            F.max(struct("op_time", "send_id", *VALUE_COLUMNS, "op_type")).alias("row")
        )
        .select("id", "row.*")
    )
    stored_stats = stored.groupBy("id").agg(
        F.max("op_time").alias("latest"), count("*").alias("held")
    )
    return (
        candidates.join(stored_stats, "id", "left")
        .filter("latest IS NULL OR op_time > latest")
        .select(*ROW_COLUMNS, zeroifnull("held").alias("rows_replaced"))
    )


def replace_by_id(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert each change, replacing all stored rows with its id, and add an ``origin`` column."""
    unchanged = stored.join(changes.select("id"), "id", "left_anti")
    origin = "if(rows_replaced > 0, 'replaced', 'inserted') AS origin"
    return unchanged.selectExpr(*ROW_COLUMNS, "'kept' AS origin").union(
        changes.selectExpr(*ROW_COLUMNS, origin)
    )


def deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Keep the first row per id by ``ROW_ORDER`` and all null-id rows, adding ``rows_removed``."""
    # Structs sort nulls first; an is-null flag before each value makes them sort last.
    sort_fields = (
        f for name in ROW_ORDER for f in (isnull(name).alias(f"no_{name}"), col(name))
    )
    return (
        rows.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.min(struct(*sort_fields)).alias("row"),
            (count("*") - 1).alias("rows_removed"),
        )
        .select("id", "row.*", "rows_removed")
        .select(*ROW_COLUMNS, "rows_removed")
        .union(rows.filter("id IS NULL").select(*ROW_COLUMNS, lit(0)))
    )


def build_id_mapping(rows: DataFrame, next_id: int) -> DataFrame:
    """Map all but the first claim on each id to new ids from ``next_id``, in (op_time, id) order."""
    ranked = with_rank(find_late_claims(rows), order=["op_time", "id"])
    return ranked.selectExpr(
        "id AS old_id", "op_time", f"rank + {next_id} AS new_id", "row_count"
    )


def apply_id_mapping(rows: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Replace ids according to the mapping, leaving unmapped rows unchanged."""
    lookup = id_mapping.selectExpr("old_id AS id", "op_time", "new_id")
    joined = rows.join(lookup, ["id", "op_time"], "left")
    return joined.withColumn("id", coalesce("new_id", "id")).select(rows.columns)


def number_rows_without_id(rows: DataFrame) -> DataFrame:
    """Return the null-id rows with their target's next available ids assigned in ``ROW_ORDER``."""
    next_ids = rows.groupBy("target_id").agg(
        expr(f"coalesce(max(id) + 1, {FIRST_ID}) next_id")
    )
    null_id_rows = lookup_join(rows.filter("id IS NULL"), next_ids, ["target_id"])
    ranked = with_rank(null_id_rows, by=["target_id"], order=ROW_ORDER)
    return ranked.withColumn("id", expr("next_id + rank")).select(rows.columns)


def pack_target_ids(rows: DataFrame) -> DataFrame:
    """Pack each target's ids into bitmap words, each with its min (``low``) and max (``high``) id."""
    return pack_ids(
        rows, ["target_id"], F.min("id").alias("low"), F.max("id").alias("high")
    )


def find_targets_with_gaps(packed_ids: DataFrame) -> DataFrame:
    """Find targets whose distinct ids are not consecutive from 1, with their renumbered max id."""
    return (
        packed_ids.groupBy("target_id")
        .agg(
            F.min("low").alias("min_id_before"),
            F.max("high").alias("max_id_before"),
            count_packed_ids().alias("max_id_after"),
        )
        .filter(f"min_id_before != {FIRST_ID} OR max_id_before != max_id_after")
    )


def without_id_gaps(
    rows: DataFrame, packed_ids: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return all rows, with the given targets' distinct ids renumbered from 1 in the same order."""
    selected_ids = lookup_join(
        packed_ids, targets.select("target_id"), ["target_id"], "left_semi"
    )
    ranked = with_id_rank(rows, selected_ids, ["target_id"])
    new_id = coalesce(col("id_rank") + FIRST_ID, "id")
    return ranked.withColumn("id", new_id).select(rows.columns)
