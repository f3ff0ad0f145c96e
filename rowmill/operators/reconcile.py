"""Reconcile stored rows against the run log and the sent rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    try_subtract,
    when,
)

from rowmill.operators.checksums import value_hash
from rowmill.operators.coverage import SEGMENT_KEYS, RunCoverage, get_claimed_ranges
from rowmill.operators.row_rules import infer_batch_size
from rowmill.scale.id_cover import IdPruningFilter
from rowmill.scale.id_sets import count_packed_ids, pack_ids, with_id_stored
from rowmill.scale.joins import lookup_join
from rowmill.scale.running import with_running_totals, with_rank
from rowmill.schema import VALUE_COLUMNS
from rowmill.sources.scratch import materialize

# Join keys that match rows on all nine columns, using the content hash.
ROW_IDENTITY_COLUMNS = ["id", "op_time", "contents"]


def reconcile_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare the expected and stored row counts of each run.

    Duplicates can mask missing rows in a plain count, so distinct ids are counted too.
    """
    coverage = RunCoverage(runs)
    covered = coverage.with_segment(rows.select("op_time", "id"))
    return reconcile_packed(
        pack_ids(covered, SEGMENT_KEYS, count("*").alias("rows")), runs, coverage
    )


def reconcile_packed(
    packed_ids: DataFrame, runs: DataFrame, coverage: RunCoverage
) -> DataFrame:
    """Reconcile runs from each segment's packed ids, given a ``rows`` count per bitmap word."""
    segment_counts = packed_ids.groupBy(SEGMENT_KEYS).agg(
        F.sum("rows").alias("rows"), count_packed_ids().alias("ids")
    )
    actual_counts = (
        coverage.for_each_run(segment_counts)
        .groupBy("run_id")
        .agg(F.sum("rows").alias("rows_found"), F.sum("ids").alias("ids_found"))
    )
    return (
        runs.selectExpr("run_id", "bigint(greatest(num_rows, 0)) AS rows_expected")
        .join(actual_counts, "run_id", "left")
        .fillna(0, ["rows_found", "ids_found"])
        .selectExpr(
            "run_id",
            "rows_expected",
            "rows_found",
            "rows_expected - ids_found AS ids_missing",
            "rows_found - ids_found AS extra_rows",
            "rows_found = rows_expected AS counts_tally",
            "rows_found = rows_expected AND ids_found = rows_expected AS intact",
        )
    )


def find_unlogged_rows(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the rows that no run covers."""
    joined = RunCoverage(runs).with_first_run(rows, ["run_id"])
    return joined.filter("run IS NULL").select(rows.columns)


def unlogged_ranges(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Group the rows that no run covers into maximal ranges of consecutive ids per op_time."""
    unlogged = (
        find_unlogged_rows(rows.select("op_time", "id"), runs)
        .groupBy("op_time", "id")
        .agg(count("*").alias("copies"))
    )
    # Gaps and islands: id - rank is constant within a range of consecutive ids.
    ranked = with_rank(unlogged, by=["op_time"], order=["id"])
    return (
        ranked.groupBy("op_time", expr("id - rank AS stretch"))
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.sum("copies").alias("row_count"),
        )
        .drop("stretch")
    )


def infer_unlogged_batches(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Infer the ``start_id`` and ``batch_size`` of each unlogged batch, to backfill the run log.

    A load's unlogged ids are grouped into series of equal-sized batches. Each series uses the most
    common size inferred from its rows (the largest on ties), falling back to its own length. It is
    split into batches from its first id, so every unlogged row is covered. Each batch reports its
    ``row_count`` and ``agreeing_rows``, the number of rows whose inferred size matches.
    """
    size_counts = materialize(
        find_unlogged_rows(
            rows.select("op_time", "id", infer_batch_size().alias("size")), runs
        )
        .groupBy("op_time", "id", "size")
        .agg(count("*").alias("rows"))
    )
    counts_with_series = materialize(_with_series(size_counts, runs))
    most_common_size = F.max(when(isnotnull("size"), struct("rows", "size")))["size"]
    batch_sizes = (
        counts_with_series.groupBy("op_time", "series", "size")
        .agg(F.sum("rows").alias("rows"), F.max("id").alias("last_id"))
        .groupBy("op_time", "series")
        .agg(
            coalesce(most_common_size, F.max("last_id") - col("series") + 1).alias(
                "batch_size"
            )
        )
    )
    return (
        lookup_join(counts_with_series, batch_sizes, ["op_time", "series"])
        .groupBy(
            "op_time", expr("id - (id - series) % batch_size AS start_id"), "batch_size"
        )
        .agg(
            F.sum("rows").alias("row_count"),
            expr("sum(if(size = batch_size, rows, 0)) AS agreeing_rows"),
        )
    )


def _with_series(size_counts: DataFrame, runs: DataFrame) -> DataFrame:
    """Add a ``series`` column holding the first id of each row's series.

    A new series starts after a logged batch of the same load, and wherever the inferred size
    changes. A size above 1 must be confirmed by the next id, so that a single edited row does not
    start a series.
    """
    inferred_sizes = size_counts.select("op_time", "id", "size").dropna()
    same_as_next = inferred_sizes.intersect(
        inferred_sizes.withColumn("id", try_subtract("id", lit(1)))
    )
    confirmed_sizes = same_as_next.union(inferred_sizes.filter("size = 1")).selectExpr(
        "op_time", "id", "(id, size) AS firm"
    )
    logged_starts = get_claimed_ranges(runs).selectExpr(
        "op_time", "first_id AS id", "first_id AS logged"
    )
    markers = (
        size_counts.selectExpr("op_time", "id", "id AS unlogged")
        .unionByName(confirmed_sizes, allowMissingColumns=True)
        .unionByName(logged_starts, allowMissingColumns=True)
        .groupBy("op_time", "id")
        .agg(*(F.max(name).alias(name) for name in ("unlogged", "firm", "logged")))
    )
    running_maxima = {f"last_{name}": name for name in ("unlogged", "firm", "logged")}
    is_series_start = """
        last_unlogged IS NULL OR last_unlogged < last_logged
        OR firm.size != last_firm.size AND (last_logged IS NULL OR last_logged < last_firm.id)
    """
    series_starts = (
        with_running_totals(
            markers, by=["op_time"], order=["id"], maxima=running_maxima
        )
        .filter(f"unlogged IS NOT NULL AND ({is_series_start})")
        .selectExpr("op_time", "id", "id AS begun")
    )
    combined = size_counts.unionByName(series_starts, allowMissingColumns=True)
    forward_filled = with_running_totals(
        combined, by=["op_time"], order=["id", "begun"], maxima={"series": "begun"}
    )
    return forward_filled.filter("begun IS NULL").drop("begun")


def compare_sent_stored(sent: DataFrame, stored: DataFrame) -> DataFrame:
    """Count each sent row's exact matches in the target and classify its closest match."""
    pruned = stored.filter(IdPruningFilter(sent).holds_id)
    version_counts = (
        _with_content_hash(pruned)
        .groupBy(ROW_IDENTITY_COLUMNS)
        .agg(count("*").alias("equal_rows"))
    )
    stored_keys = (
        pruned.select("id", "op_time").distinct().withColumn("same_load", lit(True))
    )
    compared = lookup_join(
        _with_content_hash(sent).select("send_id", *ROW_IDENTITY_COLUMNS),
        version_counts,
        ROW_IDENTITY_COLUMNS,
    )
    compared = lookup_join(compared, stored_keys, ["id", "op_time"], probe=sent)
    return with_id_stored(compared, stored, probe=sent).selectExpr(
        "send_id",
        "id",
        """CASE WHEN equal_rows > 0 THEN 'stored'
                WHEN same_load THEN 'altered'
                WHEN id_stored THEN 'other_load'
                ELSE 'absent' END AS verdict""",
        "coalesce(equal_rows, 0) AS equal_rows",
    )


def _with_content_hash(rows: DataFrame) -> DataFrame:
    """Add ``contents``, a 64-bit hash of all columns but id and op_time, to avoid shuffling them."""
    return rows.withColumn("contents", value_hash([*VALUE_COLUMNS, "op_type"]))
