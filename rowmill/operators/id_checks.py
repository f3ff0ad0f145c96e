"""Checks for missing and duplicate ids, and for the loads that caused them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, count, count_distinct, expr

from rowmill.operators.checksums import value_hash
from rowmill.operators.state import FIRST_ID
from rowmill.scale.components import connected_components
from rowmill.scale.id_sets import (
    ID_BITMASK_EXPR,
    count_packed_ids,
    find_id_gaps,
    id_word_index,
    pack_ids,
)
from rowmill.scale.joins import lookup_join
from rowmill.schema import VALUE_COLUMNS
from rowmill.sources.scratch import materialize


def repeated_ids(rows: DataFrame) -> DataFrame:
    """Return ids that occur more than once, with their ``row_count``. Reads only the id column."""
    return (
        rows.groupBy("id").agg(count("id").alias("row_count")).filter("row_count > 1")
    )


def duplicate_ids(rows: DataFrame) -> DataFrame:
    """Return duplicate ids with their load count, version count and ``cause``.

    Duplicates with a single op_time indicate a retried write; multiple op_times indicate a race
    between loads. Versions are compared by a 64-bit hash to avoid shuffling the value columns.
    """
    hashed = rows.select("id", "op_time", value_hash(VALUE_COLUMNS).alias("version"))
    return (
        lookup_join(hashed, materialize(repeated_ids(rows)), ["id"], "left_semi")
        .groupBy("id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("op_time").alias("load_count"),
            count_distinct("version").alias("version_count"),
            F.min("op_time").alias("first_op_time"),
            F.max("op_time").alias("last_op_time"),
        )
        .withColumn("cause", expr("if(load_count = 1, 'retry', 'race')"))
    )


def find_late_claims(rows: DataFrame) -> DataFrame:
    """Return each (id, op_time) later than the id's ``first_op_time``, with its ``row_count``."""
    claims = materialize(
        rows.groupBy("id", "op_time").agg(count("*").alias("row_count"))
    )
    colliding_ids = materialize(
        claims.groupBy("id")
        .agg(F.min("op_time").alias("first_op_time"), count("op_time").alias("loads"))
        .filter("loads > 1")
        .drop("loads")
    )
    return lookup_join(claims, colliding_ids, ["id"], "inner").filter(
        "op_time > first_op_time"
    )


def collision_groups(rows: DataFrame) -> DataFrame:
    """Return the loads connected by shared ids, directly or transitively, with their group."""
    # Linking each load to an id's first load gives the same components as linking every pair.
    edges = find_late_claims(rows).selectExpr(
        "unix_micros(first_op_time) a", "unix_micros(op_time) b"
    )
    members = connected_components(edges).selectExpr(
        "timestamp_micros(node) op_time", "component"
    )
    groups = (
        members.join(rows.groupBy("op_time").count(), "op_time")
        .groupBy("component")
        .agg(
            F.min("op_time").alias("group_op_time"),
            count("*").alias("group_loads"),
            F.sum("count").alias("group_rows"),
        )
    )
    return lookup_join(members, groups, ["component"]).drop("component")


def id_gaps(rows: DataFrame) -> DataFrame:
    """Return the maximal ranges of missing ids between 1 and the maximum id."""
    return find_packed_id_gaps(
        rows.select(id_word_index(), expr(f"{ID_BITMASK_EXPR} AS bits"))
    )


def find_packed_id_gaps(packed: DataFrame) -> DataFrame:
    """Compute ``id_gaps`` from packed ids, which may have several rows per bitmap word."""
    id_zero = packed.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS word", "1L AS bits"
    )
    bitmap_words = (
        packed.select("word", "bits").filter("word >= 0").unionByName(id_zero)
    )
    return find_id_gaps(bitmap_words.groupBy("word").agg(bit_or("bits").alias("bits")))


def target_id_health(catalog: DataFrame, rows: DataFrame) -> DataFrame:
    """Report how each non-empty target's ids deviate from a unique, contiguous sequence from 1."""
    packed = materialize(
        pack_ids(
            rows, ["target_id"], count("*").alias("rows"), F.min("id").alias("min_id")
        )
    )
    counts = packed.groupBy("target_id").agg(
        F.sum("rows").alias("row_count"),
        expr("sum(if(word IS NULL, rows, 0)) AS null_ids"),
        count_packed_ids().alias("distinct_ids"),
        F.min("min_id").alias("min_id"),
    )
    gaps = (
        find_id_gaps(packed, ["target_id"])
        .groupBy("target_id")
        .agg(
            count("*").alias("gap_count"),
            F.sum("missing_ids").alias("missing_ids"),
            F.max("missing_ids").alias("longest_gap"),
        )
    )
    return (
        counts.join(gaps, "target_id", "left")
        .join(
            catalog.selectExpr("target_id", "true AS catalogued"), "target_id", "left"
        )
        .fillna(
            {"catalogued": False, "gap_count": 0, "missing_ids": 0, "longest_gap": 0}
        )
        .selectExpr(
            "target_id",
            "catalogued",
            "row_count",
            "null_ids",
            "row_count - null_ids - distinct_ids AS repeated_rows",
            "gap_count",
            "missing_ids",
            "longest_gap",
            "min_id",
            f"distinct_ids = row_count AND gap_count = 0 AND min_id <=> {FIRST_ID} AS intact",
        )
    )
