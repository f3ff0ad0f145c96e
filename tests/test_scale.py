"""Tests for the utilities that handle large and skewed data, compared with plain Python."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, spark_partition_id

from rowmill.scale import id_cover, joins
from rowmill.scale.components import connected_components
from rowmill.scale.id_sets import (
    find_id_gaps,
    pack_ids,
    unpack_ids,
    find_missing_ids,
    with_id_stored,
)
from rowmill.scale.joins import lookup_join
from rowmill.scale.ranges import RangeStats, expand_ranges, split_ranges
from rowmill.scale.running import with_running_totals, with_rank
from rowmill.scale.sizing import compute_task_count
from rowmill.sources.records import from_records
from tests.building import settings
from tests.comparing import sort_rows, to_sorted_records

RANGE_SCHEMA = "name string, first_id bigint, last_id bigint"


def max_partition_fraction(df) -> float:
    sizes = [
        size for _, size in to_sorted_records(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    df = spark.range(900, numPartitions=5).selectExpr(
        "CASE id % 5 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN NULL ELSE id END AS key",
        "id",
    )
    lookup_df = spark.range(0, 900, 2).selectExpr("id AS key", "-id AS value")
    expected = to_sorted_records(df.join(lookup_df, "key", how))
    assert to_sorted_records(lookup_join(df, lookup_df, ["key"], how)) == expected


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_matches_across_integer_widths(spark):
    df = spark.range(90, numPartitions=5).selectExpr("int(id % 2) AS key")
    lookup_df = spark.range(2).selectExpr("id AS key")
    assert lookup_join(df, lookup_df, ["key"], "inner").count() == 90


def test_lookup_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(120_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(120_000).selectExpr("id AS key", "id AS value")
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        assert max_partition_fraction(df.join(lookup_df, "key", "left")) > 0.5
        assert max_partition_fraction(lookup_join(df, lookup_df, ["key"])) < 0.3


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("by", [["group"], []])
def test_running_totals_aggregate_preceding_rows(spark, by):
    choice = random.Random(3).choice
    rows = [
        (
            choice([1, 1, 1, 2, None, n]),
            choice([None, n % 9]),
            n,
            choice([None, n % 37]),
        )
        for n in range(400)
    ]
    values_by_group, expected = defaultdict(list), []
    for group, major, minor, value in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2])
    ):
        preceding = values_by_group[group if by else "all"]
        expected.append(
            (group, major, minor, value, sum(preceding), max(preceding, default=None))
        )
        preceding += [] if value is None else [value]

    df = from_records(spark, rows, "group int, major int, minor int, value int")
    result = with_running_totals(
        df,
        by=by,
        order=["major", "minor"],
        sums={"total": "value"},
        maxima={"top": "value"},
    )
    assert to_sorted_records(result) == sort_rows(expected)


@pytest.mark.usefixtures("as_if_large")
def test_identical_rows_are_ranked_in_parallel(spark):
    duplicates_df = spark.range(8000, numPartitions=8).selectExpr(
        "1 AS group", "2 AS value"
    )
    ranked_df = with_rank(duplicates_df, by=["group"], order=["value"])
    assert to_sorted_records(ranked_df.select("rank")) == [
        (rank,) for rank in range(8000)
    ]
    assert max_partition_fraction(ranked_df) <= 0.25


def test_ranges_expand_to_their_ids(spark):
    ranges = [
        ("a", -1030, -1020),
        ("b", 5, 5),
        ("c", 1000, 4200),
        ("d", 2**63 - 3, 2**63 - 1),
    ]
    ids_df = expand_ranges(
        from_records(spark, ranges, RANGE_SCHEMA), RangeStats(4, 4000)
    )
    assert to_sorted_records(ids_df) == [
        (name, i) for name, low, high in ranges for i in range(low, high + 1)
    ]


def test_long_range_is_split_across_partitions(spark):
    stats = RangeStats(1, 2**30)
    splits_df = split_ranges(
        from_records(spark, [("a", 7, 2**30 + 6)], RANGE_SCHEMA), stats
    )
    totals = splits_df.selectExpr(
        "count(DISTINCT block)", "sum(last_id - first_id + 1)"
    ).first()
    assert tuple(totals) == (2**20 + 1, 2**30)
    assert totals[0] <= stats.pieces()
    assert max_partition_fraction(splits_df) < 0.25

    ids_df = expand_ranges(
        from_records(spark, [("a", 1, 10**6)], RANGE_SCHEMA), RangeStats(1, 10**6)
    )
    assert max_partition_fraction(ids_df) < 0.25


def test_task_count_scales_with_row_count(spark):
    assert [
        compute_task_count(spark, num_rows) for num_rows in (0, 30_000, 10**6, 10**12)
    ] == [1, 3, 8, 500_000]


@pytest.mark.usefixtures("either_size")
def test_packed_id_sets(spark):
    rng = random.Random(5)
    ids = {i for i in range(-200, 200) if rng.random() < 0.6} | set(range(256, 448))
    ids |= {511, 512, 575, 640, 2**62}
    stored_df = from_records(spark, zip([*ids, *ids, None]), "id bigint")
    packed_df = pack_ids(stored_df)

    assert to_sorted_records(unpack_ids(packed_df).select("id")) == sorted(zip(ids))
    gaps = [(a + 1, b - 1, b - a - 1) for a, b in pairwise(sorted(ids)) if b - a > 1]
    assert to_sorted_records(find_id_gaps(packed_df)) == gaps
    flagged_df = with_id_stored(spark.range(-300, 800), stored_df)
    assert to_sorted_records(flagged_df) == [(i, i in ids) for i in range(-300, 800)]

    ranges = [("a", -250, 700), ("b", 63, 64), ("c", 300, 310)]
    missing_df = find_missing_ids(
        from_records(spark, ranges, RANGE_SCHEMA), RangeStats(3, 1000), stored_df
    )
    expected = [
        (n, i) for n, low, high in ranges for i in range(low, high + 1) if i not in ids
    ]
    assert to_sorted_records(missing_df) == expected


@pytest.mark.parametrize("edges_per_task", [10_000, 150])
def test_connected_components_of_long_chains_and_stars(spark, edges_per_task):
    nodes = random.Random(9).sample(range(-(10**15), 10**15), 2100)
    sorted_chain = sorted(nodes[:700])
    random_chain = nodes[700:1400]
    star = nodes[1400:2000]
    pairs = [nodes[i : i + 2] for i in range(2000, 2100, 2)]
    edges = [
        *pairwise(sorted_chain),
        *pairwise(random_chain),
        *((star[0], leaf) for leaf in star),
        *pairs * 2,
    ]

    labels_df = connected_components(
        from_records(spark, edges, "a long, b long"), edges_per_task
    )
    members = defaultdict(list)
    for node, component in to_sorted_records(labels_df):
        members[component].append(node)
    assert sorted(members.values()) == sorted(
        map(sorted, [sorted_chain, random_chain, star, *pairs])
    )
    assert all(component in group for component, group in members.items())


@pytest.mark.usefixtures("as_if_large")
def test_mildly_skewed_key_gets_few_salts(spark):
    df = spark.range(206).selectExpr("if(id < 6, 1, 2) AS key")
    assert joins._compute_salt_counts(df, col("key")) == {1: 2, 2: 8}


@pytest.mark.parametrize(
    "ids", [[], [None], [-(2**63), 0, 5, 2**63 - 1], range(0, 10**9, 10**6)]
)
def test_pruning_filter_and_arrange_preserve_all_batch_ids(spark, monkeypatch, ids):
    monkeypatch.setattr(id_cover, "MOST_BLOCKS", 100)
    batch_df = from_records(spark, zip(ids), "id bigint")
    id_filter = id_cover.IdPruningFilter(batch_df)
    assert len(id_filter.stretches) <= id_cover.MAX_INTERVALS
    assert to_sorted_records(
        id_filter.arrange(batch_df.filter(id_filter.holds_id))
    ) == list(zip(ids))
