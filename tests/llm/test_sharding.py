"""Test sharding for Fisher-Yates correctness, balanced shard sizes and record preservation."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from rowmill.llm.queries import shuffled_shards
from rowmill.llm.sharding import (
    fisher_yates,
    shuffle_into_shards,
    swap_targets,
    write_shards,
)
from rowmill.sources.records import from_records
from tests.comparing import sort_rows, to_sorted_records, run_sql
from tests.llm.corpora import make_edge_case_rows, documents, with_conflicting_columns


def positions_after_swaps(targets):
    permutation = list(range(len(targets)))
    for step, target in enumerate(targets):
        permutation[step], permutation[target] = permutation[target], permutation[step]
    return np.argsort(permutation).tolist()


def assert_balanced_and_contiguous(sharded_df, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in to_sorted_records(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert np.ptp([len(slots_by_shard[shard]) for shard in range(num_shards)]) <= 1


def test_fisher_yates_matches_sequential_swaps(spark):
    rng = random.Random(0)
    choices = [range(step + 1) for step in range(5)]
    cases = [
        list(draws)
        for size in range(1, 6)
        for draws in itertools.product(*choices[:size])
    ]
    cases += [[rng.randint(0, step) for step in range(size)] for size in (64, 65, 1000)]
    cases += [[0, *range(299)], [0] * 300, list(range(300))]
    targets_df = from_records(spark, zip(cases), "targets array<int>")
    for targets, positions in targets_df.select(
        "targets", fisher_yates(col("targets"))
    ).collect():
        assert positions == positions_after_swaps(targets)


def test_bucket_permutations_are_uniformly_distributed(spark):
    positions = fisher_yates(swap_targets(lit(4), col("id"), seed=0))
    counts = [
        row[1] for row in spark.range(24_000).groupBy(positions).count().collect()
    ]
    assert len(counts) == 24
    assert sum((count - 1000) ** 2 / 1000 for count in counts) < 50


def test_shuffle_is_uncorrelated_with_ids_and_deterministic_per_seed(
    spark, either_size
):
    source_df = spark.range(5003).toDF("doc_id")
    sharded_df = shuffle_into_shards(source_df, 7, seed=1, rows_per_bucket=100)
    assert_balanced_and_contiguous(sharded_df, 7)
    actual = to_sorted_records(sharded_df)
    assert np.abs(np.corrcoef(np.transpose(actual))[0, 1:]).max() < 0.05
    assert actual == to_sorted_records(
        shuffle_into_shards(source_df.repartition(3), 7, 1, rows_per_bucket=100)
    )
    assert actual != to_sorted_records(
        shuffle_into_shards(source_df, 7, seed=2, rows_per_bucket=100)
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_is_distributed_across_shards(spark, either_size, hot_key):
    rows = [(hot_key if n % 3 == 0 else n + 10, str(n)) for n in range(3000)]
    sharded_df = shuffle_into_shards(documents(spark, rows), 10, rows_per_bucket=50)
    assert_balanced_and_contiguous(sharded_df, 10)
    assert to_sorted_records(sharded_df.select("doc_id", "text")) == sort_rows(rows)
    hot_key_counts = Counter(
        row.shard for row in sharded_df.collect() if row.doc_id == hot_key
    )
    assert max(hot_key_counts.values()) < 140


@pytest.mark.parametrize("shards", [1, 4, 100])
def test_edge_case_records_are_written_unchanged(spark, tmp_path, shards):
    source_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "key record bucket position"
    )
    path = tmp_path / "shards"
    conflicting_df = with_conflicting_columns(source_df, "shard slot")
    written_df = write_shards(conflicting_df, str(path), shards, rows_per_bucket=8)
    assert_balanced_and_contiguous(written_df, shards)
    assert to_sorted_records(written_df.drop("shard", "slot")) == to_sorted_records(
        source_df
    )
    for file in path.glob("shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_write_shards_limits_file_count_and_preserves_slot_order(spark, tmp_path):
    path = tmp_path / "shards"
    write_shards(spark.range(6000).toDF("doc_id"), str(path), 6, rows_per_bucket=20)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(list(path.glob("shard=*/*.parquet"))) < 6 + num_partitions
    for shard in range(6):
        files = sorted(path.glob(f"shard={shard}/*.parquet"))
        slots = np.concatenate([pq.read_table(file)["slot"] for file in files])
        assert slots.tolist() == list(range(1000))


def test_write_shards_handles_empty_input_and_rejects_existing_path(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards"), 3).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(documents(spark, [(1, "a")]), str(tmp_path / "shards"), 3)


@pytest.mark.parametrize("rows_per_bucket", [10, 2048])
def test_records_are_shuffled_once_and_stay_in_the_jvm(
    spark, sample_dir, rows_per_bucket
):
    corpus_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    sharded_df = shuffle_into_shards(corpus_df, 24, rows_per_bucket=rows_per_bucket)
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "Broadcast")
    )
    assert plan[: plan.index("FileScan parquet [doc_id")].count("Exchange") == 1


def test_shard_manifest_matches_sample_corpus(spark, sample_dir):
    manifest_df = shuffled_shards(spark, sample_dir)
    assert_balanced_and_contiguous(manifest_df, 24)
    rows = to_sorted_records(
        run_sql("SELECT doc_id, encode(text) FROM documents", sample_dir)
    )
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None) for doc_id, text in rows
    ]
    assert to_sorted_records(manifest_df.drop("shard", "slot")) == expected
