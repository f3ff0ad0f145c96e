"""Test SimHash grouping and its range join against a brute-force pairwise comparison."""

import itertools
import random
import re

import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from rowmill.llm.hamming_join import find_hamming_edges, segment_counts
from rowmill.llm.queries import simhash_components
from rowmill.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from rowmill.sources.records import from_records
from tests.building import settings
from tests.comparing import sort_rows, to_sorted_records, run_sql
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    prose,
    with_conflicting_columns,
)


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(bits):
    return bits - 2**64 * (bits >> 63)


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def expected_groups(rows):
    doc_fingerprints = [
        (doc_id, signed(reference_simhash(text))) for doc_id, text in rows
    ]
    distinct = {bits for _, bits in doc_fingerprints}
    components = reference_connected_components(
        distinct, find_pairs_within_distance(distinct, 2)
    )
    for doc_id, bits in doc_fingerprints:
        ids = [
            other_id
            for other_id, other_bits in doc_fingerprints
            if other_bits in components[bits] and other_id is not None
        ]
        yield doc_id, bits, min(ids, default=None)


def make_clustered_fingerprints():
    """Build fingerprint chains with 1-3 bit steps and a cluster with equal per-segment bit counts."""
    rng = random.Random(0)
    fingerprints = {0, 1, 2**63, 2**64 - 1, 2**62 - 1}
    cluster = [
        sum(rng.choice((1, 2)) << offset for offset in range(48, 64, 2))
        for _ in range(100)
    ]
    for bits in [*cluster[:20], *(rng.getrandbits(64) for _ in range(30))]:
        for _ in range(8):
            bits ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            fingerprints.add(bits)
    return set(map(signed, fingerprints | set(cluster)))


@pytest.mark.parametrize("width", [1, 2, 4, 8, 16])
def test_segment_counts_packs_bit_count_per_segment(spark, width):
    fingerprints_df = from_records(
        spark, zip(make_clustered_fingerprints()), "fingerprint bigint"
    )
    for bits, point in to_sorted_records(
        fingerprints_df.select("fingerprint", segment_counts(width).alias("point"))
    ):
        for offset in range(0, 64, width):
            assert (point >> offset) % 2**width == (
                (bits >> offset) % 2**width
            ).bit_count()


@pytest.mark.parametrize(
    ("distance", "width"), [(0, 2), (1, 2), (2, 2), (2, 8), (3, 4)]
)
def test_hamming_edge_components_match_brute_force(spark, as_if_large, distance, width):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = from_records(spark, zip(fingerprints), "fingerprint bigint")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        edges = to_sorted_records(find_hamming_edges(fingerprints_df, distance, width))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_edge_case_document_groups_match_reference(spark, either_size):
    long_text = prose(30, 2000)
    variants = [(100 + n, f"{long_text} {prose(n, n)}") for n in range(25)]
    rows = [
        *make_edge_case_rows(),
        *variants,
        *((200 + n, "ECHO  " * 50) for n in range(40)),
    ]
    source_df = with_conflicting_columns(
        documents(spark, rows), "fingerprint component_id key row group"
    )
    expected = sort_rows(expected_groups(rows))
    assert to_sorted_records(find_near_duplicate_groups(source_df)) == expected
    assert len({row[1] for row in expected if row[2] == 100}) > 1


def test_deduplication_keeps_one_row_per_group(spark, either_size):
    text_a, text_b, text_c = map(prose, range(3))
    rows = [
        (3, text_a),
        (2, text_a.upper().replace("É", "é")),
        (None, text_a),
        (3, text_b),
        (3, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (8, None), (9, ""), (7, " ")]
    source_df = with_conflicting_columns(documents(spark, rows), "key row")
    deduplicated_df = drop_near_duplicates(source_df)
    assert deduplicated_df.columns == source_df.columns
    assert to_sorted_records(deduplicated_df.select("doc_id", "text")) == [
        rows[1],
        (3, text_b),
        (7, " "),
        (None, text_c),
    ]


def test_deduplication_shuffles_texts_once(spark, as_if_large, sample_dir):
    deduplicated_df = drop_near_duplicates(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert plan[: plan.index("FileScan parquet [doc_id")].count("Exchange") == 1


def test_simhash_of_single_shingle_equals_shingle_hash(spark):
    documents_df = documents(spark, [(1, " One\ttwo  THREE\n")])
    (row,) = documents_df.select(
        simhash("text"), xxhash64(lit("one two three"))
    ).collect()
    assert row[0] == row[1]


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_components_match_brute_force(spark, sample_dir):
    rows = to_sorted_records(run_sql("SELECT doc_id, text FROM documents", sample_dir))
    expected = [
        (doc_id, f"{bits % 2**64:016x}", component_id)
        for doc_id, bits, component_id in expected_groups(rows)
    ]
    assert to_sorted_records(simhash_components(spark, sample_dir)) == expected
