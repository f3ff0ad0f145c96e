"""Test incremental token counts against fully re-encoding the edited text."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from rowmill.llm.segment_tree import SegmentTree
from rowmill.llm.token_counts import TokenCounter
from rowmill.sources.records import from_records
from rowmill.sources.scratch import materialize
from tests.comparing import sort_rows, to_sorted_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    documents,
    prose,
    with_conflicting_columns,
)

EDITS_SCHEMA = "array<struct<start: int, length: int, replacement: string>>"
REPLACEMENTS = (
    "",
    "",
    " ",
    "  ",
    "\n",
    "\n\n",
    "x",
    "'s",
    " ",
    "😀",
    "7",
    prose(1, 120),
)


@pytest.fixture(scope="module")
def counter(spark, tokenizer_path):
    return TokenCounter(spark, tokenizer_path)


def apply_edits_by_id(spark, counter, counts_df, edits_by_id):
    field_names = ("start", "length", "replacement")
    rows = [
        (doc_id, [dict(zip(field_names, edit)) for edit in edits])
        for doc_id, edits in edits_by_id.items()
    ]
    edits_df = from_records(spark, rows, f"doc_id bigint, edits {EDITS_SCHEMA}")
    return materialize(counter.apply_edits(counts_df.join(edits_df, "doc_id", "left")))


def test_edge_case_token_counts_match_tokenizer(spark, counter, token_ids):
    source_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "tree n_tokens other"
    )
    counts_df = counter.count(source_df).select("doc_id", "n_tokens", "other")
    expected = [
        (doc_id, len(token_ids(text)), "in the way")
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_sorted_records(counts_df) == sort_rows(expected)


def test_segment_tree_leaves_match_full_encoding_after_random_edits(
    spark, counter, token_ids
):
    rng = random.Random(0)
    texts = [text or "" for text in EDGE_CASE_TEXTS] * 5 + [
        prose(n, 150) for n in range(150)
    ]
    counts_df = counter.count(documents(spark, enumerate(texts)))
    for _ in range(4):
        edits_by_id = {doc_id: [] for doc_id in range(len(texts))}
        for doc_id in rng.choices(range(len(texts)), k=2000):
            start = rng.randint(0, len(texts[doc_id]))
            length = rng.choice((0, 0, 1, 1, 2, 9, 300))
            replacement = rng.choice(REPLACEMENTS)
            texts[doc_id] = (
                texts[doc_id][:start] + replacement + texts[doc_id][start + length :]
            )
            edits_by_id[doc_id].append((start, length, replacement))
        counts_df = apply_edits_by_id(spark, counter, counts_df, edits_by_id)
        for row in counts_df.collect():
            assert (row.text, row.n_tokens) == (
                texts[row.doc_id],
                len(token_ids(row.text)),
            )
            tree = SegmentTree(np.reshape(row.tree, (2, -1)))
            ids_by_leaf = [
                token_ids(row.text[tree.extent(leaf)]) for leaf in range(tree.leaves)
            ]
            assert sum(ids_by_leaf, []) == token_ids(row.text)


def test_edit_reencodes_only_surrounding_text(spark, counter):
    counts_df = counter.count(documents(spark, [(1, prose(1, 50_000)), (2, prose(2))]))
    extended_df = apply_edits_by_id(
        spark, counter, counts_df, {1: [(100_000, 0, prose(3, 5000))]}
    )
    edited_df = apply_edits_by_id(
        spark, counter, extended_df, {1: [(10, 3, "new"), (110_000, 20, "")]}
    )
    (_, edited_encoded_chars), (_, unedited_encoded_chars) = to_sorted_records(
        edited_df.select("doc_id", "encoded_chars")
    )
    assert 0 < edited_encoded_chars < 600
    assert unedited_encoded_chars == 0


def test_apply_edits_handles_out_of_range_and_null_fields(spark, counter, token_ids):
    cases = {
        (99, 5, "!"): "one two!",
        (-2, 4, ""): "e two",
        (3, -1, ","): "one, two",
        (0, 99, None): "",
        (3, None, "s"): "ones two",
        (None, 2, "x"): "one two",
    }
    counts_df = counter.count(
        documents(spark, [(n, "one two") for n in range(len(cases))])
    )
    edited_df = apply_edits_by_id(
        spark, counter, counts_df, {n: [edit] for n, edit in enumerate(cases)}
    )
    expected = [
        (n, text, len(token_ids(text))) for n, text in enumerate(cases.values())
    ]
    assert to_sorted_records(edited_df.select("doc_id", "text", "n_tokens")) == expected


@pytest.mark.parametrize(("lost", "n_tokens"), [("tree", 2), ("text", 0)])
def test_null_tree_or_text_triggers_full_recount(spark, counter, lost, n_tokens):
    counts_df = counter.count(documents(spark, [(1, "one two")]))
    nulled_df = counts_df.withColumn(lost, when(col("doc_id") != 1, col(lost)))
    assert apply_edits_by_id(spark, counter, nulled_df, {}).first().n_tokens == n_tokens


def test_empty_input_returns_empty_result(spark, counter):
    counts_df = counter.count(documents(spark, []))
    assert counter.apply_edits(
        counts_df.withColumn("edits", lit(None).cast(EDITS_SCHEMA))
    ).isEmpty()
