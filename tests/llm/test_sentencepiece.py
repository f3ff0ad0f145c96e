"""Test chunked tokenization against the SentencePiece library's full-text encoding."""

import itertools
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit
from sentencepiece import SentencePieceProcessor

from rowmill.llm.piece_lattice import PieceLattice, boundary_states, max_plus
from rowmill.llm.piece_model import PieceModel
from rowmill.llm.queries import sentencepiece_ids
from rowmill.llm.sentencepiece_codec import PieceCodec
from rowmill.llm.vocabulary import SENTENCEPIECE_FILE, vocabulary_path
from tests.comparing import sort_rows, to_sorted_records, run_sql
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = (
    " ",
    "     ",
    "-",
    "-----",
    "=",
    "a",
    "aaaa",
    "the",
    "tion",
    "e",
    "\n",
    "𒀀",
    "é",
)
# Appending this protobuf message sets the model type to unigram, keeping its pieces and scores.
UNIGRAM_MODEL_TYPE_BYTES = bytes.fromhex("1202 1801")


@pytest.fixture(scope="module")
def lattice():
    return PieceLattice(
        PieceModel(Path(vocabulary_path(SENTENCEPIECE_FILE)).read_bytes())
    )


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=vocabulary_path(SENTENCEPIECE_FILE))


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark, vocabulary_path(SENTENCEPIECE_FILE))


def tokenize_in_chunks(lattice, text, chunk_chars):
    chunks = lattice.split(text, chunk_chars)
    states = boundary_states([lattice.transfer_matrix(chunk) for chunk in chunks])
    return list(itertools.chain(*map(lattice.backtrace, chunks, states, states[1:])))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(FRAGMENTS), st.integers(1, 40))),
    st.integers(64, 99),
)
def test_chunked_encoding_matches_full_text_encoding(
    lattice, library, runs, chunk_chars
):
    text = "".join(fragment * repeats for fragment, repeats in runs)
    assert tokenize_in_chunks(lattice, text, chunk_chars) == library.encode(text)
    assert lattice.model.encode_texts([text]).to_pylist() == [library.encode(text)]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 270) | st.integers(0, 31_999) | st.just(28_705)))
)
def test_decode_matches_library(lattice, library, id_lists):
    texts = lattice.model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert texts.to_pylist() == [library.decode(ids) if ids else "" for ids in id_lists]


@pytest.mark.parametrize("character", " -a")
def test_state_propagates_across_chunks_without_word_boundaries(
    lattice, library, character
):
    assert min(lattice.transfer_matrix(lattice.split(character * 300, 64)[2]).shape) > 1
    for length in range(300, 305):
        assert tokenize_in_chunks(lattice, character * length, 64) == library.encode(
            character * length
        )


@pytest.mark.parametrize("count", range(1, 8))
def test_boundary_states_match_brute_force_best_path(count):
    rng = np.random.default_rng(count)
    sizes = [1, *rng.integers(1, 4, count)]
    matrices = [rng.normal(size=shape) for shape in itertools.pairwise(sizes)]

    def score_path(path):
        return sum(
            matrix[step] for matrix, step in zip(matrices, itertools.pairwise(path))
        )

    assert boundary_states(matrices) == list(
        max(itertools.product(*map(range, sizes)), key=score_path)
    )


def test_max_plus_product_is_associative():
    a, b, c = np.random.default_rng(0).integers(-9, 9, (3, 4, 4))
    assert (max_plus(max_plus(a, b), c) == max_plus(a, max_plus(b, c))).all()


@pytest.mark.parametrize("chunk_chars", [100, 10**6])
def test_edge_case_documents_round_trip(spark, codec, library, chunk_chars):
    rows = [*make_edge_case_rows(), (200, prose(1, 400).replace(" ", ""))]
    source_df = with_conflicting_columns(
        documents(spark, rows), "ids chunk document number"
    )
    encoded_df = codec.encode(source_df, chunk_chars)
    actual = to_sorted_records(
        encoded_df.select("doc_id", codec.decode("ids"), "ids", "n_chunks")
    )
    expected = [
        (doc_id, text or "", library.encode(text or "")) for doc_id, text in rows
    ]
    assert [row[:3] for row in actual] == sort_rows(expected)
    assert all(row[3] >= len(row[1]) / chunk_chars for row in actual)


def test_unigram_model_selects_highest_scoring_path(spark, library, tmp_path):
    model_bytes = (
        Path(vocabulary_path(SENTENCEPIECE_FILE)).read_bytes()
        + UNIGRAM_MODEL_TYPE_BYTES
    )
    (tmp_path / "unigram.model").write_bytes(model_bytes)
    unigram = SentencePieceProcessor(model_proto=model_bytes)
    codec = PieceCodec(spark, str(tmp_path / "unigram.model"))
    prose_texts = [prose(n, 100).replace(" ", " " * (n % 2)) for n in range(20)]
    texts_with_ties = [
        "".join(fragment * n for fragment in FRAGMENTS[2:]) for n in range(5, 25)
    ]
    texts = prose_texts + texts_with_ties
    encoded_df = codec.encode(documents(spark, enumerate(texts)), chunk_chars=64)
    actual = to_sorted_records(encoded_df.select("doc_id", "ids", codec.decode("ids")))
    for text, (_, ids, decoded) in zip(texts, actual, strict=True):
        expected_ids = unigram.encode(text)
        assert decoded == text
        assert sum(map(unigram.get_score, ids)) == sum(
            map(unigram.get_score, expected_ids)
        )
        assert text in texts_with_ties or ids == expected_ids != library.encode(text)


def test_codec_handles_empty_input_and_null_ids(spark, codec):
    assert codec.encode(documents(spark, [])).isEmpty()
    assert (
        spark.range(1).select(codec.decode(lit(None).cast("array<int>"))).first()[0]
        is None
    )
    assert (
        spark.range(1).select(codec.decode(expr("array(NULL, 264, NULL)"))).first()[0]
        == "a"
    )


def test_sample_corpus_round_trips(spark, sample_dir, library):
    rows = to_sorted_records(run_sql("SELECT doc_id, text FROM documents", sample_dir))
    actual = to_sorted_records(
        sentencepiece_ids(spark, sample_dir).select("doc_id", "ids", "round_trip")
    )
    assert actual == [(doc_id, library.encode(text), True) for doc_id, text in rows]
