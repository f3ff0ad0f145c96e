"""SentencePiece encoding and decoding, using a parallel scan to encode large documents.

Large documents are split into chunks, which are distributed across the cluster to compute their
transfer matrices (see ``piece_lattice``). Only these small matrices are gathered and multiplied to
determine the state at each chunk boundary. Each chunk is then backtraced independently.
Single-chunk documents need no combine step, so they are encoded without a shuffle.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from rowmill.errors import SettingsError
from rowmill.llm.piece_lattice import Chunk, PieceLattice, boundary_states
from rowmill.llm.piece_model import PieceModel
from rowmill.llm.texts import decode_texts, iter_batch_slices, text_udf
from rowmill.llm.vocabulary import ENCODER_BATCH_BYTES, BroadcastModel
from rowmill.sources.scratch import materialize

CHUNK_CHARS = 2**15

_IDS_PER_BATCH = 2**20
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_CHUNK_TYPE = pa.struct({"text": pa.string(), "start": pa.int32(), "stop": pa.int32()})


class PieceCodec:
    """A broadcast SentencePiece model. The model file only needs to exist on the driver."""

    def __init__(self, spark: SparkSession, model_path: str):
        contents = Path(model_path).read_bytes()
        if not PieceModel(contents).is_supported():
            raise SettingsError(
                f"{model_path} lacks byte fallback, or has pieces that join words"
            )
        self._lattice = BroadcastModel(
            spark, contents, lambda data: PieceLattice(PieceModel(data))
        )

    def encode(self, documents: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
        """Encode each row, returning ``doc_id``, ``text_hash`` (XXH64), ``n_chunks`` and ``ids``.

        The ids match the model's encoding of the whole text regardless of chunk size, without BOS
        or EOS tokens. Null or empty text yields no ids. When a unigram model has several best
        paths, ties may be broken differently than in the model itself.
        """
        text = coalesce("text", lit(""))
        key = struct("doc_id", xxhash64(text).alias("text_hash"))
        keyed_df = documents.select(key.alias("document"), text.alias("text"))
        is_large = length("text") > chunk_chars
        small_df = keyed_df.filter(~is_large).select(
            "document", lit(1), self._encode_whole("text")
        )
        large_df = self._scan(keyed_df.filter(is_large), chunk_chars)
        return large_df.union(small_df).select("document.*", "n_chunks", "ids")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, preserving nulls. U+2581 in the source decodes as a space."""
        lattice = self._lattice

        def decode_batch(batch: pa.Array) -> pa.Array:
            spans = iter_batch_slices(
                batch.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
            )
            return pa.concat_arrays(
                [lattice.value.model.decode(batch[span]) for span in spans]
            )

        return arrow_udf(decode_batch, "string")(ids)

    def _encode_whole(self, text_col: str) -> Column:
        lattice = self._lattice

        def encode_batch(batch: pa.Array) -> pa.Array:
            return lattice.value.model.encode_texts(decode_texts(batch))

        return text_udf(encode_batch, "array<int>", ENCODER_BATCH_BYTES)(text_col)

    def _scan(self, large_df: DataFrame, chunk_chars: int) -> DataFrame:
        lattice = self._lattice

        def split_batch(batch: pa.Array) -> pa.Array:
            chunks = [
                lattice.value.split(text, chunk_chars) for text in decode_texts(batch)
            ]
            return pa.array(chunks, pa.list_(_CHUNK_TYPE))

        @arrow_udf("array<array<double>>")
        def compute_transfer_matrices(chunks: pa.Array) -> pa.Array:
            matrices = (
                lattice.value.transfer_matrix(Chunk(**chunk.as_py()))
                for chunk in chunks
            )
            return pa.array([matrix.tolist() for matrix in matrices])

        @arrow_udf("array<int>")
        def compute_boundary_states(documents: pa.Array) -> pa.Array:
            states = (
                boundary_states(list(map(np.array, doc.as_py()))) for doc in documents
            )
            return pa.array(states, _TOKEN_IDS_TYPE)

        @arrow_udf("array<int>")
        def backtrace(chunks: pa.Array, states: pa.Array) -> pa.Array:
            rows = zip(chunks, states.to_pylist(), strict=True)
            paths = (
                lattice.value.backtrace(Chunk(**chunk.as_py()), *ends)
                for chunk, ends in rows
            )
            return pa.array([np.array(ids, np.int32) for ids in paths], _TOKEN_IDS_TYPE)

        split_udf = text_udf(
            split_batch, "array<struct<text: string, start: int, stop: int>>"
        )
        # The shuffle that counts duplicate rows also distributes the chunks across the cluster.
        chunks_df = materialize(
            large_df.select(
                "document", posexplode_outer(split_udf("text")).alias("number", "chunk")
            )
            .groupBy("document", "number", "chunk")
            .agg(count("*").alias("copies"))
            .withColumn("matrix", compute_transfer_matrices("chunk"))
        )
        state_pairs = expr(
            "transform(sequence(1, size(states) - 1), n -> slice(states, n, 2))"
        )
        states_df = (
            chunks_df.groupBy("document")
            .agg(_collect_in_chunk_order("matrix").alias("matrices"))
            .withColumn("states", compute_boundary_states("matrices"))
            .select("document", posexplode_outer(state_pairs).alias("number", "ends"))
        )
        return (
            chunks_df.join(states_df.hint("merge"), ["document", "number"])
            .withColumn("ids", backtrace("chunk", "ends"))
            .groupBy("document")
            .agg(
                _collect_in_chunk_order("ids").alias("parts"),
                F.max("copies").alias("copies"),
            )
            .withColumn("copy", explode(sequence(lit(1), "copies")))
            .select(
                "document",
                size("parts").alias("n_chunks"),
                flatten("parts").alias("ids"),
            )
        )


def _collect_in_chunk_order(column: str) -> Column:
    """Collect a column's values for one document, ordered by chunk number."""
    return sort_array(collect_list(struct("number", column)))[column]
