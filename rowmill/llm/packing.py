"""Pack documents into training sequences, splitting only those longer than a sequence.

Spark counts the pieces by length, ``linear_grouping`` turns the counts into patterns, and each
piece is assigned a pattern slot by its rank among pieces of the same length. The packing is global
across the corpus and independent of its partitioning.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from rowmill.errors import SettingsError
from rowmill.llm.linear_grouping import Pattern, choose_patterns, sequence_count
from rowmill.llm.texts import (
    binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    text_udf,
)
from rowmill.llm.vocabulary import (
    ENCODER_BATCH_BYTES,
    ID_BYTES,
    ID_TYPE,
    broadcast_encoder,
)
from rowmill.scale.running import with_rank
from rowmill.sources.records import from_records
from rowmill.sources.scratch import materialize

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2

# Rounding adds at most as many sequences as there are pieces in one group.
SIZE_GROUPS = 256
# Small-piece thresholds, as fractions of the capacity. A higher threshold gives finer groups but
# leaves more pieces to best-fit packing. The better choice depends on the corpus, so each is tried.
SMALL_PIECE_FRACTIONS = (1 / 8, 1 / 4)

_SLOT_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, "
    "first_sequence bigint, first_offset bigint, copies bigint"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Run ``tokenize_and_split`` and then ``pack_pieces``, returning the columns of both."""
    return pack_pieces(
        tokenize_and_split(documents, tokenizer_path, capacity, eos_id), capacity
    )


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Every piece after a document's first has exactly ``capacity`` tokens. A null or empty text
    yields one piece containing only ``eos_id``. Returns ``doc_id``, ``piece`` (zero-based index),
    ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32 values).
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def tokenize_and_split_batch(texts: pa.Array) -> pa.Array:
        data, offsets = unpack_binary_array(encoder.value.encode(texts))
        ids = np.insert(data.view(ID_TYPE), offsets[1:] // ID_BYTES, eos_id)
        lengths = np.diff(offsets) // ID_BYTES + 1
        piece_counts = -(-lengths // capacity)
        piece_offsets = lengths_to_offsets(piece_counts)
        remaining_pieces = (
            np.repeat(piece_offsets[1:], piece_counts)
            - np.arange(piece_offsets[-1])
            - 1
        )
        ends = np.repeat(np.cumsum(lengths), piece_counts) - remaining_pieces * capacity
        pieces = binary_array(ids, np.concatenate([[0], ends]) * ID_BYTES)
        return pa.ListArray.from_arrays(piece_offsets, pieces.cast(pa.binary()))

    pieces = text_udf(tokenize_and_split_batch, "array<binary>", ENCODER_BATCH_BYTES)(
        "text"
    )
    first_length = expr(f"octet_length(pieces[0]) div {ID_BYTES}")
    start = greatest(
        col("first") + (col("piece").cast("bigint") - 1) * capacity, lit(0)
    )
    length = expr(f"octet_length(ids) div {ID_BYTES}")
    # Use posexplode_outer: a plain explode adds an empty-array filter that re-evaluates the UDF.
    return (
        documents.select("doc_id", pieces.alias("pieces"))
        .withColumn("first", first_length)
        .select("doc_id", "first", posexplode_outer("pieces").alias("piece", "ids"))
        .select("doc_id", "piece", start.alias("start"), length.alias("length"), "ids")
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, num_groups: int = SIZE_GROUPS
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Requires ``doc_id``, a ``piece`` index and a ``length`` between 1 and ``capacity``. Other
    columns pass through without affecting the ranking. Duplicate rows each get their own slot.
    """
    wrapped = pieces.drop("sequence_id", "offset").select(struct("*").alias("own"))
    indexed = materialize(wrapped.withColumn("row", monotonically_increasing_id()))
    keys = indexed.selectExpr(
        "row", "own.doc_id", "own.piece", "bigint(own.length) AS length"
    )

    counts = _length_counts(keys, capacity)
    patterns = min(
        (
            choose_patterns(counts, capacity, num_groups, int(capacity * fraction))
            for fraction in SMALL_PIECE_FRACTIONS
        ),
        key=sequence_count,
    )
    # Safe to broadcast: the slot count is bounded by capacity and group count, not corpus size.
    slots = from_records(pieces.sparkSession, _generate_slots(patterns), _SLOT_SCHEMA)
    assignments = (
        with_rank(keys, by=["length"], order=["doc_id", "piece", "row"])
        .join(broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row",
            "first_sequence + (rank - first_rank) div copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )
    return indexed.join(assignments, "row").select("own.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _length_counts(pieces: DataFrame, capacity: int) -> dict[int, int]:
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise SettingsError(
            f"{counts[None]} pieces do not have from 1 to {capacity} tokens"
        )
    return counts


def _generate_slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield slots that map each length's rank ranges to sequence ids and offsets."""
    ranks, first_sequence = Counter(), 0
    for num_sequences, content in patterns:
        offset = 0
        for length, copies in content:
            end_rank = ranks[length] + num_sequences * copies
            yield length, ranks[length], end_rank, first_sequence, offset, copies
            ranks[length], offset = end_rank, offset + length * copies
        first_sequence += num_sequences
