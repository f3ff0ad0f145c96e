"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document stores a segment tree. Its leaves are word spans that end on guaranteed pre-token
boundaries, so their token counts sum to the document's count. A boundary depends on the character
on each side of it. An edit therefore invalidates the leaves it overlaps and those containing its
two adjacent characters, and only those leaves are re-encoded.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from rowmill.llm.segment_tree import CHARS, TOKENS, SegmentTree
from rowmill.llm.texts import decode_texts, lengths_to_offsets, text_udf
from rowmill.llm.vocabulary import (
    ENCODER_BATCH_BYTES,
    ID_BYTES,
    WordEncoder,
    broadcast_encoder,
    split_words,
)

WORDS_PER_LEAF = 16
# Rebuild the tree when an edited leaf exceeds this multiple of the initial leaf size.
LEAF_GROWTH = 4

_TOKEN_COUNT_SCHEMA = (
    "text string, tree array<int>, n_tokens bigint, encoded_chars bigint"
)
_TOKEN_COUNT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "tree": pa.list_(pa.int32()),
        "n_tokens": pa.int64(),
        "encoded_chars": pa.int64(),
    }
)


class TokenCounter:
    """Counts byte-level BPE tokens. Neither counting nor applying edits requires a shuffle."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        self._encoder = broadcast_encoder(spark, tokenizer_path)

    def count(self, documents: DataFrame) -> DataFrame:
        """Add ``n_tokens``, the segment ``tree`` and ``encoded_chars`` (characters encoded).

        Null text becomes an empty string with no tokens. Other columns are preserved. The result
        can be persisted and edited later, any number of times.
        """
        encoder = self._encoder

        def count_batch(batch: pa.Array) -> pa.Array:
            texts = decode_texts(batch)
            trees = map(SegmentTree.over, _segments(encoder.value, texts))
            return pa.array(
                map(_to_token_count_row, texts, trees, map(len, texts)),
                _TOKEN_COUNT_TYPE,
            )

        counts = text_udf(count_batch, _TOKEN_COUNT_SCHEMA, ENCODER_BATCH_BYTES)("text")
        return documents.withColumns(
            {name: counts[name] for name in _TOKEN_COUNT_TYPE.names}
        )

    def apply_edits(self, df: DataFrame) -> DataFrame:
        """Apply each row's ``edits`` and update the columns produced by ``count``.

        Edits are structs of ``start``, ``length`` (both in code points) and ``replacement``. They
        are applied sequentially, each to the result of the previous one, with ranges clamped to the
        text. A null length or replacement is treated as empty; a null start, edit or array is a
        no-op. A row is fully recounted if its tree is null or does not match its text length.
        """
        encoder = self._encoder

        def edit_batch(batch: pa.Array, stored: pa.Array, edits: pa.Array) -> pa.Array:
            edited = list(
                map(_apply_edits, decode_texts(batch), stored, edits.to_pylist())
            )
            dirty_regions = [
                region for _, _, dirty in edited for region in dirty.values()
            ]
            new_counts = iter(_segments(encoder.value, dirty_regions))
            rows = []
            for text, tree, dirty in edited:
                tree = _update_token_counts(
                    tree, [(leaf, next(new_counts)) for leaf in dirty]
                )
                rows.append(
                    _to_token_count_row(text, tree, sum(map(len, dirty.values())))
                )
            return pa.array(rows, _TOKEN_COUNT_TYPE)

        updated = text_udf(edit_batch, _TOKEN_COUNT_SCHEMA, ENCODER_BATCH_BYTES)(
            "text", "tree", "edits"
        )
        return df.withColumns(
            {name: updated[name] for name in _TOKEN_COUNT_TYPE.names}
        ).drop("edits")


def _segments(encoder: WordEncoder, texts: list[str]) -> list[np.ndarray]:
    """Compute per-segment character and token counts for each text in a single encoder call."""
    words, word_offsets = split_words(pa.array(texts, pa.large_binary()))
    char_counts = pc.utf8_length(words.view(pa.large_string())).to_numpy()
    token_counts = pc.binary_length(encoder.encode_words(words)).to_numpy() // ID_BYTES
    prefix_sums = np.stack(
        [lengths_to_offsets(char_counts), lengths_to_offsets(token_counts)]
    )
    return [
        np.diff(prefix_sums[:, [*range(start, stop, WORDS_PER_LEAF), stop]])
        for start, stop in zip(word_offsets, word_offsets[1:], strict=False)
    ]


def _apply_edits(
    text: str, stored: pa.ListScalar, edits: list[dict] | None
) -> tuple[str, SegmentTree, dict[int, str]]:
    """Return the edited text, its tree with new character counts, and each dirty leaf's text."""
    if stored.is_valid:
        tree, dirty = SegmentTree(np.array(stored.values).reshape(2, -1)), set()
    if not stored.is_valid or tree.sums[CHARS, 1] != len(text):
        tree, dirty = SegmentTree.over(np.array([[len(text)], [0]])), {0}
    for edit in edits or ():
        if edit is None or edit["start"] is None:
            continue
        start = min(max(edit["start"], 0), len(text))
        stop = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
        replacement = edit["replacement"] or ""

        # Merge the leaves covering the edit and the character on each side of it.
        first, last = (
            tree.leaf_at(max(0, min(pos, len(text) - 1))) for pos in (start - 1, stop)
        )
        merged_chars = tree.extent(last).stop - tree.extent(first).start
        for leaf in range(first + 1, last + 1):
            tree.assign(CHARS, leaf, 0)
            tree.assign(TOKENS, leaf, 0)
        tree.assign(CHARS, first, merged_chars + len(replacement) - (stop - start))
        dirty.add(first)
        text = text[:start] + replacement + text[stop:]
    return text, tree, {leaf: text[tree.extent(leaf)] for leaf in sorted(dirty)}


def _update_token_counts(
    tree: SegmentTree, updates: list[tuple[int, np.ndarray]]
) -> SegmentTree:
    if any(segments.shape[1] > LEAF_GROWTH for _, segments in updates):
        return tree.with_leaves_split(updates)
    for leaf, segments in updates:
        tree.assign(TOKENS, leaf, int(segments[TOKENS].sum()))
    return tree


def _to_token_count_row(text: str, tree: SegmentTree, encoded_chars: int) -> tuple:
    return text, tree.sums.ravel(), tree.sums[TOKENS, 1], encoded_chars
