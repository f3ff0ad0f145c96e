"""Language identification with a string kernel (Ionescu, Popescu and Cahill, 2016).

The blended-spectrum presence kernel counts the character n-grams of length up to four shared by two
texts, normalised so that self-similarity is 1. One-vs-rest kernel ridge regression is solved over a
small set of landmark texts (Nystrom approximation). Because the kernel is an inner product of
presence vectors, the model reduces to one weight matrix, and scoring a batch of texts takes a
single matrix multiplication.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rowmill.llm.learning import matrix_to_lists, lists_to_matrix, sum_over_partitions
from rowmill.llm.sampling import bounded_sample
from rowmill.llm.texts import MIN_ROW_BYTES, code_points, decode_texts, text_udf
from rowmill.sources.scratch import materialize

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
# Number of bits in each n-gram hash.
FEATURE_HASH_BITS = 15
# Maximum numbers of training examples and landmarks, each split evenly across languages.
MAX_EXAMPLES = 12_000
LANDMARKS = 256
RIDGE = 0.01

# At this batch size, the presence vectors take 32 MB.
_TEXTS_PER_BATCH = 256
_BATCH_BYTES = _TEXTS_PER_BATCH * MIN_ROW_BYTES
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one weight per hashed n-gram and language."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and its regression ``score``, clipped to [0, 1].

        Null texts and texts without letters are undetermined, with a score of 0. Ties are broken
        alphabetically by language.
        """

        def predict_batch(portion: pa.Array) -> pa.Array:
            texts = decode_texts(portion)
            scores = presence_vectors(texts) @ self.weights
            has_letter = np.array(
                [any(map(str.isalpha, doc)) for doc in texts], dtype=bool
            )
            top_languages = np.take(self.languages, scores.argmax(axis=1))
            labels = np.where(has_letter, top_languages, UNDETERMINED)
            top_scores = scores.max(axis=1).clip(0, 1).astype(np.float64) * has_letter
            return pa.StructArray.from_arrays(
                [labels, top_scores], ["lang_pred", "score"]
            )

        return text_udf(predict_batch, "lang_pred string, score double", _BATCH_BYTES)(
            text
        )


def fit_language_model(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_landmarks: int = LANDMARKS,
) -> LanguageModel:
    """Train on documents labelled with ``lang``. If there are none, every text is undetermined."""
    sample = bounded_sample(
        examples.select("doc_id", "lang", "text"), max_examples, by="lang"
    )
    sample = materialize(sample.filter(col("text").rlike(r"\p{L}")))
    ngram_bits = text_udf(_pack_ngram_features, "array<bigint>", _BATCH_BYTES)(
        "text"
    ).alias("bits")
    landmarks = bounded_sample(sample, max_landmarks, by="lang").select(
        "doc_id", "lang", ngram_bits
    )
    landmarks = landmarks.toArrow().sort_by("doc_id")
    if not len(landmarks):
        return LanguageModel(
            (UNDETERMINED,), np.zeros((2**FEATURE_HASH_BITS, 1), np.float32)
        )
    languages = sorted(set(landmarks["lang"].to_pylist()))
    landmark_bits = lists_to_matrix(landmarks["bits"], 2**FEATURE_HASH_BITS // 64)

    # Solve the normal equations (K'K + ridge * L) a = K'Y, where L is the landmark kernel matrix.
    gram, moments = np.split(
        _kernel_sums(sample, landmark_bits, languages), [len(landmark_bits)], axis=1
    )
    vectors = _unpack_ngram_features(landmark_bits)
    system = gram + RIDGE * (vectors @ vectors.T)
    coefficients = np.linalg.pinv(system, rtol=1e-10, hermitian=True) @ moments
    return LanguageModel(tuple(languages), vectors.T @ coefficients.astype(np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred`` and ``score``."""
    predictions = documents.select("doc_id", model.predict("text").alias("best"))
    return predictions.select("doc_id", "best.*")


def presence_vectors(texts: list[str]) -> np.ndarray:
    """Return one n-gram presence vector per lowercased text. Their dot products give the kernel."""
    vectors = np.zeros((len(texts), 2**FEATURE_HASH_BITS), dtype=np.float32)
    for vector, text in zip(vectors, texts, strict=True):
        codes = code_points(f" {text.lower()} ")
        hashes = np.ones(len(codes) + 1, dtype=np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ codes[offset:]) * _HASH_FACTOR
            vector[hashes >> (32 - FEATURE_HASH_BITS)] = 1
        vector /= np.sqrt(vector @ vector)
    return vectors


def _kernel_sums(
    sample: DataFrame, landmark_bits: np.ndarray, languages: list[str]
) -> np.ndarray:
    """Compute [K'K | K'Y] for the text-landmark kernel K and the one-hot language labels Y."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        vectors = _unpack_ngram_features(landmark_bits)
        sums = np.zeros((len(landmark_bits), len(landmark_bits) + len(languages)))
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_PER_BATCH):
                rows = batch[start : start + _TEXTS_PER_BATCH]
                kernel = (
                    presence_vectors(decode_texts(rows["text"])) @ vectors.T
                ).astype(np.float64)
                targets = np.array(rows["lang"].to_pylist())[:, None] == languages
                sums += kernel.T @ np.hstack([kernel, targets])
        return sums

    encoded = sample.select("lang", col("text").cast("binary"))
    return sum_over_partitions(encoded, sum_partition).reshape(len(landmark_bits), -1)


def _pack_ngram_features(portion: pa.Array) -> pa.Array:
    return matrix_to_lists(
        np.packbits(presence_vectors(decode_texts(portion)) > 0, axis=1).view(np.int64)
    )


def _unpack_ngram_features(packed: np.ndarray) -> np.ndarray:
    presence = np.unpackbits(packed.view(np.uint8), axis=1)
    return presence / np.sqrt(presence.sum(axis=1, keepdims=True, dtype=np.float32))
