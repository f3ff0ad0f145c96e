"""Toxicity scoring with a factorization machine over hashed terms.

Terms are lowercased words and their stems, so unseen forms of a known insult still match. Features
only record whether a term is absent, present or repeated, and are not normalized by text length.
The model also learns pairwise interactions, such as a harsh word that is toxic only when the text
also mentions a group.

Spark counts terms in the labelled texts and selects those most associated with the label. Training
collects only one bit per selected term per text to the driver: under 8 MB with the default limits.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, try_divide, xxhash64

from rowmill.llm import texts
from rowmill.llm.factorization_machine import (
    NUM_FACTORS,
    FactorizationMachine,
    Presence,
)
from rowmill.llm.learning import matrix_to_lists, lists_to_matrix
from rowmill.llm.sampling import labelled_sample
from rowmill.sources.scratch import materialize

THRESHOLD = 0.5
# Limits on the training sample size (up to half of it toxic) and the number of selected terms.
MAX_EXAMPLES = 30_000
MAX_TERMS = 2048
STEM_LENGTHS = (4, 5, 6, 7)
# Chi-square critical value at p = 0.001.
MIN_CHI_SQUARE = 10.83

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD_CLASS = np.isin(
    texts.CHARACTER_CLASSES, (texts.LOWER, texts.UPPER, texts.DIGIT)
)
_PREFILTER_BITS = 18
# Hashing uses about 60 bytes per character, so texts are chunked into passages at word boundaries.
_PASSAGE_PATTERN = re.compile(r".{1,100000}\S*", re.DOTALL)


@dataclass(frozen=True)
class ToxicityModel:
    """The selected term hashes, sorted ascending, and the factorization machine trained on them."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null or empty texts use only the bias."""

        def score_batch(portion: pa.Array) -> pa.Array:
            return pa.array(
                self.machine.probabilities(_compute_term_presence(portion, self.terms))
            )

        return texts.text_udf(score_batch, "double")(text)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    num_factors: int = NUM_FACTORS,
) -> ToxicityModel:
    """Train a model from ``labels``, which maps ``doc_id`` to ``label`` (1 toxic, 0 non-toxic).

    Other label values and null ids are ignored. If no term separates the two classes, for example
    when one class has no examples, the model scores every text as 0.
    """
    labels = labels.filter("label IN (0, 1) AND doc_id IS NOT NULL")
    sample = materialize(
        labelled_sample(documents.select("doc_id", "text"), labels, max_examples)
    )
    terms = _select_terms_by_chi_square(sample, max_terms)
    if not len(terms):
        return ToxicityModel(
            terms, FactorizationMachine(-np.inf, np.zeros(0), np.zeros((0, 0)))
        )

    def extract_features(portion: pa.Array) -> pa.Array:
        return matrix_to_lists(
            _compute_term_presence(portion, terms).as_bits(len(terms)).view(np.int8)
        )

    features = texts.text_udf(extract_features, "array<tinyint>")("text").alias(
        "features"
    )
    examples = sample.select(
        xxhash64("text", "label").alias("order"), features, "label"
    )
    examples = examples.toArrow().sort_by("order")
    feature_bits = lists_to_matrix(examples["features"], -(-len(terms) // 8)).view(
        np.uint8
    )
    sample_labels = examples["label"].to_numpy()
    machine = FactorizationMachine.fit(
        feature_bits, sample_labels, len(terms), num_factors
    )
    # The minority class is overrepresented in the sample, so correct the bias to the overall prior.
    num_toxic, num_clean = _label_counts(labels)
    machine.bias += np.log(
        num_toxic / num_clean * (len(sample_labels) / sample_labels.sum() - 1)
    )
    return ToxicityModel(terms, machine)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return documents.filter(model.score("text") < threshold)


def hash_terms(
    portion: pa.Array, prefilter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of every term in a batch, including duplicates.

    A word is a run of letters and digits, and its stems are its first four to seven characters.
    ``prefilter`` is a boolean table indexed by a hash's top bits. Hashes it rejects are dropped
    passage by passage, so they never accumulate in memory.
    """
    lowercased = [text.lower() for text in texts.decode_texts(portion)]
    ends = np.cumsum([len(text) + 1 for text in lowercased])
    chunks = []
    for passage in _PASSAGE_PATTERN.finditer(" ".join(lowercased) + " "):
        starts, word_idx, hashes = _extract_terms(passage[0])
        if prefilter is not None:
            mask = prefilter[hashes >> (64 - _PREFILTER_BITS)]
            word_idx, hashes = word_idx[mask], hashes[mask]
        chunks.append(
            (np.searchsorted(ends, passage.start() + starts, "right")[word_idx], hashes)
        )
    text_idx, hashes = np.hstack(chunks)
    return text_idx, hashes


def _extract_terms(passage: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset of each word, and the word index and hash of each term."""
    codes = texts.code_points(f" {passage} ")
    in_word = _IS_WORD_CLASS[texts.character_classes(codes)]
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T

    # Hash each character with its position in the word and take the cumulative sum, so the hash
    # of any word prefix is the difference of two sums.
    offsets = np.append(0, starts)
    positions = np.arange(len(codes)) - np.repeat(
        offsets, np.diff(offsets, append=len(codes))
    )
    mixed = (codes + (positions.view(np.uint64) << 21)) * _HASH_FACTOR
    prefix_sums = np.cumsum((mixed ^ mixed >> 29) * _HASH_FACTOR).view(np.int64)

    word_idx = [
        np.arange(len(starts)),
        *(np.flatnonzero(ends - starts > n) for n in STEM_LENGTHS),
    ]
    term_ends = [
        ends,
        *(starts[i] + n for i, n in zip(word_idx[1:], STEM_LENGTHS, strict=True)),
    ]
    word_idx, term_ends = np.concatenate(word_idx), np.concatenate(term_ends)
    hashes = prefix_sums[term_ends] - prefix_sums[starts][word_idx]
    hashes[
        len(starts) :
    ] *= -1  # Distinguish stems from whole words with the same spelling.
    return starts, word_idx, hashes


def _label_counts(df: DataFrame) -> tuple[int, int]:
    return df.selectExpr("count_if(label = 1)", "count_if(label = 0)").first()


def _select_terms_by_chi_square(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Return the sorted hashes of the terms most associated with the label by chi-square."""
    num_toxic, num_clean = _label_counts(sample)
    if not num_toxic or not num_clean:
        return np.empty(0, dtype=np.int64)
    toxic_freq = col("in_toxic")
    freq = col("in_any")
    total = num_toxic + num_clean
    residual = toxic_freq - freq * (num_toxic / total)
    chi2 = try_divide(
        residual**2 * (total**3 / num_toxic / num_clean), freq * (total - freq)
    )
    top_terms = (
        sample.select(
            "label",
            texts.text_udf(_term_hash_lists, "array<bigint>")("text").alias("all"),
        )
        .select("label", explode_outer("all").alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("in_toxic"), count("term").alias("in_any"))
        .filter((freq > 1) & (chi2 >= MIN_CHI_SQUARE))
        .orderBy(chi2.desc(), "term")
        .take(max_terms)
    )
    return np.sort(np.array([row.term for row in top_terms], dtype=np.int64))


def _term_hash_lists(portion: pa.Array) -> pa.Array:
    text_idx, hashes = _deduplicate_terms(*hash_terms(portion))
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(portion) + 1)), hashes
    )


def _compute_term_presence(portion: pa.Array, terms: np.ndarray) -> Presence:
    """Find which ``terms`` occur in each text. A top-bits prefilter rejects most hashes early."""
    prefilter = np.zeros(2**_PREFILTER_BITS, dtype=bool)
    prefilter[terms >> (64 - _PREFILTER_BITS)] = True
    text_idx, hashes = _deduplicate_terms(*hash_terms(portion, prefilter))
    term_idx = np.searchsorted(terms[:-1], hashes)
    is_match = terms[term_idx] == hashes
    return Presence(len(portion), text_idx[is_match], term_idx[is_match])


def _deduplicate_terms(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate terms per text, sorted by text. Repeated terms also emit ``hash ^ 1``."""
    grouped = pa.table({"owner": text_idx, "hash": hashes}).group_by(
        ["owner", "hash"], False
    )
    counted = grouped.aggregate([([], "count_all")])
    text_idx, hashes, counts = (
        counted[name].to_numpy() for name in ("owner", "hash", "count_all")
    )
    text_idx = np.append(text_idx, text_idx[counts > 1])
    hashes = np.append(hashes, hashes[counts > 1] ^ 1)
    order = np.argsort(text_idx, kind="stable")
    return text_idx[order], hashes[order]
