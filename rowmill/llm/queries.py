"""Queries that run the corpus operators on a data folder's tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    octet_length,
    size,
    xxhash64,
)

from rowmill.llm import quality_classifier, toxicity
from rowmill.llm.language import fit_language_model, identify_languages
from rowmill.llm.packing import tokenize_and_split, pack_pieces
from rowmill.llm.quality_rules import apply_quality_rules
from rowmill.llm.sampling import held_out
from rowmill.llm.sentencepiece_codec import PieceCodec
from rowmill.llm.sharding import write_shards
from rowmill.llm.simhash import find_near_duplicate_groups
from rowmill.llm.vocabulary import BYTE_BPE_FILE, SENTENCEPIECE_FILE, vocabulary_path
from rowmill.scale.sizing import repartition_if_small
from rowmill.sources.inputs import DataFolder
from rowmill.sources.scratch import make_scratch_path

NUM_SHARDS = 24


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning across cores if the table is too small to split."""
    return repartition_if_small(DataFolder(spark, data_dir).read("documents"), "doc_id")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read one column of the ``labels`` table as ``label``, excluding the held-out fold."""
    labels = DataFolder(spark, data_dir).read("labels").filter(~held_out())
    return labels.select("doc_id", col(label_col).alias("label")).dropna()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, using only the positive labels for training."""
    features_df = quality_classifier.build_feature_table(
        read_documents(spark, data_dir)
    )
    positive_labels = read_training_labels(spark, data_dir, "quality").filter(
        "label = 1"
    )
    model = quality_classifier.fit_quality_model(features_df, positive_labels)
    return _predictions(
        features_df, model.score("features"), quality_classifier.THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    documents = read_documents(spark, data_dir)
    model = toxicity.fit_toxicity_model(
        documents, read_training_labels(spark, data_dir, "toxic")
    )
    return _predictions(documents, model.score("text"), toxicity.THRESHOLD)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics and flag documents that pass the fixed rules and anomaly check."""
    labels = read_training_labels(spark, data_dir, "quality")
    return apply_quality_rules(read_documents(spark, data_dir), labels)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document."""
    model = fit_language_model(
        DataFolder(spark, data_dir).read("documents").filter(~held_out())
    )
    predictions = identify_languages(read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the placement of each piece."""
    tokenizer_path = vocabulary_path(BYTE_BPE_FILE, tokenizer_dir)
    pieces = tokenize_and_split(read_documents(spark, data_dir), tokenizer_path)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and report whether its text round-trips."""
    codec = PieceCodec(spark, vocabulary_path(SENTENCEPIECE_FILE, tokenizer_dir))
    return codec.encode(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_chunks",
        size("ids").cast("bigint").alias("n_ids"),
        "ids",
        (xxhash64(codec.decode("ids")) == col("text_hash")).alias("round_trip"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def shuffled_shards(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write all documents to 24 shuffled shards balanced by row count and return a manifest."""
    documents = DataFolder(spark, data_dir).read("documents")
    sharded_df = write_shards(
        documents, path or make_scratch_path(spark, "shards"), NUM_SHARDS
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _predictions(df: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = df.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
