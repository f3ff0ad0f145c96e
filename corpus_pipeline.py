"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the data directory. Both
classifiers are trained on the directory's original documents and labels, so their predictions do
not depend on what earlier stages filtered out. Each stage's output is written as Parquet to shared
storage, so losing an executor requires recomputing at most part of one stage.
"""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from rowmill.llm.packing import assemble_sequences, pack_documents
from rowmill.llm.quality_classifier import (
    drop_low_quality,
    build_feature_table,
    fit_quality_model,
)
from rowmill.llm.queries import NUM_SHARDS, read_documents, read_training_labels
from rowmill.llm.sharding import write_shards
from rowmill.llm.simhash import drop_near_duplicates
from rowmill.llm.toxicity import drop_toxic, fit_toxicity_model
from rowmill.llm.vocabulary import BYTE_BPE_FILE, vocabulary_path
from rowmill.session import build_session
from rowmill.sources.location import Location
from rowmill.sources.scratch import materialize, create_scratch_folder, scratch_step

# Empty marker file written once a stage's output is complete.
COMPLETION_MARKER = "_FINISHED"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    positive_labels = read_training_labels(spark, sf_dir, "quality").filter("label = 1")
    model = fit_quality_model(
        build_feature_table(read_documents(spark, sf_dir)), positive_labels
    )
    return drop_low_quality(docs, model)


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    labels = read_training_labels(spark, sf_dir, "toxic")
    return drop_toxic(docs, fit_toxicity_model(read_documents(spark, sf_dir), labels))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of SimHash near-duplicates. Texts without words form one group."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence."""
    packed = pack_documents(docs, vocabulary_path(BYTE_BPE_FILE))
    return packed.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return a scan of the final output.

    The final output is kept until the application ends. Each intermediate output is deleted as soon
    as the next one is written.
    """
    docs = read_documents(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_folder(spark, name)
        with scratch_step(spark):
            docs = materialize(stage(spark, docs, sf_dir), stage_dir.path)
        if previous_dir:
            previous_dir.remove_if_own()
        previous_dir = stage_dir
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage in ``work_dir`` and skip completed stages.

    An interrupted job resumes after its last completed stage. Partial output is neither read nor
    deleted. Use a separate work directory for each version of the input.
    """
    checkpoint_root = Location(spark, work_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        attempts = (
            checkpoint_root / entry
            for entry in checkpoint_root.names()
            if entry.startswith(f"{name}-")
        )
        stage_dir = next(
            (attempt for attempt in attempts if (attempt / COMPLETION_MARKER).exists()),
            None,
        )
        if stage_dir is None:
            stage_dir = checkpoint_root / f"{name}-{uuid.uuid4().hex}"
            with scratch_step(spark):
                stage(spark, docs, sf_dir).write.parquet(stage_dir.path)
            (stage_dir / COMPLETION_MARKER).touch()
        docs = spark.read.parquet(stage_dir.path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, and write its sequences as shuffled shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument("--shards", type=int, default=NUM_SHARDS)
    parser.add_argument(
        "--work-dir", help="keep each stage's result here, to resume a stopped job"
    )
    arguments = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    if arguments.work_dir:
        chunks = run_resumable(spark, arguments.data_dir, arguments.work_dir)
    else:
        chunks = run(spark, arguments.data_dir)
    write_shards(
        assemble_sequences(chunks),
        arguments.output,
        arguments.shards,
        key="sequence_id",
    )


if __name__ == "__main__":
    main()
