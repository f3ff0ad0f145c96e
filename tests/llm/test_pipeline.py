"""Pipeline tests on a synthetic corpus seeded with low-quality, toxic and duplicate documents."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

import corpus_pipeline
from rowmill.llm.sampling import held_out
from rowmill.sources.records import from_records
from rowmill.sources.scratch import materialize
from tests.comparing import to_sorted_records
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    make_mixed_corpus,
    with_conflicting_columns,
)

GOOD_DOCS = {n: text for n, text, is_good in make_mixed_corpus(900) if is_good}
LOW_QUALITY_DOCS = {
    n: text for n, text, is_good in make_mixed_corpus(900) if not is_good
}
TOXIC_DOCS = {
    n: f"{text} zorgling snarkface" for n, text in GOOD_DOCS.items() if n % 7 == 0
}
DUPLICATE_DOCS = {
    1000 + n: GOOD_DOCS[1].replace(" ", " " * (1 + n % 2)) for n in range(60)
}


def write_data_folder(spark, data_dir, rows, label_rows):
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    labels = from_records(spark, label_rows, "doc_id bigint, quality int, toxic int")
    # Flip the held-out labels so that any leakage into training degrades the model.
    flipped_labels = {
        name: F.abs(col(name) - held_out().cast("int")) for name in ("quality", "toxic")
    }
    labels.withColumns(flipped_labels).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    label_rows = [(n, int(n in GOOD_DOCS), int(n in TOXIC_DOCS)) for n in range(500)]
    rows = (GOOD_DOCS | LOW_QUALITY_DOCS | TOXIC_DOCS | DUPLICATE_DOCS).items()
    return write_data_folder(spark, tmp_path_factory.mktemp("corpus"), rows, label_rows)


def ids(df):
    return {doc_id for (doc_id,) in to_sorted_records(df.select("doc_id"))}


def test_each_stage_removes_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for (_, stage), expected_removed in zip(
        corpus_pipeline.STAGES,
        (LOW_QUALITY_DOCS, TOXIC_DOCS, DUPLICATE_DOCS, {}),
        strict=True,
    ):
        output_df = materialize(stage(spark, docs, folder))
        assert ids(docs) - ids(output_df) == set(expected_removed)
        docs = output_df


def test_run_packs_all_tokens_of_clean_documents(spark, folder, token_ids):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))
    token_counts = (
        corpus_pipeline.run(spark, folder).groupBy("doc_id").agg(F.sum("length"))
    )
    assert to_sorted_records(token_counts) == [
        (n, len(token_ids(GOOD_DOCS[n])) + 1) for n in GOOD_DOCS if n not in TOXIC_DOCS
    ]
    assert len(set(checkpoint_dir.glob("*/*")) - paths_before) == 1


def test_failed_job_resumes_after_completed_stages(
    spark, folder, token_ids, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn(
            "text", expr("if(doc_id > 800, raise_error('stopped'), text)")
        )

    original_stages = corpus_pipeline.STAGES
    failing_stages = [(name, failing_stage) for name, _ in original_stages]
    argv = [folder, str(tmp_path / "out"), "--work-dir", str(tmp_path / "work")]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", original_stages[:2] + failing_stages[2:]
    )
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.main(argv)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", failing_stages[:2] + original_stages[2:]
    )
    corpus_pipeline.main(argv)
    output_df = spark.read.parquet(str(tmp_path / "out"))
    expected_tokens = sum(
        len(token_ids(GOOD_DOCS[n])) + 1 for n in GOOD_DOCS if n not in TOXIC_DOCS
    )
    assert to_sorted_records(output_df.selectExpr("sum(length(ids)) / 4")) == [
        (expected_tokens,)
    ]


def test_cli_writes_sharded_sequences(spark, folder, token_ids, tmp_path):
    corpus_pipeline.main([folder, str(tmp_path / "out"), "--shards", "3"])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    expected_tokens = sum(
        len(token_ids(GOOD_DOCS[n])) + 1 for n in GOOD_DOCS if n not in TOXIC_DOCS
    )
    assert to_sorted_records(
        output_df.selectExpr("sum(length(ids)) / 4", "max(shard)")
    ) == [(expected_tokens, 2)]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=len)
def test_each_stage_handles_edge_case_input(spark, folder, name, stage, rows):
    docs = with_conflicting_columns(
        documents(spark, rows), "score label key row ids length offset"
    )
    output_df = materialize(stage(spark, docs, folder))
    assert output_df.isEmpty() == (not rows)
    assert output_df.columns == docs.columns or name == "best_fit_packing"


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, [], [])
    ).isEmpty()
