"""Test that results are independent of task retries, partitioning and executor-side installs."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark import TaskContext

import rowmill
from rowmill.llm import queries
from rowmill.sources.inputs import DataFolder
from tests.comparing import to_sorted_records


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.toxicity_scores,
        queries.rule_verdicts,
        queries.predicted_languages,
        queries.packed_pieces,
        queries.sentencepiece_ids,
        queries.simhash_components,
        queries.shuffled_shards,
    ],
)
def test_task_retries_do_not_change_results(spark, sample_dir, monkeypatch, query):
    def fail_first_attempt(batches):
        yield from batches
        if (TaskContext.get().partitionId(), TaskContext.get().attemptNumber()) == (
            1,
            0,
        ):
            raise ConnectionError("executor lost")

    def read_with_task_failure(folder, name):
        df = original_read(folder, name).repartition(3, "doc_id")
        return df.mapInArrow(fail_first_attempt, df.schema)

    baseline_rows = to_sorted_records(query(spark, sample_dir))
    original_read = DataFolder.read
    monkeypatch.setattr(DataFolder, "read", read_with_task_failure)
    for actual, expected in zip(
        to_sorted_records(query(spark, sample_dir)), baseline_rows, strict=True
    ):
        assert actual == expected or actual == pytest.approx(expected, abs=1e-4)


def test_queries_run_without_package_installed_on_workers(sample_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(rowmill.__file__).parents[1])!r})
from rowmill.llm import queries
from rowmill.session import build_session
spark = build_session(conf={{"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}})
for query in (queries.packed_pieces, queries.sentencepiece_ids):
    assert query(spark, {sample_dir!r}).collect()
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=300
    )
