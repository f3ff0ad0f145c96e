"""Tests for ingesting untyped batch files. The malformed lines are synthetic test data."""

from pathlib import Path

from rowmill import FileTable, create_target
from rowmill.plans.ingest import ingest_lines
from rowmill.sources.staging import read_staged_lines
from tests.building import settings
from tests.comparing import to_sorted_records


def test_stores_valid_lines_and_quarantines_invalid_lines(spark, target, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "id,c,s,r,a,b,c\n+07,1e1,,-2, x ,,p\n\n8,0,5,0,0,a,b,c\n"
    )
    create_target(target)
    quarantine = FileTable(spark, str(tmp_path), "test", "quarantine")

    report = ingest_lines(
        read_staged_lines(spark, str(input_dir)), target, quarantine, "file"
    )
    assert str(report) == "4 lines read, 1 stored, 3 quarantined: lines tally"
    ((*values, op_time),) = to_sorted_records(target.read())
    assert values == [7, 10.0, None, -2.0, " x ", None, "p", "file"]
    assert op_time is not None
    assert [
        (Path(file).name, *rest) for file, *rest in to_sorted_records(quarantine.read())
    ] == [
        ("a.csv", 1, "id_malformed", "id,c,s,r,a,b,c"),
        ("a.csv", 3, "field_count", ""),
        ("a.csv", 4, "field_count", "8,0,5,0,0,a,b,c"),
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    expected = []
    for name, numbers in (("a", range(1, 3000)), ("b", [1])):
        (tmp_path / name).write_text("".join(f"{name}{number}\n" for number in numbers))
        expected += [(name, number, f"{name}{number}") for number in numbers]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = to_sorted_records(read_staged_lines(spark, str(tmp_path)))
    assert [(Path(file).name, number, text) for file, number, text in lines] == expected
