"""Tests for streaming jobs with incremental input, restarts and injected failures."""

import os
import time
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rowmill.queries import get_all_queries, get_sql_definitions, streams
from rowmill.schema import TABLE_SCHEMAS
from rowmill.sources.inputs import DataFolder, read_parquet_stream
from rowmill.sources.location import Location
from rowmill.sources.table import Table
from rowmill.streaming import appender
from rowmill.streaming.job import StreamingJob
from rowmill.streaming.monitors import RunProgressMonitor, create_target_state_monitor
from rowmill.streaming.requests import RequestLoader
from tests import odd_tables
from tests.building import Request, row, make_rows_df, settings
from tests.comparing import (
    assert_tables_equal,
    to_sorted_records,
    run_sql,
    expected_synthetic_values,
)

SOURCE_TABLE_BY_QUERY = {
    "stream_append_once": "sent_rows",
    "stream_hourly_volume": "sent_rows",
    "stream_run_tally": "sent_rows",
    "stream_target_states": "target_rows",
}


@contextmanager
def cut_off_after_writing(monkeypatch, share: str):
    """Make the stream's next write store only rows matching the predicate ``share``, then fail."""
    original_write = Table.write

    def write_then_fail(table, df):
        original_write(table, df.filter(share))
        raise ConnectionError("cut off")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="cut off"
    ):
        patch.setattr(Table, "write", write_then_fail)
        yield


def run_with_restarts(spark, monkeypatch, tables, base_dir, query, source_table):
    """Run the query as three source files arrive, injecting two write failures on the second."""
    data_dir = odd_tables.write(
        {name: tables[name] for name in tables if name != source_table}, base_dir
    )
    work_dir = str(base_dir / "work")
    for increment in range(3):
        odd_tables.write_file(
            base_dir, source_table, tables[source_table][increment::3]
        )
        for share in ("hash(*) % 2 = 0", "true") if increment == 1 else ():
            with cut_off_after_writing(monkeypatch, share):
                query(spark, data_dir, work_dir)
        query(spark, data_dir, work_dir)
    return query(spark, data_dir, work_dir)


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_QUERY)
def test_restarts_do_not_change_result(
    spark, monkeypatch, odd, odd_dir, tmp_path, name
):
    result = run_with_restarts(
        spark,
        monkeypatch,
        odd,
        tmp_path,
        get_all_queries()[name],
        SOURCE_TABLE_BY_QUERY[name],
    )
    assert_tables_equal(result, run_sql(get_sql_definitions()[name], odd_dir))


def assert_processed_once(tables, allocations, appended_df):
    """Assert that every valid request was processed exactly once.

    ``allocations`` holds (request_id, start_id) pairs; ``appended_df`` holds the new target rows.
    """
    next_ids = odd_tables.get_next_ids(tables)
    requests = {request.request_id: request for request in tables["load_requests"]}
    valid_requests = [
        r
        for r in requests.values()
        if r.target_id in next_ids and (r.num_rows or 0) > 0
    ]
    assert sorted(request_id for request_id, _ in allocations) == sorted(
        r.request_id for r in valid_requests
    )

    expected = []
    for request_id, start_id in sorted(
        allocations, key=lambda allocation: allocation[1]
    ):
        _, target_id, size, op_type, _ = requests[request_id]
        assert start_id == next_ids[target_id]
        next_ids[target_id] += size
        for row_id in range(start_id, start_id + size):
            expected.append(
                (target_id, row_id, *expected_synthetic_values(row_id, size), op_type)
            )
    assert to_sorted_records(appended_df.drop("op_time")) == sorted(expected)


def test_requests_are_processed_exactly_once_across_restarts(
    spark, monkeypatch, odd, tmp_path
):
    query = streams.stream_load_requests
    result = run_with_restarts(
        spark, monkeypatch, odd, tmp_path, query, "load_requests"
    )
    working_copy = DataFolder(
        spark, str(tmp_path), str(tmp_path / "work")
    ).working_copy("target_rows")
    assert_processed_once(
        odd,
        to_sorted_records(result.select("request_id", "start_id")),
        working_copy.own_rows(),
    )

    last_ids = defaultdict(list)
    for _, target_id, rows_written, start_id, final_max_id in to_sorted_records(result):
        last_ids[target_id, final_max_id].append(start_id + rows_written - 1)
    assert all(max(ids) == final_max_id for (_, final_max_id), ids in last_ids.items())


def test_uncommitted_ledger_entries_consume_no_ids(
    spark, monkeypatch, odd, odd_dir, tmp_path
):
    def fail_rename(source, destination):
        raise OSError("cut off")

    working_copy = DataFolder(spark, odd_dir, str(tmp_path)).working_copy("target_rows")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="cut off"
    ):
        patch.setattr(Location, "rename_to", fail_rename)
        streams.stream_load_requests(spark, odd_dir, str(tmp_path))
    assert working_copy.own_rows().isEmpty()

    result = streams.stream_load_requests(spark, odd_dir, str(tmp_path))
    assert_processed_once(
        odd,
        to_sorted_records(result.select("request_id", "start_id")),
        working_copy.own_rows(),
    )


@pytest.mark.usefixtures("as_if_large")
def test_requests_are_processed_exactly_once_across_micro_batches(
    spark, odd, odd_dir, tmp_path
):
    data = DataFolder(spark, odd_dir)
    working_copy = data.working_copy("target_rows")
    stream_df = read_parquet_stream(
        spark, f"{odd_dir}/load_requests.parquet", TABLE_SCHEMAS["load_requests"], 1
    )
    job = RequestLoader(
        stream_df, data.read("target_tables"), working_copy, str(tmp_path)
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/*"))
    job.catch_up()
    assert set(checkpoint_dir.glob("*/*")) == checkpoints_before

    allocated_df = job.decisions().filter("verdict = 'allocated'")
    assert (
        allocated_df.select("batch_id").distinct().count() == odd_tables.FILES_PER_TABLE
    )
    assert_processed_once(
        odd,
        to_sorted_records(allocated_df.select("request_id", "start_id")),
        working_copy.own_rows(),
    )


def test_monitor_is_up_to_date_while_running_and_after_compaction(spark, odd, tmp_path):
    rows = odd["target_rows"]
    sql = get_sql_definitions()["stream_target_states"]
    odd_tables.write_file(tmp_path, "target_rows", [])
    stream_df = DataFolder(spark, str(tmp_path)).stream("target_rows")
    monitor = create_target_state_monitor(stream_df, str(tmp_path / "work"))

    query = monitor.start("100 milliseconds", partitions=2)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    try:
        for batch in (rows[::2], rows[1::2]):
            odd_tables.write_file(tmp_path, "target_rows", batch)
            query.processAllAvailable()
            assert_tables_equal(monitor.current(), run_sql(sql, str(tmp_path)))
    finally:
        query.stop()

    monitor.compact()
    assert_tables_equal(monitor.current(), run_sql(sql, str(tmp_path)))


def test_run_progress_can_be_compacted_between_failure_and_restart(
    spark, monkeypatch, odd, odd_dir, tmp_path
):
    runs_df = DataFolder(spark, odd_dir).read("load_runs")
    source = DataFolder(spark, str(tmp_path))
    odd_tables.write_file(tmp_path, "sent_rows", [])
    monitor = RunProgressMonitor(
        source.stream("sent_rows"), runs_df, str(tmp_path / "work")
    )
    monitor.compact()

    for increment in range(3):
        odd_tables.write_file(tmp_path, "sent_rows", odd["sent_rows"][increment::3])
        with cut_off_after_writing(monkeypatch, "hash(*) % 2 = 0"):
            monitor.catch_up()
        monitor.compact()
        monitor.catch_up()

    assert_tables_equal(
        monitor.current(), run_sql(get_sql_definitions()["stream_run_tally"], odd_dir)
    )
    stored_df = spark.read.parquet(str(tmp_path / "work" / "tables" / "deliveries"))
    assert to_sorted_records(stored_df.select("batch_id").distinct()) == [(2,), (None,)]


def write_backdated_file(base_dir: Path, source_table: str, rows: list[tuple]) -> None:
    """Add a file to the source table with its modification time set to 40 days ago."""
    odd_tables.write_file(base_dir / "in transit", source_table, rows)
    (file,) = (base_dir / "in transit" / f"{source_table}.parquet").iterdir()
    os.utime(file, (time.time() - 40 * 86400,) * 2)
    file.rename(base_dir / f"{source_table}.parquet" / f"late-{time.time_ns()}.parquet")


@pytest.mark.parametrize(
    ("name", "feed"),
    [*SOURCE_TABLE_BY_QUERY.items(), ("stream_load_requests", "load_requests")],
)
def test_backdated_files_are_processed_after_restart_and_while_running(
    spark, monkeypatch, odd, odd_dir, tmp_path, name, feed
):
    data_dir = odd_tables.write(
        {table: odd[table] for table in odd if table != feed}, tmp_path
    )
    query = get_all_queries()[name]
    work_dir = str(tmp_path / "work")
    odd_tables.write_file(tmp_path, feed, odd[feed][::3])
    query(spark, data_dir, work_dir)
    write_backdated_file(tmp_path, feed, odd[feed][1::3])

    def run_with_late_file(job):
        active_query = job.start("100 milliseconds")
        try:
            active_query.processAllAvailable()
            write_backdated_file(tmp_path, feed, odd[feed][2::3])
            active_query.processAllAvailable()
        finally:
            active_query.stop()

    monkeypatch.setattr(StreamingJob, "catch_up", run_with_late_file)
    result = query(spark, data_dir, work_dir)
    if name in SOURCE_TABLE_BY_QUERY:
        assert_tables_equal(result, run_sql(get_sql_definitions()[name], odd_dir))
    else:
        appended_df = (
            DataFolder(spark, data_dir, work_dir).working_copy("target_rows").own_rows()
        )
        assert_processed_once(
            odd, to_sorted_records(result.select("request_id", "start_id")), appended_df
        )


@pytest.mark.parametrize(
    "query", [streams.stream_target_states, streams.stream_hourly_volume]
)
def test_small_source_uses_all_session_shuffle_partitions(
    spark, odd_dir, tmp_path, query
):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        query(spark, odd_dir, str(tmp_path))
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 16


def test_append_scan_stays_bounded_as_target_grows(
    spark, monkeypatch, target, tmp_path
):
    scanned_row_counts = []
    original_unstored_rows = appender.unstored_rows

    def spy_unstored_rows(batch_df, stored_df):
        stored_df.collect()
        scan = stored_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
        return original_unstored_rows(batch_df, stored_df)

    monkeypatch.setattr(appender, "unstored_rows", spy_unstored_rows)
    template, delivered = row(100), set()
    for batch_id in range(20):
        new_rows = [template._replace(id=batch_id * 500 + n) for n in range(500)]
        late_rows = [
            template._replace(id=batch_id * 250),
            template._replace(id=batch_id * 150, padding="late"),
        ]
        odd_tables.write_file(
            tmp_path,
            "sent_rows",
            [(0, *record, None) for record in new_rows + late_rows],
        )
        delivered.update(new_rows + late_rows)

    target.write(make_rows_df(spark, []))
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "sent_rows.parquet"), TABLE_SCHEMAS["sent_rows"], 1
    )
    appender.IdempotentAppender(stream_df, target, str(tmp_path / "work")).catch_up()
    assert to_sorted_records(target.read()) == sorted(delivered)
    assert len(scanned_row_counts) == 20
    assert max(scanned_row_counts) < 1100


def test_ledger_can_be_compacted_and_is_not_read_by_micro_batches(
    spark, monkeypatch, odd, odd_dir, tmp_path
):
    data = DataFolder(spark, odd_dir)
    working_copy = data.working_copy("target_rows")
    requests = []
    for increment in range(3):
        for request_id in (2 * increment, 2 * increment + 1):
            requests.append(Request(request_id, 1, 3, "insert", None))
            odd_tables.write_file(
                tmp_path, "load_requests", [requests[0], requests[-1]]
            )
        source_path = str(tmp_path / "load_requests.parquet")
        stream_df = read_parquet_stream(
            spark, source_path, TABLE_SCHEMAS["load_requests"], 1
        )
        job = RequestLoader(
            stream_df, data.read("target_tables"), working_copy, str(tmp_path / "work")
        )
        with cut_off_after_writing(monkeypatch, "id % 2 = 0"):
            job.catch_up()
        job.compact()
        with monkeypatch.context() as patch:
            patch.setattr(
                job._ledger, "read", lambda: pytest.fail("the ledger was read")
            )
            job.catch_up()

    allocations = to_sorted_records(job.decisions().select("request_id", "start_id"))
    assert_processed_once(
        {**odd, "load_requests": requests}, allocations, working_copy.own_rows()
    )
    assert to_sorted_records(job.decisions().select("batch_id").distinct()) == [
        (4,),
        (5,),
        (None,),
    ]
