"""Command-line interface. See ``python -m rowmill --help``."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Sequence

from rowmill.errors import RowmillError, SettingsError
from rowmill.operators.audit import audit_summary
from rowmill.operators.row_rules import find_random_value_mismatches
from rowmill.operators.state import table_state
from rowmill.plans import maintenance
from rowmill.plans.ingest import IngestReport, ingest_lines
from rowmill.plans.load import (
    ID_TYPES,
    LoadReport,
    create_target,
    fill_to_goal,
    run_load,
)
from rowmill.plans.resumable import JOURNAL_SCHEMA, ResumableLoader
from rowmill.plans.tally import Tally
from rowmill.queries import get_all_queries
from rowmill.schema import ROW_SCHEMA
from rowmill.session import build_session
from rowmill.settings import Settings
from rowmill.sources.files import FileTable, WorkingCopy, make_scratch_table
from rowmill.sources.inputs import DataFolder
from rowmill.sources.run_log import RUN_LOG_SCHEMA, RunLog
from rowmill.sources.staging import read_staged_lines
from rowmill.sources.table import Table

EXIT_OK = 0
EXIT_FAILED = 1
EXIT_FINDINGS = 3


class _JobContext:
    """Settings, Spark session and tables for a command. Dry runs use working copies."""

    def __init__(self, arguments: Namespace):
        self.settings = Settings.from_file(arguments.settings)
        self.spark = build_session(conf=self.settings.spark)
        self._dry_run = arguments.dry_run
        self.target = self.table()
        self.run_log = RunLog(self.table("_runs", RUN_LOG_SCHEMA))

    def table(self, suffix: str = "", schema: str | None = ROW_SCHEMA) -> Table:
        table = self.settings.target.open(self.spark, suffix, schema)
        if not self._dry_run:
            return table
        if table.exists():
            return WorkingCopy(table.read(), table.dataset, table.name)
        return make_scratch_table(self.spark, table.name, schema=schema)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 on error, and 3 if a reconciliation or audit fails."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowmill").setLevel(
        logging.INFO if arguments.verbose else logging.WARNING
    )
    try:
        return arguments.run(arguments)
    except RowmillError as error:
        print(f"error: {error}", file=sys.stderr)
        return EXIT_FAILED


def _create(arguments: Namespace) -> int:
    """Create an empty target table."""
    target = _JobContext(arguments).target
    create_target(target, arguments.id_type)
    print(f"created {target}")
    return EXIT_OK


def _show_state(arguments: Namespace) -> int:
    """Show the target's row count, highest id and next id."""
    target = _JobContext(arguments).target
    state = table_state(target.read())
    print(
        f"{target}: {state.row_count} rows, highest id {state.max_id}, next id {state.next_id}"
    )
    return EXIT_OK


def _load(arguments: Namespace) -> int:
    """Append a batch of synthetic rows to the target."""
    job = _JobContext(arguments)
    defaults = job.settings.load
    batch_size = defaults.rows if arguments.rows is None else arguments.rows
    batch_args = (
        batch_size,
        str(arguments.op_type or defaults.op_type),
        defaults.randomness,
    )
    if arguments.goal is not None:
        return _report_reconciliation(
            *fill_to_goal(job.target, arguments.goal, *batch_args, job.run_log)
        )
    if arguments.token is not None:
        loader = ResumableLoader(
            job.target, job.table("_journal", JOURNAL_SCHEMA), job.run_log
        )
        return _report_reconciliation(loader.load(arguments.token, *batch_args))

    return _report_reconciliation(run_load(job.target, *batch_args, job.run_log))


def _ingest(arguments: Namespace) -> int:
    """Append valid lines from raw batch files and quarantine invalid ones."""
    job = _JobContext(arguments)
    lines = read_staged_lines(job.spark, arguments.folder)
    quarantine = job.table("_quarantine", schema=None)
    return _report_reconciliation(
        ingest_lines(lines, job.target, quarantine, str(job.settings.load.op_type))
    )


def _merge(arguments: Namespace) -> int:
    """Upsert incoming rows by id: insert new ids and replace existing rows with newer ones."""
    job = _JobContext(arguments)
    merge = maintenance.append_new_ids if arguments.new_ids_only else maintenance.upsert
    incoming_rows = DataFolder(job.spark, arguments.data_dir).read("sent_rows")
    return _report_reconciliation(merge(job.target, incoming_rows).tally)


def _audit(arguments: Namespace) -> int:
    """Validate the target's ids and values, and reconcile its rows with the run log."""
    job = _JobContext(arguments)
    checks = audit_summary(job.target.read(), job.run_log.runs()).collect()
    for name, findings, rows_affected in checks:
        print(f"{name:16}{findings} found, affecting {rows_affected} rows")
    return EXIT_FINDINGS if any(check.findings for check in checks) else EXIT_OK


def _verify(arguments: Namespace) -> int:
    """Regenerate the random values of all logged rows and count the mismatched rows."""
    job = _JobContext(arguments)
    randomness = job.settings.load.randomness
    mismatch_count = find_random_value_mismatches(
        job.target.read(), job.run_log.runs(), randomness
    ).count()
    print(f"{mismatch_count} rows have other random values than their load drew")
    return EXIT_FINDINGS if mismatch_count else EXIT_OK


def _resume(arguments: Namespace) -> int:
    """Resume interrupted loads by appending their missing rows."""
    job = _JobContext(arguments)
    randomness = job.settings.load.randomness
    result = maintenance.resume_stopped_runs(job.target, job.run_log.runs(), randomness)
    job.run_log.finish_stopped()
    return _report_reconciliation(result.tally)


def _rollback(arguments: Namespace) -> int:
    """Delete the rows written by interrupted loads."""
    job = _JobContext(arguments)
    result = maintenance.roll_back_stopped_runs(job.target, job.run_log.runs())
    job.run_log.withdraw_stopped()
    return _report_reconciliation(result.tally)


def _repair(arguments: Namespace) -> int:
    """Regenerate values that fail validation."""
    job = _JobContext(arguments)
    randomness = job.settings.load.randomness
    return _report_reconciliation(
        maintenance.mend_broken_rows(job.target, job.run_log.runs(), randomness).tally
    )


def _dedupe(arguments: Namespace) -> int:
    """Rewrite the target with one row per id."""
    return _report_reconciliation(
        maintenance.deduplicate(_JobContext(arguments).target).tally
    )


def _reassign_ids(arguments: Namespace) -> int:
    """Resolve id collisions between concurrent loads by assigning new ids to the later load."""
    return _report_reconciliation(
        maintenance.reassign_colliding_ids(_JobContext(arguments).target).tally
    )


def _list_stale_paths(arguments: Namespace) -> int:
    """List the directories of the target's superseded versions for manual cleanup."""
    target = _JobContext(arguments).target
    stale_dirs = target.replaced_folders() if isinstance(target, FileTable) else []
    for stale_dir in stale_dirs[max(arguments.keep, 0) :]:
        print(stale_dir.path)
    return EXIT_OK


def _list_queries(arguments: Namespace) -> int:
    """List the built-in queries."""
    for name, query in get_all_queries().items():
        print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")
    return EXIT_OK


def _run_query(arguments: Namespace) -> int:
    """Run a built-in query on a data directory."""
    query = get_all_queries()[arguments.name]
    options = {"work_dir": arguments.work_dir} if arguments.work_dir else {}
    if options and "work_dir" not in inspect.signature(query).parameters:
        raise SettingsError(f"{arguments.name} keeps nothing in a work folder")
    result = query(build_session(), arguments.data_dir, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)
    return EXIT_OK


def _report_reconciliation(*reports: Tally | IngestReport | LoadReport) -> int:
    for report in reports:
        print(report)
    return EXIT_OK if all(report.tallied for report in reports) else EXIT_FINDINGS


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rowmill", description="Fill tables with synthetic rows."
    )
    parser.add_argument("--verbose", action="store_true", help="log each step")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    target_parser = argparse.ArgumentParser(add_help=False)
    target_parser.add_argument(
        "settings", help="a TOML or YAML file that names the target"
    )
    target_parser.add_argument(
        "--dry-run", action="store_true", help="change only a working copy"
    )

    def add_command(name, handler, *parents):
        subparser = commands.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    create = add_command("create", _create, target_parser)
    create.add_argument(
        "--id-type", choices=ID_TYPES, default="bigint", help="int has 32 bits"
    )
    add_command("state", _show_state, target_parser)

    load = add_command("load", _load, target_parser)
    load.add_argument("--rows", type=int, help="the batch size, instead of load.rows")
    load.add_argument(
        "--op-type", help="the label of the new rows, instead of load.op_type"
    )
    mode_group = load.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--goal", type=int, help="repeat until the target has this many rows"
    )
    mode_group.add_argument(
        "--token", help="land the batch once, however often this is run"
    )

    merge = add_command("merge", _merge, target_parser)
    merge.add_argument("data_dir", help="a folder that holds sent_rows.parquet")
    merge.add_argument(
        "--new-ids-only", action="store_true", help="replace no stored row"
    )

    add_command("ingest", _ingest, target_parser).add_argument(
        "folder", help="where the batch files are"
    )
    add_command("audit", _audit, target_parser)
    add_command("verify", _verify, target_parser)
    add_command("resume", _resume, target_parser)
    add_command("rollback", _rollback, target_parser)
    add_command("mend", _repair, target_parser)
    add_command("dedupe", _dedupe, target_parser)
    add_command("reassign", _reassign_ids, target_parser)
    outdated = add_command("outdated", _list_stale_paths, target_parser)
    outdated.add_argument(
        "--keep", type=int, default=1, help="how many of the latest to leave out"
    )
    add_command("list", _list_queries)

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data_dir", help="a folder of <table>.parquet")
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    query.add_argument(
        "--work-dir", help="where to keep the tables and checkpoints it writes"
    )
    return parser
