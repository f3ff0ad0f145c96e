"""Schemas for target tables and their auxiliary tables."""

FLOAT_COLUMNS = ("clustered", "scattered", "randomised")
TEXT_COLUMNS = ("random_string", "small_vc", "padding")
VALUE_COLUMNS = (*FLOAT_COLUMNS, *TEXT_COLUMNS)
ROW_COLUMNS = ("id", *VALUE_COLUMNS, "op_type", "op_time")

ROW_SCHEMA = (
    "id bigint, clustered float, scattered float, randomised float, "
    "random_string string, small_vc string, padding string, op_type string, op_time timestamp"
)

TABLE_SCHEMAS = {
    # A large target table. id, op_type and op_time are never null; op_time identifies the load.
    "loaded_rows": ROW_SCHEMA,
    # Run log for loaded_rows, one row per run_id. A run reserves num_rows IDs starting at start_id
    # and tags its rows with op_time. Interrupted runs have a null finished_text.
    "load_runs": (
        "run_id bigint, start_id bigint, num_rows int, op_type string, op_time timestamp, "
        "rows_before bigint, rows_after bigint, executors int, "
        "started_text string, finished_text string, elapsed_seconds double"
    ),
    # Rows sent to the loaded_rows writer, one per send_id, with their arrival times.
    "sent_rows": f"send_id bigint, {ROW_SCHEMA}, arrived_at timestamp",
    # Raw lines from untyped batch files: an id and six values, comma-separated and unquoted.
    "staged_lines": "line_id bigint, file_name string, line_no int, raw_line string",
    # Catalog of many smaller target tables, one row per target_id.
    "target_tables": (
        "target_id bigint, dataset_name string, table_name string, created_at timestamp"
    ),
    # Rows of those targets. Each has its own ID sequence; all columns but target_id are nullable.
    "target_rows": f"target_id bigint, {ROW_SCHEMA}",
    # Load request queue for those targets. Redelivered requests are exact duplicates.
    "load_requests": (
        "request_id bigint, target_id bigint, num_rows int, op_type string, requested_at timestamp"
    ),
    # A second large target table, generated with seeded random values, and its run log.
    "seeded_rows": ROW_SCHEMA,
    "seeded_runs": (
        "run_id bigint, start_id bigint, num_rows int, op_type string, op_time timestamp"
    ),
}
