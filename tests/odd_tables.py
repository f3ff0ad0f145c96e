"""Build a small dataset of edge-case rows.

All values, including the corrupted strings, are synthetic test data.
"""

import random
from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowmill.functions.clock import format_timestamp
from rowmill.schema import FLOAT_COLUMNS, TABLE_SCHEMAS, VALUE_COLUMNS
from tests.building import Request, at, row, run

SCHEMAS = {
    **TABLE_SCHEMAS,
    "orders": "o_orderkey bigint, o_orderstatus string, o_orderdate timestamp_ntz",
    "part": "p_partkey bigint, p_size int",
    "events": "event_id bigint, ts timestamp_ntz",
}
FILES_PER_TABLE = 3

EDGE_CASE_FLOATS = [None, nan, inf, -inf, -0.0, 0.0, -1.0, 2.5, 1e-40, 1e6]
EDGE_CASE_SIZES = [None, -2, 0, 1, 38, 39, 40, 2**31 - 1]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "NULL",
        "null",
        "\\N",
        '"',
        '""',
        "a,b",
        " x ",
        "\\",
        '\\"',
        "#note",
    ),
    *("two\nlines", "cr\rlf\r\n", "tab\t", "nul\0", "é", "é", "￿", "😀", "﻿bom"),
    *("a" * 50 + "\n", "a" * 49 + "é", "A" * 50, "a" * 50, "x" * 20_000),
]
LABELS = ["insert", "INSERT", "insert ", "", "prüfung"]
EDGE_CASE_TIMESTAMPS = [
    *("", "2024-03-10 02:30:00", "31/02/2024 10:00:00.00", "29/02/2024 23:59:59.59"),
    *("29/02/2023 10:00:00.00", "01/03/2024 24:00:00.00", "01/03/2024 10:00:60.60"),
    *("01/03/2024 10:00:01.02", "1/3/2024 10:00:01.01", "01/03/2024 10:00:01.01\n"),
    *(" 01/03/2024 10:00:01.01", "０1/03/2024 10:00:01.01", "01/01/0000 00:00:00.00"),
    *("10/03/2024 02:30:00.00", "00/00/2024 00:00:00.00", "31/12/1969 23:59:59.59"),
]
EDGE_CASE_IDS = [
    "",
    "+7",
    "-0",
    "007",
    "0" * 30 + "1",
    "2147483647",
    "2147483648",
    "-2147483648",
]
EDGE_CASE_IDS += [
    "-2147483649",
    "9" * 30,
    "1.0",
    "1e3",
    " 1",
    "1 ",
    "1\n",
    "１２",
    "+",
    "id",
]
EDGE_CASE_NUMBERS = [
    "",
    "1.",
    ".5",
    "1e",
    "+7",
    "-0.0",
    "2E-2",
    "1e39",
    "-1e39",
    "3.4028235e38",
    "1e-99",
]
EDGE_CASE_NUMBERS += [
    "NaN",
    "Infinity",
    "1f",
    "1d",
    "0x1p3",
    " 1",
    "1\n",
    "−4",
    "00.50",
]


def build_tables() -> dict[str, list[tuple]]:
    """Return the generated rows for each table, keyed by table name."""
    rng = random.Random(7)
    loaded_rows, runs = _make_large_target(rng)
    catalog, target_rows, requests = _make_small_targets(rng)
    return {
        "loaded_rows": loaded_rows,
        "load_runs": runs,
        "sent_rows": _make_sent_rows(rng, loaded_rows),
        "staged_lines": _make_staged_lines(),
        "target_tables": catalog,
        "target_rows": target_rows,
        "load_requests": requests,
        "seeded_rows": loaded_rows,
        "seeded_runs": [logged_run[:5] for logged_run in runs],
        "orders": [
            (key, rng.choice(["F", None]), datetime(2024, 3, 10, 2, 30))
            for key in (*range(-3, 60), 2**31, 2**32, 2**53 + 1, 2**63 - 1)
        ],
        "part": [(key, rng.choice(EDGE_CASE_SIZES)) for key in range(80)],
        "events": [
            (1, None),
            (2, datetime(2024, 3, 10, 2, 30, 7, 999_999)),
            (2, datetime(2024, 3, 10, 2, 30, 7, 999_999)),
            (3, datetime(1969, 12, 31, 23, 59, 59, 500_000)),
            (4, datetime(2024, 12, 31, 23, 59, 59)),
        ],
    }


def write(tables: dict[str, list[tuple]], data_dir: Path) -> str:
    """Write each table as a directory of Parquet files, distributing rows round-robin."""
    for name, rows in tables.items():
        for file_index in range(FILES_PER_TABLE):
            write_file(data_dir, name, rows[file_index::FILES_PER_TABLE])
    return str(data_dir)


def write_file(data_dir: Path, name: str, rows: list[tuple]) -> None:
    """Append one Parquet file to the named table in the data directory."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=True)) for r in rows], schema
    )
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file, then rename it so a running stream never reads a partial file.
    pq.write_table(table, table_dir / f"_{name}")
    (table_dir / f"_{name}").rename(table_dir / name)


def get_next_ids(tables: dict[str, list[tuple]]) -> dict[int, int]:
    """Return the next row ID for each target, skipping non-empty targets with only null IDs."""
    next_ids = {}
    for target_id, *_ in tables["target_tables"]:
        ids = [
            row_id
            for row_target_id, row_id, *_ in tables["target_rows"]
            if row_target_id == target_id
        ]
        non_null_ids = [row_id for row_id in ids if row_id is not None]
        if non_null_ids or not ids:
            next_ids[target_id] = max(non_null_ids, default=0) + 1
    return next_ids


def _mutate_row(rng: random.Random, record, probability: float = 0.25):
    if rng.random() >= probability:
        return record
    column = rng.choice([*VALUE_COLUMNS, "op_type"])
    values = (
        EDGE_CASE_FLOATS
        if column in FLOAT_COLUMNS
        else LABELS if column == "op_type" else EDGE_CASE_TEXTS
    )
    return record._replace(**{column: rng.choice(values)})


def _make_large_target(rng: random.Random) -> tuple[list, list]:
    bulk_time = at()
    loads = [
        (3, 700, bulk_time),
        (703, 1400, bulk_time),
        (650, 100, bulk_time),
        (650, 100, bulk_time),
        (660, 1, bulk_time),
    ]
    loads += [(2200 + 8 * k, 10, at(90 * k, rng.randrange(3) + 1)) for k in range(40)]
    loads += [
        (rng.randrange(2600, 3200), rng.randint(1, 70), at(33.3 * k)) for k in range(40)
    ]
    loads += [(-70, 68, at(5)), (-1030, 40, at(744, -1))]
    loads += [(2**31 - 5, 10, at(6)), (2**40, 70, at(7))]

    loaded_rows, runs = [], []
    for start, size, op_time in loads:
        for row_id in range(start, start + size):
            copies = rng.choices([0, 1, 2], [4, 90, 6])[0]
            loaded_rows += [_mutate_row(rng, row(row_id, op_time, size))] * copies
        if op_time == bulk_time or rng.random() < 0.85:
            runs.append((start, size, op_time))
    loaded_rows += [row(2700, at(8))] * 700 + [
        _mutate_row(rng, row(40, bulk_time), 0.9) for _ in range(300)
    ]
    loaded_rows += [row(row_id, at(9)) for row_id in (9000, 9002)] + [row(9001, at(10))]
    runs += [
        (None, 5, bulk_time),
        (5, None, bulk_time),
        (5, 0, bulk_time),
        (5, -3, bulk_time),
        (3190, 30, None),
    ]
    rng.shuffle(runs)

    run_log = [
        _make_logged_run(rng, run_id, *run_spec)
        for run_id, run_spec in enumerate(runs, start=-3)
    ]
    run_log.append(run(900, 8000, 300_000_000, at(9)))
    run_log += [run(k, 3300 + k % 7, 70, at(k), finished_text=None) for k in (907, 903)]
    return loaded_rows, run_log


def _make_logged_run(rng: random.Random, run_id: int, start, size, op_time):
    started_at = at(rng.uniform(0, 100))
    valid_timestamps = [
        format_timestamp(started_at),
        format_timestamp(at(rng.uniform(0, 120))),
    ]
    return run(
        run_id,
        start,
        size,
        op_time,
        op_type=rng.choice(LABELS),
        rows_after=rng.choice([None, 0, size, 10**12]),
        executors=rng.choice([None, 0, 1, 2, 8]),
        started_text=rng.choice(
            [valid_timestamps[0], rng.choice(EDGE_CASE_TIMESTAMPS)]
        ),
        finished_text=rng.choice(
            [None, *valid_timestamps, rng.choice(EDGE_CASE_TIMESTAMPS)]
        ),
        elapsed_seconds=rng.choice([None, nan, inf, 0.0, 1e-9, 12.0, 30.0, 45.0, 1e9]),
    )


def _make_sent_rows(rng: random.Random, loaded_rows: list) -> list[tuple]:
    sent_rows = [_mutate_row(rng, record) for record in rng.sample(loaded_rows, 900)]
    sent_rows += [
        record._replace(op_time=at(rng.choice([-1, 9000])))
        for record in sent_rows[:150]
    ]
    sent_rows += [
        _mutate_row(rng, row(rng.randrange(5000, 5060), at(1)), 0.6) for _ in range(200)
    ]
    sent_rows += sent_rows[::9]
    rng.shuffle(sent_rows)
    delays = [
        None,
        at(0) - at(),
        at(1) - at(),
        at(1, 1) - at(),
        at(700) - at(),
        at(-2) - at(),
    ]
    arrival_times = [
        None if (delay := rng.choice(delays)) is None else record.op_time + delay
        for record in sent_rows
    ]
    return [
        (send_id, *sent_rows[send_id], arrival_times[send_id])
        for send_id in range(len(sent_rows))
    ]


def _make_staged_lines() -> list[tuple]:
    lines = [
        None,
        "",
        ",,,,,,",
        "1,,,,,,",
        "1,2,3,4,a,b",
        "1,2,3,4,a,b,c,",
        '1,2,3,4,"a,b",c,d',
    ]
    lines += ['1,2,3,4," a ,\t,NULL'] * 2 + [
        "x,bad,3,4,a,b,c",
        "9999999999,bad,3,4,a,b,c",
    ]
    lines += [f"{text},1,2,3,a,b,c" for text in EDGE_CASE_IDS]
    for text in EDGE_CASE_NUMBERS:
        lines += [f"1,{text},2,3,a,b,c", f"1,,{text},,a,b,c", f"1,2,,{text},a,b,c"]
    return [
        (index, f"{index % 3}.csv", index // 3 + 1, line)
        for index, line in enumerate(lines)
    ]


def _make_small_targets(rng: random.Random) -> tuple[list, list, list]:
    ids_by_target = {
        1: [*range(1, 400), *range(530, 640), *[None] * 150, *[7] * 60],
        2: list(range(1, 130)),
        3: [None] * 5,
        4: [-70, -65, -64, -3],
        5: [0, 1, 2],
        6: [2**31 - 40],
        7: [2**24 - 2, 2**24],
        8: [2**31 + 5, 1],
        9: [1, 1, 3],
        99: [1, None, 2],
    }
    rows = []
    for target_id, ids in ids_by_target.items():
        for row_id in ids:
            op_time = rng.choice([None, at(24, -1), at(24), at(24 * rng.randrange(60))])
            record = _mutate_row(rng, row(row_id or 1), 0.5)._replace(
                id=row_id, op_time=op_time
            )
            rows.append(
                (target_id, *record._replace(op_type=rng.choice([None, *LABELS])))
            )
    catalog = [
        (target_id, rng.choice(["a", "A"]), f"表_{target_id}", None)
        for target_id in range(1, 13)
    ]
    requests = [
        Request(
            request_id,
            rng.choice([*[1] * 8, *range(2, 11), None, 77, 99]),
            rng.choice([None, -4, 0, 1, 2, 7, 7, 30]),
            rng.choice([None, *LABELS]),
            rng.choice([None, at(), at(rng.randrange(40))]),
        )
        for request_id in rng.sample(range(1000), 200)
    ]
    requests += [
        Request(1000, 2, 2500, "large", at(3)),
        Request(1001, 11, -4, "negative", at()),
    ]
    return catalog, rows, requests + requests[::7]
