"""Target table state: row count, max id and the starting id of the next load."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    collect_list,
    expr,
    posexplode,
    sort_array,
)

from rowmill.errors import NoIdsError
from rowmill.scale.running import with_running_totals

FIRST_ID = 1
PREVIEW_SIZE = 20

STATE_COLUMNS = ("count(*) AS row_count", "bigint(max(id)) AS max_id")
NEXT_ID_SQL = f"if(row_count = 0, {FIRST_ID}, max_id + 1) AS next_id"


@dataclass(frozen=True)
class TableState:
    """A snapshot of a target's row count and max id."""

    row_count: int
    max_id: int | None

    @property
    def next_id(self) -> int:
        """The starting id of the next load. Gaps below the max id are not reused."""
        if self.row_count == 0:
            return FIRST_ID
        if self.max_id is None:
            raise NoIdsError(
                f"the target has {self.row_count} rows, but no id to continue from"
            )
        return self.max_id + 1


def table_state(rows: DataFrame) -> TableState:
    """Read the row count and max id in one scan of the id column, so that they are consistent."""
    return TableState(*rows.selectExpr(*STATE_COLUMNS).first())


def query_state_via_view(rows: DataFrame, view_name: str) -> DataFrame:
    """Register a target as a temporary view and query its state through that view."""
    rows.createOrReplaceTempView(view_name)
    return rows.sparkSession.sql(
        f"SELECT *, {NEXT_ID_SQL} FROM (SELECT {', '.join(STATE_COLUMNS)} FROM IDENTIFIER(:view))",
        args={"view": view_name},
    )


def lowest_ids(rows: DataFrame, limit: int = PREVIEW_SIZE) -> DataFrame:
    """Return a deterministic preview of the ``limit`` lowest ids, with a 1-based ``place``."""
    preview = rows.select("id").orderBy(asc_nulls_last("id")).limit(limit)
    return (
        preview.agg(sort_array(collect_list("id")).alias("ids"))
        .select(posexplode("ids"))
        .selectExpr("pos + 1 AS place", "col AS id")
    )


def target_states(catalog: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the state and ``readiness`` of every target in the catalog.

    A target with rows but no ids is 'no_ids' and has no next id, since restarting at 1 could
    reuse ids that were lost.
    """
    target_stats = rows.groupBy("target_id").agg(*map(expr, STATE_COLUMNS))
    return (
        catalog.join(target_stats, "target_id", "left")
        .fillna({"row_count": 0})
        .selectExpr(
            "target_id",
            "dataset_name",
            "table_name",
            "row_count",
            "max_id",
            """CASE WHEN row_count = 0 THEN 'empty'
                    WHEN max_id IS NULL THEN 'no_ids'
                    ELSE 'ready' END AS readiness""",
            NEXT_ID_SQL,
        )
    )


def state_history(rows: DataFrame) -> DataFrame:
    """Reconstruct the target's state after each load from the op_time of its rows."""
    first_seen = (
        rows.dropna(subset="id").groupBy("id").agg(F.min("op_time").alias("op_time"))
    )
    load_stats = (
        rows.selectExpr("id", "op_time", "1 AS is_row", "0 AS is_new")
        .unionByName(first_seen.selectExpr("*", "0 AS is_row", "1 AS is_new"))
        .groupBy("op_time")
        .agg(
            F.sum("is_row").alias("rows_added"),
            F.sum("is_new").alias("new_ids"),
            F.max("id").alias("top_id"),
        )
    )
    return with_running_totals(
        load_stats,
        order=["op_time"],
        sums={"rows_before": "rows_added", "ids_before": "new_ids"},
        maxima={"top_before": "top_id"},
    ).selectExpr(
        "op_time",
        "rows_added",
        "new_ids",
        "rows_before + rows_added AS total_rows",
        "ids_before + new_ids AS total_ids",
        "greatest(top_before, top_id) AS max_id",
    )
