"""Admission control for queued loads under a maximum id."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rowmill.operators.allocation import IS_ALLOCATED, allocate_ranges
from rowmill.scale.joins import lookup_join
from rowmill.scale.running import with_rank
from rowmill.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def allocate_bounded_ranges(
    requests: DataFrame, states: DataFrame, max_id: int
) -> DataFrame:
    """Return the ``allocate_ranges`` allocations, with verdict 'overflow' for any past ``max_id``.

    An overflowing request consumes no ids, so later ones may still fit. Running totals resolve all
    requests up to a target's first overflow. The rest depend on each other, but the remaining
    capacity limits how many of each size can fit. Only those candidates are checked sequentially.
    """
    allocations = materialize(allocate_ranges(requests, states).filter(IS_ALLOCATED))
    over_limit = allocations.filter(col("end_id") > max_id + 1)
    capacity = (max_id + 1 - F.min("start_id")).alias("room")
    pending = lookup_join(
        over_limit, over_limit.groupBy("target_id").agg(capacity), ["target_id"]
    )
    admitted = (
        with_rank(pending, by=["target_id", "num_rows"], order=["start_id"])
        .filter("(rank + 1) * num_rows <= room")
        .repartition("target_id")
        .sortWithinPartitions("target_id", "start_id")
        .select("target_id", "request_id", "num_rows", "room")
        .mapInArrow(_admit_within_capacity, "request_id bigint, room bigint")
    )
    start_id = max_id + 1 - col("room")
    reallocated = over_limit.join(admitted, "request_id", "left").withColumns(
        {
            "verdict": expr("if(room IS NULL, 'overflow', verdict)"),
            "start_id": start_id,
            "end_id": start_id + col("num_rows"),
        }
    )
    return allocations.filter(col("end_id") <= max_id + 1).unionByName(
        reallocated.drop("room")
    )


def _admit_within_capacity(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the requests that fit, each with its target's remaining capacity before admission."""
    schema = pa.schema({"request_id": pa.int64(), "room": pa.int64()})
    target_id = capacity = None
    for batch in batches:
        admitted = []
        for request in batch.to_pylist():
            if request["target_id"] != target_id:
                target_id = request["target_id"]
                capacity = request["room"]
            if request["num_rows"] <= capacity:
                admitted.append({"request_id": request["request_id"], "room": capacity})
                capacity -= request["num_rows"]
        yield pa.RecordBatch.from_pylist(admitted, schema)
