"""Build DataFrames from in-memory records, such as job reports."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def from_records(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation from records, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*records, strict=True)) or [[] for _ in struct_type.names]
    return spark.createDataFrame(
        pa.table(columns, names=struct_type.names), struct_type
    )
