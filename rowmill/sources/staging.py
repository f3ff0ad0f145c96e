"""Read untyped batch files from a staging folder."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from rowmill.sources.scratch import materialize


def read_staged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's text files as ``file_name``, 1-based ``line_no`` and ``raw_line``.

    Spark reads large files in splits, each numbered independently. Line numbers are derived from
    per-split offsets, so only the splits need sorting, not the individual lines.
    """
    lines_df = materialize(
        spark.read.text(folder).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("raw_line"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = (
        lines_df.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(
            "file_name", "split", (cumulative_lines - col("last_place")).alias("offset")
        )
    )
    joined_df = lines_df.join(offsets_df, ["file_name", "split"])
    return joined_df.selectExpr("file_name", "place + offset AS line_no", "raw_line")
