"""SparkSession setup for the CLI. All other code uses the caller's session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this encoding has statistics that allow predicate pushdown on op_time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # An isolated class loader slows compilation of generated code and is unneeded with one session.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "rowmill", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``conf`` overrides the defaults."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**DEFAULT_CONF, **(conf or {})}).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
