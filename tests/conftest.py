"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from rowmill.scale import joins
from rowmill.schema import ROW_SCHEMA
from rowmill.session import build_session
from rowmill.sources.files import FileTable
from tests import odd_tables
from tests.building import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        "rowmill-tests",
        {
            # Allow one retry per task, as needed when an executor is lost.
            "spark.master": "local[8,2]",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths: no auto-broadcast, no partition coalescing, salted keys."""
    monkeypatch.setattr(joins, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "HOT_PROBE_ROWS", 5)
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_conf):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def foreign_zone(spark):
    """Use a session time zone with daylight saving time and a fractional-hour UTC offset."""
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return odd_tables.build_tables()


@pytest.fixture(scope="session")
def odd_dir(spark, odd, tmp_path_factory):
    return odd_tables.write(odd, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, odd, tmp_path_factory):
    return odd_tables.write(dict.fromkeys(odd, []), tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(spark, tmp_path):
    """Return a Parquet target table that does not exist yet."""
    return FileTable(spark, str(tmp_path), "test", "rows", schema=ROW_SCHEMA)
