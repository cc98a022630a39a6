"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywood.session import build_session
from tests import awkward_tables

# Disabling the JVM's optimising (C2) compiler speeds up the thousands of tiny test jobs.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session with a large UTC offset to catch time-zone-dependent results."""
    os.environ.setdefault("SPARK_SUBMIT_OPTS", JVM_OPTIONS)
    session = build_session(
        "tallywood tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of generated tables at the smallest scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir):
    """Write small edge-case tables with missing values, ties, duplicates and adversarial text."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"), Path(sample_dir))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def frame(spark):
    """Return a factory for multi-partition DataFrames. Single-column rows may be scalars."""

    def make_df(schema, rows):
        struct_type = StructType.fromDDL(schema)
        records = [
            dict(zip(struct_type.names, r if isinstance(r, tuple) else (r,)))
            for r in rows
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
        )

    return make_df


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles are partitioned like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
