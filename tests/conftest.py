"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stintlab.operators.ordering import SLICE_ROWS_SETTING
from stintlab.session import session_builder
from stintlab.sources.schemas import SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import arrow_table, append_input_file, settings

# The tests run many small plans once each, so the optimizing JIT compiler would only add overhead.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("stintlab tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{JVM_OPTIONS} -XX:+ExitOnOutOfMemoryError",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(spark, data_root, tmp_path_factory) -> str:
    """Return a folder of the sf0.001 tables with handwritten edge-case rows appended."""
    folder = tmp_path_factory.mktemp("odd_data")
    for name in SCHEMAS:
        edge_cases = arrow_table(name, EDGE_CASE_ROWS.get(name, []))
        base_table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet").cast(
            edge_cases.schema
        )
        append_input_file(folder, name, pa.concat_tables([base_table, edge_cases]))
    return str(folder)


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice size so that small test groups take the large-group code path."""
    with settings(spark, {SLICE_ROWS_SETTING: "2"}):
        yield
