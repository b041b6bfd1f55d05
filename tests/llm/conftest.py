"""Shared fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from stintlab.llm.tables import BROADCAST_ROWS_SETTING
from tests.support import settings


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so that every lookup table is treated as large."""
    thresholds = {
        BROADCAST_ROWS_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, thresholds):
        yield
