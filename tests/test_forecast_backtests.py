"""Tests for stint forecast backtests against a reference loop over each car's laps."""

import pandas as pd
import pytest
from stintlab.operators.forecast_backtests import build_stint_requests
from stintlab.plans.datasets_sql import CODED_LAPS_SQL, ORDERED_SPLIT_SQL
from tests.support import create_df

SPLIT_LAPS_SQL = f"""
SELECT * FROM ({CODED_LAPS_SQL})
LEFT JOIN ({ORDERED_SPLIT_SQL}) USING (session_id, driver, lap_number) ORDER BY lap_number
"""


def test_only_stints_with_ten_prior_laps_are_backtested(spark):
    stints = [1] * 9 + [2, 2, None] + [3] * 30 + [4]
    rows = [
        (1, "A", n, stint, 80.0 + n) for n, stint in enumerate(stints, 1) if n != 13
    ]
    schema = (
        "session_id bigint, driver string, lap_number int, stint int, lap_time_s double"
    )
    laps = create_df(spark, schema, *rows)
    requests_df = build_stint_requests(laps)[
        "stint", "current_lap", "horizon", "baseline_s"
    ]
    assert sorted(requests_df.collect()) == [(3, 14, 20, 92.0), (4, 43, 1, 122.0)]
    assert build_stint_requests(laps.limit(0)).collect() == []
