"""Tests that only race laps are shuffled when building the training table."""

from stintlab.plans import inputs
from stintlab.sources.tables import Tables
from tests.support import append_input_file, lap, session


def test_non_race_sessions_are_filtered_before_deduplication(spark, tmp_path):
    append_input_file(tmp_path, "race_sessions", [session(1), session(2, "Practice 1")])
    append_input_file(
        tmp_path, "laps", 2 * [lap(1, "A", 1, 90_000), lap(2, "A", 1, 90_000)]
    )
    laps = inputs.read_race_laps(Tables(spark, str(tmp_path)))
    assert [row.session_id for row in laps.collect()] == [1]
    plan = laps._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan.partition("Aggregate")[2]
