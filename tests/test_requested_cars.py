"""Tests that driver-pair requests compute wear and style from only the requested drivers' laps."""

from stintlab.plans.requests import read_driver_pair_laps
from stintlab.sources.tables import Tables
from tests.support import append_input_file, create_df, lap


def test_laps_are_filtered_to_requested_drivers_and_deduplicated(spark, tmp_path):
    laps = [
        lap(session_id, driver, 1, 90_000) for session_id in (1, 2) for driver in "ABC"
    ]
    append_input_file(tmp_path, "laps", [*laps, *laps, lap(1, "A", 2, 130_000)])
    schema = "session_id bigint, driver string, rival string"
    requests_df = create_df(
        spark, schema, (1, "A", "B"), (1, "B", "A"), (2, None, "C"), (None, "A", "B")
    )
    pair_laps = read_driver_pair_laps(
        Tables(spark, str(tmp_path)), requests_df, "rival"
    )
    assert sorted(row[:3] for row in pair_laps.collect()) == [
        (1, "A", 1),
        (1, "B", 1),
        (2, "C", 1),
    ]
