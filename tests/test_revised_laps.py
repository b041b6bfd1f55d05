"""Tests that a reload deduplicates laps only once, in the store's own shuffle."""

from stintlab.plans import store
from stintlab.sources.session_store import SessionStore
from tests.support import NOON, append_input_file, lap, record_writes, session


def test_reload_deduplicates_laps_once(spark, tmp_path, monkeypatch):
    revision_fields = {"revision_id": 1, "revised_at": NOON, "withdrawn": False}
    append_input_file(tmp_path, "race_sessions", [session(1)])
    append_input_file(tmp_path, "laps", 2 * [lap(1, "A", n, 90_000) for n in (1, 2)])
    append_input_file(
        tmp_path, "lap_revisions", 2 * [lap(1, "A", 2, 80_000, **revision_fields)]
    )
    append_input_file(tmp_path, "weather", [])
    write_plans = record_writes(monkeypatch)
    store_dir = str(tmp_path / "store")
    store.reload_revised_sessions(spark, str(tmp_path), store_dir)
    stored_df = (
        SessionStore(spark, store_dir).read("laps").select("lap_number", "lap_time_ms")
    )
    assert sorted(stored_df.collect()) == [(1, 90_000), (2, 80_000)]
    plan_lines = write_plans[f"{store_dir}/laps/version=1"].splitlines()
    grouping_keys = [
        line.partition("Aggregate [")[2].partition("]")[0] for line in plan_lines
    ]
    assert sum("lap_time_ms" in keys for keys in grouping_keys) == 1
