"""Tests that pit request evidence is computed in partitions of bounded size."""

from stintlab.plans.requests import build_pit_evidence
from stintlab.sources import tables
from tests.support import NOON, append_input_file, lap


def test_partition_count_scales_with_laps_input_size(spark, tmp_path, monkeypatch):
    car = {"request_id": 1, "session_id": 1, "driver": "A", "requested_at": NOON}
    tire = {
        "current_compound": "SOFT",
        "tire_age": 4,
        "track_temp": 30.0,
        "air_temp": 20.0,
    }
    append_input_file(
        tmp_path, "pit_requests", [car | tire | {"current_lap": 4, "total_laps": 50}]
    )
    append_input_file(
        tmp_path, "laps", [lap(1, "A", n, 90_000 + n) for n in range(1, 6)] * 2
    )
    [file_size] = (
        file.stat().st_size for file in (tmp_path / "laps.parquet").iterdir()
    )
    bytes_per_task = file_size // (spark.sparkContext.defaultParallelism + 3)
    monkeypatch.setattr(tables, "TASK_FILE_BYTES", bytes_per_task)

    evidence = build_pit_evidence(tables.Tables(spark, str(tmp_path)))
    assert [row.earlier_laps_ms for row in evidence.collect()] == [
        [90_001, 90_002, 90_003]
    ]
    plan = evidence._jdf.queryExecution().executedPlan().toString()
    assert f", {file_size // bytes_per_task}), REPARTITION_BY_NUM" in plan
