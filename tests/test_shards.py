"""Tests that laps repartitioned by shard are processed and stored without another shuffle."""

import pyarrow.parquet as pq

from stintlab.operators.pace import with_pace_features
from stintlab.plans import store
from stintlab.sources import versioned
from tests.support import append_input_file, lap, record_writes, session


def test_large_session_is_sharded_and_small_session_writes_one_file(
    spark, tmp_path, monkeypatch
):
    skewed_laps = [
        lap(1, str(driver), n, 90_000 + n) for driver in range(100) for n in (1, 2, 3)
    ]
    append_input_file(tmp_path, "laps", 2 * skewed_laps + [lap(500, "A", 1, 90_000)])
    append_input_file(tmp_path, "race_sessions", [session(1), session(500)])
    append_input_file(tmp_path, "weather", [])
    monkeypatch.setattr(versioned, "MAX_SHARD_ROWS", 160)
    write_plans = record_writes(monkeypatch)
    laps_dir = tmp_path / "store" / "laps" / "version=0"
    catalog_df = store.process_sessions(spark, str(tmp_path), str(tmp_path / "store"))
    assert sorted(catalog_df.select("total_laps", "stints").collect()) == [
        (1, 0),
        (300, 100),
    ]
    assert "Rebalance" not in write_plans[str(laps_dir)]
    row_counts = [
        pq.read_metadata(file).num_rows for file in laps_dir.glob("bucket=0/*.parquet")
    ]
    assert len(row_counts) == 4 and max(row_counts) < 120
    assert len(list(laps_dir.glob("bucket=3/*.parquet"))) == 1


def test_sharded_pace_features_match_unsharded_with_one_shuffle(spark):
    laps_df = spark.range(60).selectExpr(
        *(
            "id % 2 * 200 AS session_id",
            "string(id % 3) AS driver",
            "int(id) AS lap_number",
        ),
        *("90000 + id * id AS lap_time_ms", "int(id / 40) AS stint"),
    )
    pace_df = with_pace_features(
        versioned.repartition_by_shard(laps_df, laps_df).distinct(),
        versioned.SHARD_COLUMNS,
    )
    assert (
        pace_df._jdf.queryExecution().executedPlan().toString().count("- Exchange") == 1
    )
    assert sorted(pace_df.drop("shard").collect()) == sorted(
        with_pace_features(laps_df).collect()
    )
