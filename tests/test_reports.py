"""Tests that read back each job's side outputs and compare them with hand-computed values."""

import statistics

import pytest

from stintlab.plans import datasets, race_plans, styles
from tests.support import append_input_file, lap, session

# In the race, driver A pits after lap 8 and loses 21 s. Driver B never pits and has constant pace.
RACE_A = [90_000 + 100 * n for n in range(8)] + [90_000] * 8
RACE_A[7:9] = [RACE_A[6] + 6_000, RACE_A[9] + 15_000]
RACE_B = [91_000] * 16


@pytest.fixture(scope="module")
def weekend(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("weekend")
    medium, hard = (
        {"compound": name, "track_status": "1"} for name in ("MEDIUM", "HARD")
    )
    laps = [
        lap(1, "A", n, time, **medium) for n, time in enumerate(RACE_A[:8], start=1)
    ]
    laps[-1] |= {"pit_in_ms": 1, "is_accurate": False}
    laps += [
        lap(1, "A", n, time, stint=2, **hard)
        for n, time in enumerate(RACE_A[8:], start=9)
    ]
    laps += [lap(1, "B", n, time, **medium) for n, time in enumerate(RACE_B, start=1)]
    laps += [lap(2, "A", n, 92_000 + 100 * n, **medium) for n in range(1, 10)]
    append_input_file(data_dir, "laps", laps)
    race = session(1) | {"scheduled_laps": 16}
    append_input_file(data_dir, "race_sessions", [race, session(2, "Practice 1")])
    append_input_file(data_dir, "weather", [])
    pairs = [(1, "B", "A"), (1, "A", None), (1, "Z", "A"), (2, "A", None)]
    columns = ("session_id", "driver", "other_driver")
    requests = [
        dict(zip(columns, pair), request_id=n, kind="compare")
        for n, pair in enumerate(pairs)
    ]
    append_input_file(data_dir, "view_requests", requests)
    return str(data_dir)


def test_pit_loss_is_in_and_out_laps_minus_adjacent_laps(spark, weekend, tmp_path):
    summary_df = race_plans.measure_pit_loss(spark, weekend, str(tmp_path))
    assert summary_df.collect() == [("Test Ring", 1, 1, 1, 21.0, 21.0, None, 1)]
    stops = spark.read.parquet(str(tmp_path / "stops"))
    assert stops.select("driver", "lap_number", "loss_s").collect() == [("A", 8, 21.0)]


def test_plan_report_counts_drivers_by_pit_lap_error(spark, weekend, tmp_path):
    # Mediums degrade by 0.18 s per lap and hards by 0.08 s, so the optimal stop is after lap 5.
    race_plans.plan_one_stop_races(spark, weekend, str(tmp_path))
    [row] = spark.read.json(str(tmp_path / "report")).collect()
    assert row.asDict() == {"error_laps": 5 - 8, "drivers": 1}


def test_wear_curve_fits_source_driver_better_than_constant_pace_driver(spark, weekend):
    source, other = (
        race_plans.validate_wear_transfer(spark, weekend).sort("driver").collect()
    )
    assert (source.laps, source.verdict) == (
        7,
        "robust",
    ) and source.rmse_s == pytest.approx(0, abs=1e-6)
    assert other.rmse_s == pytest.approx(0.1 * statistics.pstdev(range(16)))
    assert other.verdict == "acceptable"


def test_style_comparison_export_includes_metrics_for_both_drivers(
    spark, weekend, tmp_path
):
    rows = (
        styles.style_vs_baseline(spark, weekend, str(tmp_path))
        .sort("request_id")
        .collect()
    )
    assert [row.status for row in rows] == [
        "ok",
        "ok",
        "no_driver_data",
        "no_baseline_data",
    ]
    # A averages 91.481 s. Stint 1 degrades by 6.4 s over six clean laps; stint 2 does not degrade.
    assert rows[0][2:5] == ("A", -0.481, -0.5333) and rows[1][2:5] == (
        "B",
        0.481,
        0.5333,
    )
    assert rows[1][6:13] == (
        -8,
        53,
        "earlier",
        11,
        13.05,
        "Conservative style wins",
        35.05,
    )
    assert set(rows[2][2:] + rows[3][2:]) == {None}
    [written] = (
        spark.read.json(str(tmp_path / "comparisons"))
        .filter("request_id = 1")
        .collect()
    )
    assert (written.own.avg_pace, written.other.avg_pace) == (91.481, 91)


def test_training_reports_count_laps_and_labels(spark, weekend, tmp_path):
    datasets.collect_training_laps(spark, weekend, str(tmp_path))
    report = spark.read.json(str(tmp_path / "report")).collect()
    counts = {row.race or row.compound: row.laps for row in report}
    assert counts == {"2024_Tëst_Trophy": 32, "MEDIUM": 24, "HARD": 8}

    # Laps 6 to 13 of both cars are training examples; A's laps 6 to 8 precede its pit stop.
    datasets.build_pit_features(spark, weekend, str(tmp_path))
    report = spark.read.json(str(tmp_path / "report")).collect()
    label_counts = sorted((row.pit_samples, row.stay_samples) for row in report)
    assert label_counts == [(0, 5), (3, 8), (3, 13)]


def test_saved_scaling_parameters_invert_z_scores(spark, weekend, tmp_path):
    rows = datasets.standardized_features(spark, weekend, str(tmp_path)).collect()
    [scale] = (
        spark.read.json(str(tmp_path / "scaling"))
        .filter("feature = 'lap_number'")
        .collect()
    )
    lap_numbers = [row.lap_number for row in rows]
    assert scale.deviation == pytest.approx(statistics.pstdev(lap_numbers))
    assert [row.z_lap * scale.deviation + scale.mean for row in rows] == pytest.approx(
        lap_numbers
    )
