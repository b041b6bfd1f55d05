"""Tests that jobs with random, approximate or free-text output meet their stated guarantees."""

import numpy as np

from stintlab import cli
from stintlab.plans import datasets, decisions, evaluation, quality
from stintlab.plans.datasets_sql import DRY_TRAINING_LAPS_SQL, TRAINING_LAPS_SQL
from stintlab.plans.evaluation_sql import PREDICTION_ERRORS_SQL
from tests.support import run_sql


def assert_near_rank(estimate: float, values, share: float) -> None:
    values = np.asarray(values)
    tolerance = 0.005 * len(values) + 1
    assert estimate in values
    assert (values < estimate).sum() + 1 - tolerance <= share * len(values)
    assert share * len(values) <= (values <= estimate).sum() + tolerance


def run_sql_with_sessions(sql: str, data_dir: str):
    return run_sql(
        f"FROM ({sql}) JOIN race_sessions USING (session_id)", data_dir
    ).to_pandas()


def test_lap_time_quartiles_are_within_rank_tolerance(spark, odd_data):
    groups = run_sql_with_sessions(DRY_TRAINING_LAPS_SQL, odd_data).groupby(
        ["circuit", "compound"]
    )
    rows = quality.lap_time_quantiles(spark, odd_data).collect()
    assert len(rows) == len(groups)
    for row in rows:
        times = groups.get_group((row.circuit, row.compound)).lap_time_s
        assert (row.laps, row.min_s, row.max_s) == (
            len(times),
            times.min(),
            times.max(),
        )
        for estimate, quantile in (
            (row.q1_s, 0.25),
            (row.median_s, 0.5),
            (row.q3_s, 0.75),
        ):
            assert_near_rank(estimate, times, quantile)


def test_error_quantiles_are_within_rank_tolerance(spark, odd_data):
    errors = run_sql_with_sessions(PREDICTION_ERRORS_SQL, odd_data)
    rows = evaluation.prediction_error_quantiles(spark, odd_data).collect()
    assert len(rows) == errors.season.nunique() + 1
    for row in rows:
        subset = (
            errors if row.scope == "ALL" else errors[errors.season == int(row.scope)]
        )
        assert (row.predictions, row.max_ae) == (len(subset), subset.abs_error_s.max())
        for estimate, quantile in (
            (row.median_ae, 0.5),
            (row.p90_ae, 0.9),
            (row.p99_ae, 0.99),
        ):
            assert_near_rank(estimate, subset.abs_error_s, quantile)


def test_distinct_counts_are_within_five_percent(spark, odd_data):
    laps = run_sql_with_sessions("FROM laps", odd_data)
    rows = quality.approx_dataset_counts(spark, odd_data).collect()
    assert len(rows) == laps.season.nunique() + 1
    for row in rows:
        subset = laps if row.scope == "ALL" else laps[laps.season == int(row.scope)]
        assert row.delivered_rows == len(subset)
        for estimate, key_cols in (
            (row.drivers, ["driver"]),
            (row.stints, ["session_id", "driver", "stint"]),
            (row.laps, ["session_id", "driver", "lap_number"]),
        ):
            exact_count = len(subset[key_cols].dropna().drop_duplicates())
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_split_is_stratified_by_race_and_matches_cli_output(spark, odd_data, tmp_path):
    split_df = datasets.split_training_laps(spark, odd_data, test_share=0.3)
    laps = split_df.toPandas()
    assert len(laps) == len(run_sql(TRAINING_LAPS_SQL, odd_data))
    for _, race in laps.groupby("session_id"):
        assert set(race.session_rows) == {len(race)}
        assert abs((race.split == "test").sum() - 0.3 * len(race)) < 1

    result_path = str(tmp_path / "result")
    cli.main(
        [
            "split_training_laps",
            odd_data,
            "--test-share",
            "0.3",
            "--result",
            result_path,
        ]
    )
    assert sorted(spark.read.parquet(result_path).collect()) == sorted(
        split_df.collect()
    )


def test_explanation_includes_vote_and_rivals(spark, odd_data):
    rows = decisions.explain_strategy_votes(spark, odd_data).collect()
    texts = {row.state_id: row.advice for row in rows}
    assert texts[1].startswith("Stay out. The vote is 0 to stop and 2 to stay.")
    assert texts[2].startswith(
        "Pit now. The vote is 3 to stop and 0 to stay. Fit HARD tires."
    )
    assert (
        "FAR can be undercut until lap 10. BACK may undercut us on lap 9." in texts[2]
    )
    assert not [text for text in texts.values() if "null" in text]
