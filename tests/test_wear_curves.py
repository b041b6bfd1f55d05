"""Check gaps to the car ahead against brute force, and wear curves against NumPy least squares."""

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from stintlab.operators.runs import RUN_KEY
from stintlab.operators.traffic import with_gap_ahead
from stintlab.operators.wear_curves import GROWTH_RATES, _fit_exponentials
from stintlab.plans.runs import select_wear_curves
from stintlab.plans.runs_sql import LONG_RUN_LAPS_SQL
from tests.support import append_input_file, create_df, lap, run_sql, session

PRACTICE_RUNS_SQL = f"""
SELECT session_id, driver, start_lap, list(clean_s ORDER BY stint_lap) AS times
FROM ({LONG_RUN_LAPS_SQL}) JOIN race_sessions USING (session_id)
WHERE session_name IN ('Practice 2', 'Practice 3') GROUP BY ALL
"""


def least_squares(x, y, *terms) -> tuple[float, float, list[float]]:
    """Fit y to an intercept and the given terms; return R-squared, mean slope and coefficients."""
    design = np.column_stack([np.ones(len(x)), *terms])
    scale = np.abs(design).max(axis=0)
    coeffs = np.linalg.lstsq(design / scale, y)[0] / scale
    y_pred = design @ coeffs
    return (
        1 - np.var(y - y_pred) / np.var(y),
        (y_pred[-1] - y_pred[0]) / (x[-1] - x[0]),
        list(coeffs),
    )


def reference_wear_curve(lap_times: list[float | None]) -> list:
    x = np.array(
        [i for i in range(3, len(lap_times) - 2) if lap_times[i] is not None], float
    )
    y = np.array([lap_times[int(i)] for i in x])
    fits = {}
    if len(x) >= 3 and len(set(y)) > 1:
        r2, slope, coeffs = least_squares(x, y, x)
        fits["linear"] = r2, slope, [*coeffs, 0]
    if len(x) >= 4 and len(set(y)) > 1:
        fits["quadratic"] = least_squares(x, y, x, x * x)
        fits_by_rate = {
            rate: least_squares(x, y, np.exp(rate * x)) for rate in GROWTH_RATES
        }
        best_r2 = max(r2 for r2, *_ in fits_by_rate.values())
        rate = min(
            rate for rate, (r2, *_) in fits_by_rate.items() if r2 >= best_r2 - 1e-9
        )
        fits["exponential"] = *fits_by_rate[rate][:2], [*fits_by_rate[rate][2], rate]
    r2_scores = [
        fits.get(form, [None])[0] for form in ("linear", "quadratic", "exponential")
    ]
    r2_thresholds = [("linear", 0.7), ("quadratic", 0.7), ("exponential", 0.75)]
    for form, threshold in [*r2_thresholds, ("linear", 0.6), ("quadratic", 0.6)]:
        if form in fits and fits[form][0] > threshold:
            return [
                len(x),
                *r2_scores,
                form,
                threshold == 0.6,
                fits[form][1],
                *fits[form][2],
            ]
    return [len(x), *r2_scores, "fallback", False, 0.08, None, None, None]


def test_wear_curves_match_least_squares_for_each_run(spark, odd_data, tmp_path):
    for table_name in ("laps", "race_sessions"):
        append_input_file(
            tmp_path, table_name, pq.read_table(f"{odd_data}/{table_name}.parquet")
        )
    rng = random.Random(1)
    wear_profiles = [
        [rng.randint(0, 400) + 25 * n for n in range(8 + car % 12)] for car in range(60)
    ]
    wear_profiles += [
        [int(3000 * 2.5 ** (n - 27)) for n in range(30)],
        [0] * 12,
        list(range(400)),
    ]
    synthetic_laps = [
        lap(77, f"C{car}", n + 1, 90_000 + wear_ms - 80 * n, compound="HARD")
        | {"clock_ms": 90_000 * n + rng.randrange(900_000)}
        for car, profile in enumerate(wear_profiles)
        for n, wear_ms in enumerate(profile)
    ]
    append_input_file(tmp_path, "laps", synthetic_laps * 2)
    append_input_file(tmp_path, "race_sessions", [session(77, "Practice 2")])

    result_df = select_wear_curves(spark, str(tmp_path), str(tmp_path / "out"))
    written_rows = spark.read.parquet(str(tmp_path / "out" / "curves")).collect()
    runs = [
        list(run.values()) for run in run_sql(PRACTICE_RUNS_SQL, tmp_path).to_pylist()
    ]
    expected = {tuple(key): reference_wear_curve(lap_times) for *key, lap_times in runs}
    assert sorted(result_df.collect()) == sorted(row[:-3] for row in written_rows)
    assert sorted(row[:3] for row in written_rows) == sorted(expected)
    for row in written_rows:
        for actual, reference in zip(row[4:], expected[row[:3]], strict=True):
            assert actual == reference or math.isclose(
                actual, reference, rel_tol=1e-7, abs_tol=1e-9
            ), row
    assert len({(row.form, row.marginal) for row in written_rows}) == 6


def test_gap_ahead_matches_brute_force_search(spark):
    rng = random.Random(2)
    boundary_times = [
        bucket * 2**16 + 500 * step for bucket in range(-9, 9) for step in range(-5, 5)
    ]
    rows = [
        (
            rng.randint(1, 2),
            rng.choice("AAAB"),
            lap_number,
            rng.choice([None, *boundary_times]),
        )
        for lap_number in range(400)
    ]
    laps_df = create_df(
        spark,
        "session_id bigint, driver string, lap_number int, clock_ms bigint",
        *rows,
    )
    actual = {
        row.lap_number: row.gap_ahead_ms
        for row in with_gap_ahead(laps_df, laps_df).collect()
    }
    timed_rows = [row for row in rows if row[3] is not None]
    expected = dict.fromkeys(range(400))
    for session_id, driver, lap_number, clock_ms in timed_rows:
        gaps = [
            clock_ms - other_ms
            for sid, other_driver, _, other_ms in timed_rows
            if sid == session_id and other_driver != driver
        ]
        expected[lap_number] = min(
            (gap for gap in gaps if 0 <= gap <= 1500), default=None
        )
    assert actual == expected and set(actual.values()) == {None, 0, 500, 1000, 1500}


def test_exponential_fit_finds_best_rate_without_exploding_laps(spark):
    points_df = spark.range(20).selectExpr(
        *(f"id div 10 AS {name}" for name in RUN_KEY),
        *("id % 10 AS stint_lap", "0 AS first_x", "9 AS last_x"),
        "90000 + 500 * exp(if(id < 10, 0.37D, -0.2D) * stint_lap) AS y",
    )
    fits_df = _fit_exponentials(points_df)
    assert "explode" not in fits_df._jdf.queryExecution().optimizedPlan().toString()
    curves = np.array(sorted(row.exponential[:4] for row in fits_df.collect()))
    assert curves == pytest.approx(np.array([[-0.2, 0.5, 90, 1], [0.37, 0.5, 90, 1]]))
