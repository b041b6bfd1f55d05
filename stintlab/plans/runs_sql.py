"""DuckDB SQL reference queries for the long-run jobs."""

from stintlab.plans.pace_sql import DISTINCT_LAPS_SQL
from stintlab.plans.stints_sql import PIT_STOPS_SQL

RUN_LAPS_SQL = f"""
WITH islands AS (
    SELECT *, lap_number - row_number()
                  OVER (PARTITION BY session_id, driver, stint, compound ORDER BY lap_number)
                  AS island
    FROM ({DISTINCT_LAPS_SQL}) WHERE is_accurate AND stint IS NOT NULL AND compound IS NOT NULL),
started AS (
    SELECT *, min(lap_number) OVER (PARTITION BY session_id, driver, stint, compound, island)
                  AS start_lap
    FROM islands)
SELECT *, lap_number - start_lap AS stint_lap, (lap_time_ms + 80 * stint_lap) / 1000 AS corrected_s
FROM started
"""

RUN_REGRESSIONS_SQL = f"""
SELECT session_id, driver, start_lap, stint, compound, max(lap_number) AS end_lap,
       count(*) AS laps, count(corrected_s) AS timed_laps,
       if(timed_laps >= 3, regr_intercept(corrected_s, stint_lap), NULL) AS intercept,
       if(timed_laps >= 3, regr_slope(corrected_s, stint_lap), NULL) AS slope,
       if(timed_laps >= 3 AND count(DISTINCT corrected_s) > 1,
          corr(corrected_s, stint_lap) ** 2, NULL) AS r2
FROM ({RUN_LAPS_SQL}) GROUP BY session_id, driver, start_lap, stint, compound
"""

LONGEST_RUNS_SQL = f"""
SELECT * FROM ({RUN_REGRESSIONS_SQL})
QUALIFY row_number()
    OVER (PARTITION BY session_id, driver ORDER BY laps DESC, stint, compound, start_lap) = 1
"""

_BREAKEVEN_LAP_SQL = (
    "[k FOR k IN range(41) IF slope * k * (k + 1) / 2 >= 22 - 1e-9][1]::INT"
)

CONSECUTIVE_RUNS_SQL = f"""
SELECT session_id, driver, start_lap, stint, compound, end_lap, laps FROM ({RUN_REGRESSIONS_SQL})
"""

LONGEST_RUN_LAPS_SQL = f"""
SELECT session_id, driver, lap_number, stint, compound, stint_lap,
       1.6::DOUBLE * stint_lap AS fuel_used_kg, lap_time_ms / 1000 AS lap_time_s, corrected_s
FROM ({RUN_LAPS_SQL}) SEMI JOIN ({LONGEST_RUNS_SQL}) USING (session_id, driver, start_lap)
"""

DEGRADATION_FITS_SQL = (
    f"SELECT * EXCLUDE (laps) FROM ({RUN_REGRESSIONS_SQL}) WHERE timed_laps >= 3"
)

FIT_RESIDUALS_SQL = f"""
SELECT session_id, driver, lap_number, start_lap, stint_lap, corrected_s,
       intercept + slope * stint_lap AS fitted_s,
       if(abs(corrected_s - fitted_s) <= 1e-9, 0, corrected_s - fitted_s) AS residual_s
FROM ({RUN_LAPS_SQL}) JOIN ({DEGRADATION_FITS_SQL}) USING (session_id, driver, start_lap)
WHERE lap_time_ms IS NOT NULL
"""

FUEL_SENSITIVITY_SQL = f"""
WITH burns(variant, burn_kg) AS (VALUES ('low', 1.4::DOUBLE), ('mid', 1.6), ('high', 1.8)),
slopes AS (
    SELECT session_id, driver, start_lap, variant, burn_kg,
           regr_slope(lap_time_ms / 1000 + 0.05 * burn_kg * stint_lap, stint_lap) AS slope
    FROM ({RUN_LAPS_SQL}), burns GROUP BY ALL HAVING count(lap_time_ms) >= 3)
SELECT *, {_BREAKEVEN_LAP_SQL} AS breakeven_lap FROM slopes
"""

PRACTICE_RUN_REPORT_SQL = f"""
SELECT session_id, driver, stint, compound, start_lap, end_lap, laps, intercept, slope, r2,
       {_BREAKEVEN_LAP_SQL} AS breakeven_lap,
       slope * breakeven_lap * (breakeven_lap + 1) / 2 AS breakeven_loss_s
FROM ({LONGEST_RUNS_SQL}) JOIN race_sessions USING (session_id)
WHERE session_name LIKE 'Practice%'
"""

PIT_BREAKEVEN_CURVES_SQL = f"""
SELECT session_id, driver, k::INT AS stint_lap, compound, slope * k + 0 AS lap_loss_s,
       sum(slope * k) OVER (PARTITION BY session_id, driver ORDER BY k) AS cumulative_loss_s,
       k IS NOT DISTINCT FROM breakeven_lap AS is_breakeven
FROM ({PRACTICE_RUN_REPORT_SQL}), range(41) steps(k) WHERE slope IS NOT NULL
"""

PRACTICE_RACE_BACKTEST_SQL = f"""
WITH stops AS (
    SELECT * FROM ({PIT_STOPS_SQL}) JOIN race_sessions USING (session_id)
    WHERE pitted AND session_name = 'Race'),
practice AS (
    SELECT * FROM ({PRACTICE_RUN_REPORT_SQL}) JOIN race_sessions USING (session_id)
    WHERE breakeven_lap IS NOT NULL)
SELECT s.session_id, driver, s.stint, compound, p.session_id AS practice_session_id,
       breakeven_lap AS predicted_stint_lap, stint_lap AS actual_stint_lap,
       breakeven_lap - stint_lap AS error_laps, error_laps BETWEEN -2 AND 2 AS within_two
FROM stops s JOIN practice p USING (event_id, driver, compound)
QUALIFY row_number() OVER (PARTITION BY s.session_id, driver, s.stint
                           ORDER BY p.session_name DESC, p.session_id DESC) = 1
"""

LONG_RUN_LAPS_SQL = f"""
WITH followers AS (
    SELECT *, clock_ms - (SELECT max(o.clock_ms) FROM laps o WHERE o.session_id = l.session_id
                          AND o.driver <> l.driver AND o.clock_ms <= l.clock_ms) AS gap_ms
    FROM ({RUN_LAPS_SQL}) l WHERE compound IN ('MEDIUM', 'HARD'))
SELECT *, if(clock_ms IS NOT NULL AND coalesce(gap_ms > 1000, true), corrected_s, NULL) AS clean_s,
       if(clock_ms IS NOT NULL AND coalesce(gap_ms > 1500, true), corrected_s, NULL) AS wide_s
FROM followers QUALIFY count(*) OVER (PARTITION BY session_id, driver, start_lap) >= 8
"""

_REGRESSION_SQL_TEMPLATE = """
    count({y}) AS {laps}, if({laps} >= 3, regr_slope({y}, stint_lap), NULL) AS {prefix}slope,
    if({laps} >= 3 AND count(DISTINCT {y}) > 1, corr({y}, stint_lap) ** 2, NULL) AS {prefix}r2"""

CLEAN_AIR_WEAR_SQL = f"""
SELECT session_id, driver, start_lap,
       {_REGRESSION_SQL_TEMPLATE.format(y="corrected_s", laps="timed_laps", prefix="")},
       {_REGRESSION_SQL_TEMPLATE.format(y="clean_s", laps="clean_laps", prefix="clean_")},
       {_REGRESSION_SQL_TEMPLATE.format(y="wide_s", laps="wide_laps", prefix="wide_")},
       if(wide_r2 > clean_r2 + 1e-9, 1500, 1000) AS best_gap_ms,
       CASE WHEN clean_r2 - r2 IS NULL THEN 'unfit'
            WHEN clean_r2 - r2 > 0.10 + 1e-9 THEN 'necessary'
            WHEN abs(clean_r2 - r2) < 0.05 - 1e-9 THEN 'optional' ELSE 'unclear' END AS verdict
FROM ({LONG_RUN_LAPS_SQL}) GROUP BY session_id, driver, start_lap HAVING timed_laps >= 3
"""

# The quadratic term is orthogonalized against the linear term, so their R-squared values add up.
WEAR_CURVES_SQL = f"""
WITH settled AS (
    SELECT (session_id, driver, start_lap) AS run, session_id, driver, start_lap, compound,
           stint_lap::DOUBLE AS x,
           count(*) OVER (PARTITION BY session_id, driver, start_lap) AS run_laps,
           if(stint_lap BETWEEN 3 AND run_laps - 3, clean_s, NULL) AS y
    FROM ({LONG_RUN_LAPS_SQL}) JOIN race_sessions USING (session_id)
    WHERE session_name IN ('Practice 2', 'Practice 3')),
points AS (
    SELECT run, x, y,
           x * x - regr_slope(x * x, x) OVER own * x - regr_intercept(x * x, x) OVER own AS bend
    FROM settled WHERE y IS NOT NULL WINDOW own AS (PARTITION BY run)),
lines AS (
    SELECT run, corr(y, x) ** 2 AS linear_r2, regr_slope(y, x) AS linear_s
    FROM points GROUP BY run HAVING count(*) >= 3 AND max(y) > min(y)),
parabolas AS (
    SELECT run, corr(y, x) ** 2 + corr(y, bend) ** 2 AS quadratic_r2,
           regr_slope(y, x) + regr_slope(y, bend) * (arg_max(bend, x) - arg_min(bend, x))
               / (max(x) - min(x)) AS quadratic_s
    FROM points GROUP BY run HAVING count(*) >= 4 AND max(y) > min(y)),
tried AS (
    SELECT run, rate, corr(y, exp(rate * x)) ** 2 AS r2,
           regr_slope(y, exp(rate * x)) * (exp(rate * max(x)) - exp(rate * min(x)))
               / (max(x) - min(x)) AS rise
    FROM points, (SELECT range / 100 AS rate FROM range(-100, 101) WHERE range <> 0)
    GROUP BY run, rate HAVING count(*) >= 4 AND max(y) > min(y)),
exponentials AS (
    SELECT run, arg_min(r2, rate) AS exponential_r2, arg_min(rise, rate) AS exponential_s
    FROM (FROM tried QUALIFY r2 >= max(r2) OVER (PARTITION BY run) - 1e-9) GROUP BY run),
counted AS (
    SELECT run, session_id, driver, start_lap, compound, count(y) AS fitted_laps
    FROM settled GROUP BY ALL),
judged AS (
    SELECT *, coalesce(list_position(
        [linear_r2 > 0.70 + 1e-9, quadratic_r2 > 0.70 + 1e-9, exponential_r2 > 0.75 + 1e-9,
         linear_r2 >= 0.60 - 1e-9, quadratic_r2 >= 0.60 - 1e-9], true), 6) AS rule
    FROM counted LEFT JOIN lines USING (run) LEFT JOIN parabolas USING (run)
    LEFT JOIN exponentials USING (run))
SELECT session_id, driver, start_lap, compound, fitted_laps,
       linear_r2, quadratic_r2, exponential_r2,
       ['linear', 'quadratic', 'exponential', 'linear', 'quadratic', 'fallback'][rule] AS form,
       rule IN (4, 5) AS marginal,
       [linear_s, quadratic_s, exponential_s, linear_s, quadratic_s, 0.08][rule] AS wear_s
FROM judged
"""
