"""DuckDB SQL reference queries for the race planning jobs."""

from stintlab.plans.pace_sql import DISTINCT_LAPS_SQL
from stintlab.plans.runs_sql import (
    DEGRADATION_FITS_SQL,
    PRACTICE_RUN_REPORT_SQL,
    RUN_LAPS_SQL,
)
from stintlab.plans.stints_sql import PIT_STOPS_SQL

RELIABLE_CURVES_SQL = f"""
SELECT * FROM ({PRACTICE_RUN_REPORT_SQL}) JOIN race_sessions USING (session_id)
WHERE compound IN ('MEDIUM', 'HARD') AND laps >= 8 AND r2 >= 0.6
"""

ONE_STOP_PLANS_SQL = f"""
WITH latest AS (
    SELECT event_id, driver, compound, slope FROM ({RELIABLE_CURVES_SQL})
    QUALIFY row_number() OVER (PARTITION BY event_id, driver, compound
                               ORDER BY session_name DESC, session_id DESC) = 1),
cars AS (
    SELECT session_id, driver, event_id, scheduled_laps AS n,
           first(compound ORDER BY stint) AS first_compound,
           if(count(*) = 2, first(pit_lap ORDER BY stint), NULL) AS actual_lap
    FROM ({PIT_STOPS_SQL}) JOIN race_sessions USING (session_id)
    WHERE session_name = 'Race' AND scheduled_laps > 1 GROUP BY 1, 2, 3, 4),
choices AS (
    SELECT c.*, a.slope AS a, b.slope AS b, unnest(range(1, n))::INT AS lap
    FROM cars c
    LEFT JOIN latest a
        ON (a.event_id, a.driver) = (c.event_id, c.driver) AND a.compound = first_compound
    LEFT JOIN latest b
        ON (b.event_id, b.driver) = (c.event_id, c.driver) AND b.compound <> first_compound
    WHERE first_compound IN ('MEDIUM', 'HARD')),
losses AS (
    SELECT *, coalesce(a + shift, 0.08) * lap * (lap - 1) / 2
              + coalesce(b + shift, 0.08) * (n - lap) * (n - lap - 1) / 2 + 22 AS loss
    FROM choices, (VALUES (-0.01), (0), (0.01)) shifts(shift)
    QUALIFY loss <= min(loss) OVER (PARTITION BY session_id, driver, shift) + 1e-9),
best AS (
    SELECT * FROM losses QUALIFY lap = min(lap) OVER (PARTITION BY session_id, driver, shift))
SELECT session_id, driver, first_compound, coalesce(a, 0.08) AS first_wear,
       coalesce(b, 0.08) AS second_wear, (a IS NOT NULL)::INT + (b IS NOT NULL)::INT AS fitted,
       lap AS best_lap, loss AS loss_s, min(lap) OVER car AS window_start,
       max(lap) OVER car AS window_end, actual_lap, lap - actual_lap AS error_laps
FROM best WINDOW car AS (PARTITION BY session_id, driver) QUALIFY shift = 0
"""

WEAR_TRANSFER_SQL = f"""
WITH tests AS (
    SELECT l.*, event_id FROM ({RUN_LAPS_SQL}) l
    SEMI JOIN ({DEGRADATION_FITS_SQL}) USING (session_id, driver, start_lap)
    JOIN race_sessions USING (session_id) WHERE session_name = 'Race' AND lap_time_ms IS NOT NULL),
errors AS (
    SELECT c.session_id AS practice_session_id, c.driver AS practice_driver, t.session_id, t.driver,
           compound, slope, t.start_lap,
           corrected_s - slope * stint_lap - avg(corrected_s - slope * stint_lap) OVER (
               PARTITION BY c.session_id, c.driver, t.session_id, t.driver, t.start_lap) AS error
    FROM ({RELIABLE_CURVES_SQL}) c JOIN tests t USING (event_id, compound))
SELECT practice_session_id, practice_driver, session_id, driver, compound, slope,
       count(DISTINCT start_lap) AS runs, count(*) AS laps, sqrt(avg(error * error)) AS rmse_s,
       CASE WHEN rmse_s < 0.3 - 1e-9 THEN 'robust' WHEN rmse_s > 0.5 + 1e-9 THEN 'failed'
            ELSE 'acceptable' END AS verdict
FROM errors GROUP BY 1, 2, 3, 4, 5, 6
"""

PIT_LOSS_SQL = f"""
WITH clear AS (SELECT * FROM ({DISTINCT_LAPS_SQL}) WHERE lap_time_ms > 0 AND track_status = '1'),
stops AS (
    SELECT circuit, s.session_id, (
        SELECT if(count(*) = 4, sum(if(lap_number - pit_lap IN (0, 1), 1, -1) * lap_time_ms), NULL)
        FROM clear c WHERE c.session_id = s.session_id AND c.driver = s.driver
          AND (lap_number - pit_lap IN (0, 1) OR lap_number - pit_lap IN (-1, 2) AND is_accurate)
    )::DOUBLE AS ms
    FROM ({PIT_STOPS_SQL}) s JOIN race_sessions USING (session_id)
    WHERE pitted AND session_name = 'Race' AND circuit IS NOT NULL)
SELECT circuit, count(DISTINCT session_id) AS races, count(*) AS stops, count(ms) AS measured,
       avg(ms) / 1000 AS mean_loss_s, median(ms) / 1000 AS median_loss_s,
       stddev_samp(ms) / 1000 AS std_loss_s,
       count(*) FILTER (ms BETWEEN 19000 AND 25000) AS within_three
FROM stops GROUP BY ALL
"""
