"""DuckDB SQL reference queries for the request jobs."""

from stintlab.plans.pace_sql import CAR_PACE_SQL, LAPS_WITH_WEATHER_SQL, RACING_LAPS_SQL
from stintlab.plans.stints_sql import PIT_WINDOWS_SQL, STINT_DEGRADATION_SQL

VALIDATE_REQUESTS_SQL = """
WITH checks AS (
    SELECT 'pit' AS source, request_id, session_id, driver,
           [if(current_lap > 0, NULL, 'current_lap'), if(total_laps > 0, NULL, 'total_laps'),
            if(tire_age >= 0, NULL, 'tire_age'), if(NOT isnan(track_temp), NULL, 'track_temp'),
            if(NOT isnan(air_temp), NULL, 'air_temp'),
            if(current_compound IN ('SOFT', 'MEDIUM', 'HARD'), NULL, 'current_compound')] AS broken
    FROM pit_requests
    UNION ALL
    SELECT 'undercut', request_id, session_id, driver,
           [if(driver_ahead IS NULL, 'driver_ahead', NULL),
            if(gap_seconds > 0 AND NOT isnan(gap_seconds), NULL, 'gap_seconds'),
            if(your_tire_age >= 0, NULL, 'your_tire_age'),
            if(their_tire_age >= 0, NULL, 'their_tire_age')]
    FROM undercut_requests
    UNION ALL
    SELECT 'stint', request_id, session_id, driver, [if(stint <= 0, 'stint', NULL)]
    FROM view_requests WHERE kind = 'stint'),
listed AS (
    SELECT source, request_id,
           broken || [if(session_id IS NULL, 'session_id', NULL),
                      if(driver IS NULL, 'driver', NULL)] AS names,
           list_sort([name FOR name IN names IF name IS NOT NULL]) AS violations
    FROM checks)
SELECT source, request_id, len(violations) = 0 AS valid, violations FROM listed
"""

LAP_HISTORY_SQL = f"""
SELECT request_id, lap_number, lap_time_s, compound, tire_age, l.stint, track_temp, air_temp
FROM view_requests JOIN ({LAPS_WITH_WEATHER_SQL}) l USING (session_id, driver)
WHERE kind = 'history'
  AND lap_number BETWEEN coalesce(nullif(start_lap, 0), lap_number)
                     AND coalesce(nullif(end_lap, 0), lap_number)
"""

STINT_LOOKUP_SQL = f"""
SELECT request_id, s.stint, compound, total_laps, s.start_lap, s.end_lap, total_degradation_s,
       degradation_per_lap_s, linear_rate, avg_track_temp
FROM view_requests r JOIN ({STINT_DEGRADATION_SQL}) s USING (session_id, driver)
WHERE kind = 'stint' AND s.stint = coalesce(r.stint, s.stint)
"""

COMPARE_DRIVERS_SQL = f"""
WITH pace AS ({CAR_PACE_SQL})
SELECT request_id, a.laps AS laps_1, a.avg_s AS avg_1, a.best_s AS best_1,
       b.laps AS laps_2, b.avg_s AS avg_2, b.best_s AS best_2,
       avg_1 - avg_2 AS avg_diff, best_1 - best_2 AS best_diff,
       100 - avg_1 / 100 AS speed_score_1, 100 - avg_2 / 100 AS speed_score_2,
       100 - best_1 / 100 AS best_score_1, 100 - best_2 / 100 AS best_score_2,
       10 * laps_1 / avg_1 AS pace_score_1, 10 * laps_2 / avg_2 AS pace_score_2
FROM view_requests r
JOIN pace a ON a.session_id = r.session_id AND a.driver = r.driver
JOIN pace b ON b.session_id = r.session_id AND b.driver = r.other_driver
WHERE kind = 'compare'
"""

LAP_DELTAS_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY session_id, driver ORDER BY lap_number)::INT AS row_no
    FROM ({RACING_LAPS_SQL})),
asked AS (SELECT * FROM view_requests WHERE kind = 'compare'),
one AS (SELECT request_id, n.* FROM asked JOIN numbered n USING (session_id, driver)),
two AS (
    SELECT request_id, n.* FROM asked r
    JOIN numbered n ON n.session_id = r.session_id AND n.driver = r.other_driver),
lined_up AS (
    SELECT request_id, row_no, coalesce(one.lap_number, two.lap_number) AS lap_number,
           one.lap_time_s AS time_1, two.lap_time_s AS time_2,
           (one.lap_time_ms - two.lap_time_ms) / 1000 AS delta_s
    FROM one FULL JOIN two USING (request_id, row_no)),
same_lap AS (
    SELECT request_id, lap_number, (one.lap_time_ms - two.lap_time_ms) / 1000 AS same_lap_delta_s
    FROM one JOIN two USING (request_id, lap_number))
SELECT * FROM lined_up LEFT JOIN same_lap USING (request_id, lap_number)
WHERE request_id IN (SELECT request_id FROM one INTERSECT SELECT request_id FROM two)
"""

UNDERCUT_EVIDENCE_SQL = f"""
WITH latest AS (
    SELECT * FROM ({STINT_DEGRADATION_SQL})
    QUALIFY stint = max(stint) OVER (PARTITION BY session_id, driver))
SELECT request_id, gap_seconds, your_tire_age, their_tire_age,
       a.stint AS your_stint, b.stint AS their_stint,
       coalesce(a.degradation_per_lap_s, 0) AS your_degradation,
       coalesce(b.degradation_per_lap_s, 0) AS their_degradation, 22::DOUBLE AS pit_loss_s
FROM undercut_requests r
LEFT JOIN latest a ON a.session_id = r.session_id AND a.driver = r.driver
LEFT JOIN latest b ON b.session_id = r.session_id AND b.driver = r.driver_ahead
WHERE request_id IN (
    SELECT request_id FROM ({VALIDATE_REQUESTS_SQL}) WHERE source = 'undercut' AND valid)
"""

PIT_REQUEST_EVIDENCE_SQL = f"""
WITH asked AS (
    SELECT *, regexp_extract(race_context, 'P([0-9]+)', 1) AS digits FROM pit_requests
    WHERE request_id IN (
        SELECT request_id FROM ({VALIDATE_REQUESTS_SQL}) WHERE source = 'pit' AND valid)),
earlier AS (
    SELECT request_id, list(lap_time_ms ORDER BY lap_number) AS times
    FROM asked JOIN ({RACING_LAPS_SQL}) USING (session_id, driver)
    WHERE lap_number < current_lap GROUP BY ALL),
measured AS (SELECT session_id, driver, count(*) AS n FROM ({STINT_DEGRADATION_SQL}) GROUP BY ALL)
SELECT request_id, if(n IS NULL, 'no_data', 'ok') AS status, coalesce(n, 0) AS stints,
       coalesce(times, []) AS earlier_laps_ms, coalesce(times[-1] / 1000, 90) AS last_lap_s,
       if(len(times) >= 5, (times[-1] - times[-5]) / 1000 / 5, 0) AS trend,
       if(len(digits) BETWEEN 1 AND 9, try_cast(digits AS INT), 10) AS position,
       least(greatest(total_laps - current_lap, 0), 20) AS horizon, window_start, window_end
FROM asked LEFT JOIN earlier USING (request_id) LEFT JOIN measured USING (session_id, driver)
LEFT JOIN ({PIT_WINDOWS_SQL}) w ON w.session_id = asked.session_id AND compound = current_compound
"""
