"""DuckDB SQL reference queries for the standings jobs."""

from stintlab.plans.pace_sql import (
    LAPS_WITH_WEATHER_SQL,
    RACING_LAPS_SQL,
    RECENT_TRENDS_SQL,
)

SESSION_DRIVERS_SQL = f"""
SELECT session_id, driver,
       row_number() OVER (PARTITION BY session_id ORDER BY driver)::INT AS ordinal,
       count(*) OVER (PARTITION BY session_id) AS field_size
FROM (SELECT DISTINCT session_id, driver FROM ({RACING_LAPS_SQL}))
"""

LAP_POSITIONS_SQL = f"""
SELECT session_id, driver, lap_number, lap_time_s, row_number() OVER field::INT AS position,
       (lap_time_ms - lag(lap_time_ms) OVER field) / 1000 AS gap_ahead_s,
       (lead(lap_time_ms) OVER field - lap_time_ms) / 1000 AS gap_behind_s
FROM ({RACING_LAPS_SQL})
WINDOW field AS (PARTITION BY session_id, lap_number ORDER BY lap_time_ms, driver)
"""

RACE_ORDER_SQL = """
WITH clocked AS (
    SELECT DISTINCT session_id, driver, lap_number, clock_ms
    FROM laps JOIN race_sessions USING (session_id)
    WHERE session_name IN ('Race', 'Sprint') AND clock_ms IS NOT NULL),
ordered AS (
    SELECT session_id, driver, lap_number, row_number() OVER field::INT AS position,
           (clock_ms - min(clock_ms) OVER field) / 1000 AS gap_to_leader_s,
           (clock_ms - lag(clock_ms) OVER field) / 1000 AS gap_ahead_s,
           (lead(clock_ms) OVER field - clock_ms) / 1000 AS gap_behind_s
    FROM clocked WINDOW field AS (PARTITION BY session_id, lap_number ORDER BY clock_ms, driver))
SELECT o.*, b.position - o.position AS places_gained
FROM ordered o LEFT JOIN ordered b
    ON b.session_id = o.session_id AND b.driver = o.driver AND b.lap_number = o.lap_number - 1
"""

LATEST_SNAPSHOTS_SQL = f"""
SELECT session_id, driver, lap_number AS current_lap,
       max(lap_number) OVER (PARTITION BY session_id) AS total_laps,
       l.lap_time_s, compound, tire_age, position, gap_ahead_s, gap_behind_s, track_temp, air_temp,
       snapshot_trend AS degradation_rate,
       coalesce(compound IN ('INTERMEDIATE', 'WET'), false) AS wet_warning
FROM ({LAPS_WITH_WEATHER_SQL}) l
JOIN ({LAP_POSITIONS_SQL}) USING (session_id, driver, lap_number)
JOIN ({RECENT_TRENDS_SQL}) USING (session_id, driver, lap_number)
QUALIFY lap_number = max(lap_number) OVER (PARTITION BY session_id, driver)
"""

LAP_RIVAL_THREATS_SQL = """
WITH cars AS (
    SELECT DISTINCT session_id, driver, lap_number, clock_ms, tire_age
    FROM laps JOIN race_sessions USING (session_id)
    WHERE session_name = 'Race' AND clock_ms IS NOT NULL),
pairs AS (
    SELECT c.session_id, c.driver, c.lap_number, c.clock_ms - r.clock_ms AS lead_ms,
           r.tire_age - c.tire_age AS older_by, {'gap': abs(lead_ms), 'driver': r.driver} AS rival
    FROM cars c LEFT JOIN cars r ON r.session_id = c.session_id AND r.lap_number = c.lap_number
                                AND abs(c.clock_ms - r.clock_ms) BETWEEN 1 AND 19999),
nearest AS (
    SELECT session_id, driver, lap_number, count(lead_ms) AS rivals_near,
           min(rival) FILTER (lead_ms > 0) AS ahead,
           min(rival) FILTER (lead_ms < 0) AS behind,
           min(rival) FILTER (lead_ms > 0 AND older_by > 5) AS target,
           min(rival) FILTER (lead_ms < 0 AND older_by < -5) AS chaser
    FROM pairs GROUP BY ALL)
SELECT session_id, driver, lap_number, rivals_near,
       coalesce(ahead.driver, behind.driver) AS main_threat,
       target.driver AS undercut_target,
       CASE WHEN target IS NULL THEN 'Low' WHEN target.gap < 15000 THEN 'High' ELSE 'Medium' END
           AS feasibility,
       chaser.driver AS risk_driver,
       CASE WHEN chaser IS NULL THEN 'Low' WHEN chaser.gap < 10000 THEN 'High' ELSE 'Medium' END
           AS risk_level
FROM nearest
"""
