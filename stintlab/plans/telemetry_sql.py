"""DuckDB SQL reference queries for the telemetry jobs."""

from stintlab.plans.pace_sql import DISTINCT_LAPS_SQL

LAP_TELEMETRY_SQL = """
WITH assigned AS (
    SELECT s.session_id, s.driver, s.clock_ms, lap_number,
           s.clock_ms - (l.clock_ms - lap_time_ms) AS lap_offset_ms,
           if(isnan(speed), NULL, speed) AS speed, if(isnan(rpm), NULL, rpm) AS rpm, gear,
           if(isnan(throttle), NULL, throttle) AS throttle, brake, drs
    FROM car_samples s JOIN laps l ON l.session_id = s.session_id AND l.driver = s.driver
     AND s.clock_ms >= l.clock_ms - lap_time_ms AND s.clock_ms < l.clock_ms
    QUALIFY row_number()
        OVER (PARTITION BY s.session_id, s.driver, s.clock_ms ORDER BY lap_number) = 1),
timed AS (
    SELECT *, lap_offset_ms - lag(lap_offset_ms, 1, 0)
                  OVER (PARTITION BY session_id, driver, lap_number ORDER BY clock_ms) AS step_ms
    FROM assigned)
SELECT * EXCLUDE (step_ms),
       sum(coalesce(speed, 0) / 3.6 * (step_ms / 1000))
           OVER (PARTITION BY session_id, driver, lap_number ORDER BY clock_ms) AS distance_m
FROM timed
"""

LAP_TELEMETRY_SUMMARY_SQL = f"""
WITH summaries AS (
    SELECT session_id, driver, lap_number, count(*) AS samples, max(speed) AS max_speed,
           avg(speed) AS mean_speed,
           avg(throttle) FILTER (throttle BETWEEN 0 AND 100) AS mean_throttle,
           avg(brake::INT) AS brake_share, max(clock_ms) - min(clock_ms) AS covered_ms,
           list(gear ORDER BY clock_ms) FILTER (gear IS NOT NULL) AS gears
    FROM ({LAP_TELEMETRY_SQL}) GROUP BY ALL)
SELECT session_id, driver, lap_number, compound, tire_age, samples, max_speed, mean_speed,
       mean_throttle, brake_share,
       coalesce(len([i FOR i IN range(1, len(gears)) IF gears[i] <> gears[i + 1]]), 0)
           AS gear_changes,
       covered_ms / lap_time_ms AS covered_share
FROM summaries JOIN ({DISTINCT_LAPS_SQL}) USING (session_id, driver, lap_number)
"""
