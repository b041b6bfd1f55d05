"""DuckDB reference queries for the final state of the live tables, after all input has arrived."""

from stintlab.plans.decisions_sql import DISTINCT_STATES_SQL, STRATEGY_VOTES_SQL
from stintlab.plans.files_sql import CSV_LINES_SQL, READ_LAP_FILES_SQL
from stintlab.plans.pace_sql import (
    LAPS_WITH_WEATHER_SQL,
    RACING_LAPS_SQL,
    RECENT_TRENDS_SQL,
    TIRE_OUTLOOK_SQL,
)
from stintlab.plans.standings_sql import LAP_POSITIONS_SQL

DRIVER_STATE_SQL = f"""
SELECT session_id, driver, lap_number, l.lap_time_s, compound, tire_age,
       live_trend AS degradation_rate, position, gap_ahead_s, gap_behind_s, track_temp, air_temp,
       cliff_lap, pit_lap, pit_probability,
       lap_number = max(lap_number) OVER (PARTITION BY session_id, driver) AS is_latest
FROM ({LAPS_WITH_WEATHER_SQL}) l
JOIN ({RECENT_TRENDS_SQL}) USING (session_id, driver, lap_number)
JOIN ({LAP_POSITIONS_SQL}) USING (session_id, driver, lap_number)
JOIN ({TIRE_OUTLOOK_SQL}) USING (session_id, driver, lap_number)
"""

LAP_WEATHER_SQL = f"""
SELECT session_id, driver, lap_number, sample_clock_ms, track_temp, air_temp, rainfall
FROM ({LAPS_WITH_WEATHER_SQL})
"""

STRATEGY_BOARD_SQL = f"""
SELECT session_id, driver, state_id, current_lap, decision, target_tire, confidence,
       count(*) OVER car AS states,
       count(*) FILTER (decision = 'PIT_NOW') OVER car AS pit_calls,
       min(current_lap) FILTER (decision = 'PIT_NOW') OVER car AS first_pit_call_lap
FROM ({DISTINCT_STATES_SQL}) JOIN ({STRATEGY_VOTES_SQL}) USING (state_id)
WINDOW car AS (PARTITION BY session_id, driver)
QUALIFY row_number() OVER (car ORDER BY captured_at DESC, state_id DESC) = 1
"""

INGESTED_FILES_SQL = f"""
WITH folders AS (
    SELECT folder, last(file_id ORDER BY written_at, file_id) AS file_id, count(*) AS versions
    FROM session_files WHERE file_name = 'lap_times.csv' GROUP BY ALL),
broken AS (
    SELECT folder, count(*) AS n FROM ({CSV_LINES_SQL})
    WHERE file_name = 'lap_times.csv' AND len(fields) <> len(titles) GROUP BY ALL)
SELECT folder, file_id, versions, count(line_no) AS lap_rows, count(DISTINCT driver) AS drivers,
       count(*) FILTER (lap_time_s > 70 AND lap_time_s < 120) AS kept_laps,
       coalesce(n, 0) AS bad_lines
FROM folders LEFT JOIN ({READ_LAP_FILES_SQL}) USING (folder) LEFT JOIN broken USING (folder)
GROUP BY ALL
"""

ORDERED_LAPS_SQL = f"""
WITH timed AS (
    SELECT session_id, driver, lap_number, lap_time_ms,
           epoch_us(start_time) + 1000 * clock_ms AS event_us,
           (epoch_us(published_at) - event_us) / 1e6 AS delay_s,
           CASE WHEN delay_s IS NULL THEN 'no_time' WHEN delay_s > 600 THEN 'too_late'
                ELSE 'emitted' END AS status
    FROM ({RACING_LAPS_SQL}) LEFT JOIN race_sessions USING (session_id)),
paused AS (
    SELECT *, event_us - lag(event_us) OVER car > 3600e6 AS restarts
    FROM timed WHERE status = 'emitted'
    WINDOW car AS (PARTITION BY session_id, driver ORDER BY event_us, lap_number)),
outings AS (
    SELECT *, count(*) FILTER (restarts) OVER car AS outing FROM paused
    WINDOW car AS (PARTITION BY session_id, driver ORDER BY event_us, lap_number)),
framed AS (
    SELECT session_id, driver, lap_number, row_number() OVER outing::INT AS sequence_no,
           list([lap_number, lap_time_ms]) OVER (outing ROWS 5 PRECEDING) AS recent
    FROM outings
    WINDOW outing AS (PARTITION BY session_id, driver, outing ORDER BY event_us, lap_number)),
spans AS (
    SELECT *, [lap[2] FOR lap IN recent IF lap[1] BETWEEN lap_number - 5 AND lap_number] AS times
    FROM framed)
SELECT session_id, driver, lap_number, delay_s, status, sequence_no,
       (lap_time_ms - times[1]) / 1000 / len(times) AS degradation_rate
FROM timed LEFT JOIN spans USING (session_id, driver, lap_number)
"""
