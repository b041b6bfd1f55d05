"""DuckDB SQL reference queries for the stint jobs."""

from stintlab.plans.pace_sql import DISTINCT_LAPS_SQL, LAPS_WITH_WEATHER_SQL

STINT_DEGRADATION_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY session_id, driver, stint ORDER BY lap_number) AS n
    FROM ({LAPS_WITH_WEATHER_SQL}) WHERE stint IS NOT NULL),
stints AS (
    SELECT session_id, driver, stint, first(compound ORDER BY n) AS compound,
           list(lap_time_ms ORDER BY n) AS times,
           count(DISTINCT tire_age) FILTER (n > 2) AS ages,
           regr_slope(lap_time_ms, tire_age) FILTER (n > 2) / 1000 AS slope,
           avg(track_temp) AS avg_track_temp, avg(air_temp) AS avg_air_temp,
           min(lap_number) AS start_lap, max(lap_number) AS end_lap
    FROM numbered GROUP BY ALL HAVING count(*) >= 3)
SELECT session_id, driver, stint, compound, len(times) AS total_laps, len(times) - 2 AS clean_laps,
       times[3] / 1000 AS first_clean_s, times[-1] / 1000 AS last_clean_s,
       (times[-1] - times[3]) / 1000 AS total_degradation_s,
       total_degradation_s / clean_laps AS degradation_per_lap_s,
       if(ages >= 2, slope, 0) AS linear_rate, avg_track_temp, avg_air_temp, start_lap, end_lap
FROM stints
"""

PIT_WINDOWS_SQL = f"""
WITH centres AS (
    SELECT session_id, compound, count(*) AS stints,
           floor(avg(floor(start_lap + total_laps * 0.7::DOUBLE)))::INT AS centre
    FROM ({STINT_DEGRADATION_SQL})
    WHERE compound IS NOT NULL AND round(total_degradation_s * 1000, 6) > 150 * clean_laps
    GROUP BY ALL)
SELECT session_id, compound, stints, greatest(centre - 3, 1) AS window_start,
       centre + 3 AS window_end
FROM centres
"""

TIRE_STRATEGIES_SQL = f"""
SELECT session_id, driver, stint, first(compound ORDER BY lap_number) AS compound,
       min(lap_number) AS start_lap, max(lap_number) AS end_lap, count(*) AS laps_completed,
       avg(lap_time_ms) / 1000 AS avg_lap_time_s
FROM ({DISTINCT_LAPS_SQL}) WHERE stint IS NOT NULL GROUP BY ALL
"""

PIT_STOPS_SQL = f"""
WITH l AS (SELECT * FROM ({DISTINCT_LAPS_SQL}) WHERE stint IS NOT NULL),
usual AS (
    SELECT session_id, driver, stint, first(compound ORDER BY n DESC, compound) AS compound
    FROM (SELECT session_id, driver, stint, compound, count(*) AS n
          FROM l WHERE compound IS NOT NULL GROUP BY ALL)
    GROUP BY ALL),
ends AS (
    SELECT session_id, driver, stint, min(lap_number) AS start_lap, max(lap_number) AS end_lap,
           last(pit_in_ms ORDER BY lap_number) IS NOT NULL AS pitted
    FROM l GROUP BY ALL)
SELECT session_id, driver, stint, compound, start_lap, end_lap, pitted,
       if(pitted, end_lap, NULL) AS pit_lap, if(pitted, end_lap - start_lap, NULL) AS stint_lap
FROM ends LEFT JOIN usual USING (session_id, driver, stint)
"""

PIT_WINDOW_BACKTEST_SQL = f"""
SELECT session_id, compound, window_start, window_end, count(pit_lap) AS stops,
       count(*) FILTER (pit_lap < window_start) AS early,
       count(*) FILTER (pit_lap BETWEEN window_start AND window_end) AS inside,
       count(*) FILTER (pit_lap > window_end) AS late,
       avg(CASE WHEN pit_lap < window_start THEN window_start - pit_lap
                WHEN pit_lap > window_end THEN pit_lap - window_end
                WHEN pit_lap IS NOT NULL THEN 0 END) AS mean_miss_laps
FROM ({PIT_WINDOWS_SQL})
JOIN race_sessions USING (session_id)
LEFT JOIN (SELECT * FROM ({PIT_STOPS_SQL}) WHERE pitted) USING (session_id, compound)
WHERE session_name = 'Race'
GROUP BY ALL
"""

CIRCUIT_COMPOUND_WEAR_SQL = f"""
WITH seasons AS (
    SELECT circuit, season, compound, count(DISTINCT session_id) AS races, count(*) AS stints,
           avg(degradation_per_lap_s) AS mean_degradation_s,
           median(degradation_per_lap_s) AS median_degradation_s,
           avg(total_laps) AS mean_stint_laps, avg(avg_track_temp) AS mean_track_temp
    FROM ({STINT_DEGRADATION_SQL}) JOIN race_sessions USING (session_id)
    WHERE session_name = 'Race' AND circuit IS NOT NULL AND compound IN ('SOFT', 'MEDIUM', 'HARD')
    GROUP BY ALL)
SELECT *, mean_degradation_s - lag(mean_degradation_s)
              OVER (PARTITION BY circuit, compound ORDER BY season) AS change_s
FROM seasons
"""
