"""DuckDB SQL reference queries for the pace jobs."""

DISTINCT_LAPS_SQL = "SELECT DISTINCT * FROM laps"

RACING_LAPS_SQL = """
SELECT DISTINCT *, lap_time_ms / 1000 AS lap_time_s
FROM laps WHERE lap_time_ms > 70000 AND lap_time_ms < 120000
"""

WEATHER_SAMPLES_SQL = """
SELECT DISTINCT * REPLACE (
    if(isnan(air_temp), NULL, air_temp) AS air_temp,
    if(isnan(track_temp), NULL, track_temp) AS track_temp,
    if(isnan(humidity), NULL, humidity) AS humidity,
    if(isnan(wind_speed), NULL, wind_speed) AS wind_speed)
FROM weather
"""

LAPS_WITH_WEATHER_SQL = f"""
WITH l AS ({RACING_LAPS_SQL}), w AS ({WEATHER_SAMPLES_SQL}),
nearest AS (
    SELECT l.*,
           if(b.clock_ms IS NULL OR a.clock_ms - l.clock_ms < l.clock_ms - b.clock_ms,
              a.clock_ms, b.clock_ms) AS sample_clock_ms
    FROM l
    ASOF LEFT JOIN w b ON b.session_id = l.session_id AND l.clock_ms >= b.clock_ms
    ASOF LEFT JOIN w a ON a.session_id = l.session_id AND l.clock_ms <= a.clock_ms)
SELECT n.*, w.air_temp, w.track_temp, w.humidity, w.wind_speed, w.rainfall
FROM nearest n LEFT JOIN w ON w.session_id = n.session_id AND w.clock_ms = n.sample_clock_ms
"""

NEAREST_WEATHER_SQL = f"""
SELECT session_id, driver, lap_number, sample_clock_ms, air_temp, track_temp, humidity, wind_speed
FROM ({LAPS_WITH_WEATHER_SQL})
"""

LAP_PACE_FEATURES_SQL = f"""
WITH l AS ({RACING_LAPS_SQL}),
baselines AS (
    SELECT session_id, driver, stint,
           list(lap_time_ms ORDER BY lap_number)[if(count(*) >= 5, 5, 1)] AS baseline_ms
    FROM l GROUP BY session_id, driver, stint)
SELECT session_id, driver, lap_number, stint, lap_time_s,
       avg(lap_time_ms) OVER (PARTITION BY session_id, driver ORDER BY lap_number ROWS 2 PRECEDING)
           / 1000 AS rolling_avg_s,
       baseline_ms / 1000 AS baseline_s,
       (lap_time_ms - baseline_ms) / 1000 AS delta_s,
       (lap_time_ms - baseline_ms - lag(lap_time_ms - baseline_ms)
           OVER (PARTITION BY session_id, driver, stint ORDER BY lap_number)) / 1000
           AS degradation_s
FROM l LEFT JOIN baselines USING (session_id, driver, stint)
"""

RECENT_TRENDS_SQL = f"""
WITH frames AS (
    SELECT session_id, driver, lap_number,
           list(lap_time_ms) OVER (car ROWS 4 PRECEDING) AS own,
           list(lap_time_ms) OVER (car ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS past,
           list(lap_time_ms) OVER (car RANGE 5 PRECEDING) AS live
    FROM ({RACING_LAPS_SQL})
    WINDOW car AS (PARTITION BY session_id, driver ORDER BY lap_number))
SELECT session_id, driver, lap_number,
       if(len(own) >= 2, (own[-1] - own[1]) / 1000 / len(own), 0) AS snapshot_trend,
       if(len(past) >= 3, (past[-1] - past[1]) / 1000 / len(past), 0) AS training_trend,
       if(len(past) >= 5, (past[-1] - past[1]) / 1000 / len(past), 0) AS request_trend,
       if(len(live) >= 2, (live[-1] - live[1]) / 1000 / len(live), 0) AS live_trend
FROM frames
"""

CLIFF_LAPS_SQL = f"""
WITH drops AS (
    SELECT *, lap_time_ms - lag(lap_time_ms)
                  OVER (PARTITION BY session_id, driver, stint ORDER BY lap_number) AS drop_ms
    FROM ({RACING_LAPS_SQL}) WHERE stint IS NOT NULL),
cliffs AS (
    SELECT * FROM drops WHERE drop_ms > 500
    QUALIFY row_number() OVER (PARTITION BY session_id, driver, stint ORDER BY lap_number) = 1),
sizes AS (SELECT session_id, driver, stint, count(*) AS laps FROM drops GROUP BY ALL)
SELECT sizes.*, lap_number AS cliff_lap, tire_age AS cliff_tire_age, drop_ms / 1000 AS drop_s
FROM sizes LEFT JOIN cliffs USING (session_id, driver, stint)
"""

TIRE_OUTLOOK_SQL = f"""
WITH rules(compound, life, likely_from, ramp) AS (
    VALUES ('SOFT', 18, 15, 10), ('MEDIUM', 25, 20, 15), ('HARD', 35, 30, 20))
SELECT session_id, driver, lap_number,
       CASE WHEN tire_age IS NULL THEN NULL
            WHEN life > tire_age THEN lap_number + life - tire_age
            ELSE lap_number END AS cliff_lap,
       cliff_lap - 2 AS pit_lap,
       CASE WHEN tire_age IS NULL THEN NULL
            WHEN tire_age > likely_from THEN least((tire_age - likely_from) / ramp, 0.9)
            ELSE 0 END AS pit_probability,
       CASE WHEN tire_age > 25 THEN 0 ELSE 100 - 4 * tire_age END::DOUBLE AS tire_health
FROM ({RACING_LAPS_SQL}) LEFT JOIN rules USING (compound)
"""

CAR_PACE_SQL = f"""
SELECT session_id, driver, count(*) AS laps, avg(lap_time_ms) / 1000 AS avg_s,
       min(lap_time_s) AS best_s, stddev_samp(lap_time_s) AS std_s
FROM ({RACING_LAPS_SQL}) GROUP BY ALL
"""

DRIVER_PACE_SQL = f"""
WITH stints AS (
    SELECT session_id, driver, stint, first(compound ORDER BY lap_number) AS compound,
           count(*) AS stint_laps, avg(lap_time_ms) / 1000 AS stint_avg_s
    FROM ({RACING_LAPS_SQL}) WHERE stint IS NOT NULL GROUP BY ALL)
SELECT stints.*, car.laps AS driver_laps, avg_s AS driver_avg_s, best_s AS driver_best_s
FROM stints JOIN ({CAR_PACE_SQL}) car USING (session_id, driver)
"""
