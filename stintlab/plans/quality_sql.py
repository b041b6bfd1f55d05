"""DuckDB SQL reference query for the data quality report."""

LAP_QUALITY_REPORT_SQL = """
WITH copies AS (SELECT *, count(*) AS copies FROM laps GROUP BY ALL),
gaps AS (
    SELECT *, lap_number - 1 - lag(lap_number)
                  OVER (PARTITION BY session_id, driver ORDER BY lap_number) AS skipped
    FROM copies)
SELECT session_id, count(season) > 0 AS known, count(driver) AS laps,
       coalesce(sum(copies - 1), 0)::BIGINT AS repeats,
       count(driver) FILTER (lap_time_ms IS NULL) AS untimed,
       count(driver) FILTER (lap_time_ms <= 70000 OR lap_time_ms >= 120000) AS out_of_range,
       count(driver) FILTER (stint IS NULL OR compound IS NULL OR tire_age IS NULL) AS no_tire,
       count(driver) FILTER (compound NOT IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET'))
           AS odd_compound,
       coalesce(sum(skipped), 0)::BIGINT AS missing_laps,
       count(driver) FILTER (epoch_us(published_at) - epoch_us(start_time)
                             > (clock_ms + 60000) * 1000) AS late_laps,
       bool_or(session_id IN (SELECT session_id FROM weather)) AS has_weather
FROM race_sessions FULL JOIN gaps USING (session_id)
GROUP BY session_id
"""
