"""DuckDB reference queries for the file ingestion and export jobs."""

from stintlab.plans.pace_sql import DISTINCT_LAPS_SQL, LAPS_WITH_WEATHER_SQL
from stintlab.plans.stints_sql import PIT_WINDOWS_SQL, STINT_DEGRADATION_SQL
from stintlab.plans.store_sql import SESSION_CATALOG_SQL

LATEST_FILES_SQL = """
SELECT * FROM session_files
QUALIFY row_number()
    OVER (PARTITION BY folder, file_name ORDER BY written_at DESC, file_id DESC) = 1
"""

CSV_LINES_SQL = rf"""
WITH files AS (
    SELECT folder, file_name, regexp_split_to_array(content, '\r?\n') AS lines
    FROM ({LATEST_FILES_SQL}) WHERE file_name LIKE '%.csv'),
numbered AS (
    SELECT folder, file_name, string_split(lines[1], ',') AS titles, unnest(lines) AS line,
           generate_subscripts(lines, 1)::INT AS line_no
    FROM files)
SELECT *, string_split(line, ',') AS fields FROM numbered WHERE line_no > 1 AND line <> ''
"""


def _string_field(header: str) -> str:
    return f"nullif(fields[list_position(titles, '{header}')], '')"


def _regex_field(header: str, pattern: str, sql_type: str, group: int = 1) -> str:
    return f"try_cast(regexp_extract({_string_field(header)}, '^{pattern}$', {group}) AS {sql_type})"


def _int_field(header: str) -> str:
    return _regex_field(header, r"(\d{1,9})(\.0)?", "INT")


def _double_field(header: str) -> str:
    return _regex_field(header, r"(-?\d+(\.\d+)?)", "DOUBLE")


def _boolean_field(header: str) -> str:
    return _regex_field(header, "(True|False)", "BOOLEAN")


def _duration_field(header: str, seconds_per_day: int) -> str:
    pattern = r"(\d+) days (\d\d):(\d\d):(\d\d(\.\d+)?)"
    days, hours, minutes, seconds = (
        _regex_field(header, pattern, "DECIMAL(24, 9)", group) for group in (1, 2, 3, 4)
    )
    return f"({days} * {seconds_per_day} + {hours} * 3600 + {minutes} * 60 + {seconds})::VARCHAR::DOUBLE"


READ_LAP_FILES_SQL = f"""
SELECT folder, line_no, {_duration_field("Time", 86400)} AS clock_s, {_string_field("Driver")} AS driver,
       {_duration_field("LapTime", 0)} AS lap_time_s, {_int_field("LapNumber")} AS lap_number,
       {_int_field("Stint")} AS stint, {_string_field("Compound")} AS compound,
       {_int_field("TyreLife")} AS tire_age, {_string_field("TrackStatus")} AS track_status,
       {_boolean_field("IsPersonalBest")} AS is_personal_best
FROM ({CSV_LINES_SQL}) WHERE file_name = 'lap_times.csv' AND len(fields) = len(titles)
"""

READ_WEATHER_FILES_SQL = f"""
SELECT folder, line_no, {_duration_field("Time", 86400)} AS clock_s, {_double_field("AirTemp")} AS air_temp,
       {_double_field("Humidity")} AS humidity, {_double_field("Pressure")} AS pressure,
       {_boolean_field("Rainfall")} AS rainfall, {_double_field("TrackTemp")} AS track_temp,
       {_int_field("WindDirection")} AS wind_direction, {_double_field("WindSpeed")} AS wind_speed
FROM ({CSV_LINES_SQL}) WHERE file_name = 'weather.csv' AND len(fields) = len(titles)
"""


def _json_field(name: str, json_types: str, sql_type: str) -> str:
    type_check = f"json_type(entry -> '{name}') SIMILAR TO '{json_types}'"
    return (
        f"if({type_check}, try_cast(entry ->> '{name}' AS {sql_type}), NULL) AS {name}"
    )


READ_STRATEGY_FILES_SQL = f"""
WITH sheets AS (
    SELECT folder, if(json_valid(content), content, 'null') AS doc
    FROM ({LATEST_FILES_SQL}) WHERE file_name = 'tire_strategies.json'),
lists AS (
    SELECT folder, e.key AS driver, json_extract(e.value, '$[*]') AS entries
    FROM sheets, json_each(doc) e WHERE json_type(doc) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY folder, e.key ORDER BY e.id DESC) = 1),
stints AS (
    SELECT folder, driver, generate_subscripts(entries, 1)::INT AS entry_no,
           unnest(entries) AS entry
    FROM lists),
typed AS (
    SELECT folder, driver, entry_no, {_json_field("stint_number", "U?BIGINT", "INT")},
           {_json_field("compound", "VARCHAR", "VARCHAR")}, {_json_field("start_lap", "U?BIGINT", "INT")},
           {_json_field("end_lap", "U?BIGINT", "INT")}, {_json_field("laps_completed", "U?BIGINT", "INT")},
           {_json_field("avg_lap_time", "U?BIGINT|DOUBLE", "DOUBLE")}
    FROM stints)
SELECT * REPLACE (if(isnan(avg_lap_time), NULL, avg_lap_time) AS avg_lap_time) FROM typed
"""

# The `laps` and `weather` CTEs shadow the input tables, so nested queries read the archive's data.
PROCESS_SESSION_FILES_SQL = f"""
WITH laps AS (
    SELECT folder AS session_id, driver, lap_number, stint, compound, tire_age,
           round(clock_s * 1000, 6) AS clock_ms, round(lap_time_s * 1000, 6) AS lap_time_ms
    FROM ({READ_LAP_FILES_SQL}) WHERE driver IS NOT NULL AND lap_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folder, driver, lap_number ORDER BY line_no) = 1),
weather AS (
    SELECT folder AS session_id, round(clock_s * 1000, 6) AS clock_ms, *
    FROM ({READ_WEATHER_FILES_SQL}) WHERE clock_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folder, clock_s ORDER BY line_no) = 1)
SELECT session_id AS folder, driver, stint, compound, total_laps, start_lap, end_lap,
       degradation_per_lap_s, linear_rate, avg_track_temp, avg_air_temp, window_start, window_end
FROM ({STINT_DEGRADATION_SQL}) LEFT JOIN ({PIT_WINDOWS_SQL}) USING (session_id, compound)
"""

EXPORT_RAW_SESSIONS_SQL = f"""
SELECT session_id,
       replace(concat_ws('_', season, event_name, session_name), ' ', '_') AS session_key,
       count(*) AS lap_rows, count(DISTINCT driver) AS drivers,
       coalesce(sum(lap_time_ms) FILTER (lap_time_ms >= 0), 0)::BIGINT AS total_lap_ms,
       count(DISTINCT (driver, stint)) FILTER (stint IS NOT NULL) AS stints,
       coalesce(any_value(samples), 0) AS weather_rows
FROM race_sessions JOIN ({DISTINCT_LAPS_SQL}) USING (session_id)
LEFT JOIN (SELECT session_id, count(DISTINCT clock_ms) AS samples FROM weather GROUP BY ALL)
    USING (session_id)
GROUP BY ALL
"""

PROCESSED_EXPORTS_SQL = f"""
WITH temperatures AS (
    SELECT session_id, avg(track_temp) AS mean_track_temp
    FROM ({LAPS_WITH_WEATHER_SQL}) GROUP BY ALL)
SELECT session_id, e.session_key, lap_rows, weather_rows, e.stints AS strategy_entries,
       total_lap_ms, total_laps AS kept_laps, c.stints, windows, mean_track_temp
FROM ({EXPORT_RAW_SESSIONS_SQL}) e JOIN ({SESSION_CATALOG_SQL}) c USING (session_id)
LEFT JOIN temperatures USING (session_id)
"""
