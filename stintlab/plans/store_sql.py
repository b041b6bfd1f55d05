"""DuckDB SQL reference queries for the store jobs, assuming an initially empty store."""

from stintlab.plans.pace_sql import DISTINCT_LAPS_SQL, RACING_LAPS_SQL
from stintlab.plans.requests_sql import (
    COMPARE_DRIVERS_SQL,
    LAP_HISTORY_SQL,
    PIT_REQUEST_EVIDENCE_SQL,
    STINT_LOOKUP_SQL,
)
from stintlab.plans.stints_sql import PIT_WINDOWS_SQL, STINT_DEGRADATION_SQL

SESSION_CATALOG_SQL = f"""
WITH l AS ({RACING_LAPS_SQL}), d AS ({STINT_DEGRADATION_SQL}), w AS ({PIT_WINDOWS_SQL})
SELECT session_id,
       replace(concat_ws('_', season, event_name, session_name), ' ', '_') AS session_key,
       season, event_name, session_name,
       (SELECT count(*) FROM l WHERE l.session_id = s.session_id) AS total_laps,
       (SELECT count(DISTINCT driver) FROM l WHERE l.session_id = s.session_id) AS drivers,
       (SELECT count(*) FROM d WHERE d.session_id = s.session_id) AS stints,
       (SELECT count(*) FROM w WHERE w.session_id = s.session_id) AS windows
FROM race_sessions s
"""

MERGED_LAPS_SQL = f"""
WITH published AS ({DISTINCT_LAPS_SQL}),
winners AS (
    SELECT * FROM lap_revisions
    QUALIFY row_number() OVER (PARTITION BY session_id, driver, lap_number
                               ORDER BY revised_at DESC, revision_id DESC) = 1)
SELECT session_id, driver, lap_number, w.clock_ms, w.lap_time_ms, w.stint, w.compound, w.tire_age,
       is_accurate, if(published_at IS NULL, 'inserted', 'updated') AS origin, revision_id
FROM winners w LEFT JOIN published USING (session_id, driver, lap_number) WHERE NOT withdrawn
UNION ALL
SELECT session_id, driver, lap_number, clock_ms, lap_time_ms, stint, compound, tire_age,
       is_accurate, 'original', NULL
FROM published ANTI JOIN winners USING (session_id, driver, lap_number)
"""

WINDOW_CHANGES_SQL = f"""
WITH merged AS ({MERGED_LAPS_SQL}),
unrevised AS ({PIT_WINDOWS_SQL}),
revised AS (WITH laps AS (SELECT * FROM merged) SELECT * FROM ({PIT_WINDOWS_SQL}))
SELECT session_id, compound, u.window_start AS old_start, u.window_end AS old_end,
       r.window_start AS new_start, r.window_end AS new_end,
       CASE WHEN old_start IS NULL THEN 'added' WHEN new_start IS NULL THEN 'removed'
            WHEN (old_start, old_end) = (new_start, new_end) THEN 'same' ELSE 'moved' END AS change
FROM unrevised u FULL JOIN revised r USING (session_id, compound)
WHERE session_id IN (SELECT session_id FROM race_sessions JOIN lap_revisions USING (session_id))
"""

COMMAND_OUTCOMES_SQL = f"""
WITH accepted AS (
    SELECT *, lag(action) OVER (PARTITION BY session_id ORDER BY issued_at, command_id)
                  IS NOT DISTINCT FROM 'load' AS was_stored
    FROM session_commands
    WHERE action IN ('load', 'delete') AND session_id IN (SELECT session_id FROM race_sessions)),
ends AS (
    SELECT session_id, last(action ORDER BY issued_at, command_id) = 'load' AS ends_stored
    FROM accepted GROUP BY ALL),
sizes AS (SELECT session_id, count(*) AS n FROM ({RACING_LAPS_SQL}) GROUP BY ALL)
SELECT command_id, c.session_id,
       CASE WHEN was_stored IS NULL THEN 'rejected'
            WHEN c.action = 'delete' THEN if(was_stored, 'deleted', 'not_found')
            WHEN NOT was_stored THEN 'processed'
            ELSE if(c.force_reload, 'reloaded', 'cached') END AS outcome,
       if(a.action = 'load', coalesce(n, 0), NULL) AS total_laps,
       coalesce(ends_stored, false) AS stored_at_end
FROM session_commands c LEFT JOIN accepted a USING (command_id)
LEFT JOIN ends ON ends.session_id = c.session_id LEFT JOIN sizes ON sizes.session_id = c.session_id
"""

STORED_ANSWERS_SQL = f"""
WITH evidence AS ({PIT_REQUEST_EVIDENCE_SQL}),
loaded AS (SELECT DISTINCT session_id, stored_at_end FROM ({COMMAND_OUTCOMES_SQL})),
asked AS (
    SELECT kind, request_id, stored_at_end IS TRUE AS is_loaded
    FROM (SELECT kind, request_id, session_id FROM view_requests
          WHERE kind IN ('history', 'stint', 'compare')
          UNION ALL
          SELECT 'pit', request_id, session_id
          FROM pit_requests SEMI JOIN evidence USING (request_id))
    LEFT JOIN loaded USING (session_id)),
answers AS (
    SELECT 'history' AS kind, request_id, list(lap_number ORDER BY lap_number) AS lap_numbers,
           list(lap_time_s ORDER BY lap_number) AS lap_times_s,
           list(track_temp ORDER BY lap_number) AS track_temps
    FROM ({LAP_HISTORY_SQL}) GROUP BY request_id
    UNION ALL BY NAME
    SELECT 'stint' AS kind, request_id, list(stint ORDER BY stint) AS stint_numbers,
           list(degradation_per_lap_s ORDER BY stint) AS degradations
    FROM ({STINT_LOOKUP_SQL}) GROUP BY request_id
    UNION ALL BY NAME
    SELECT 'compare' AS kind, request_id, avg_1, avg_2, best_1, best_2 FROM ({COMPARE_DRIVERS_SQL})
    UNION ALL BY NAME
    SELECT 'pit' AS kind, request_id, last_lap_s, trend, window_start, window_end
    FROM evidence WHERE status = 'ok')
SELECT kind, request_id, coalesce(found, if(is_loaded, 'no_data', 'not_loaded')) AS status,
       a.* EXCLUDE (kind, request_id, is_loaded, found)
FROM asked LEFT JOIN (SELECT *, true AS is_loaded, 'ok' AS found FROM answers) a
    USING (kind, request_id, is_loaded)
"""
