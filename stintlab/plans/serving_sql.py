"""DuckDB SQL reference query for the linear stint forecast."""

from stintlab.plans.datasets_sql import IQR_FILTERED_LAPS_SQL
from stintlab.plans.requests_sql import PIT_REQUEST_EVIDENCE_SQL

RECURSIVE_LINEAR_FORECAST_SQL = f"""
WITH RECURSIVE steady AS ({IQR_FILTERED_LAPS_SQL}),
pairs AS (
    SELECT l.session_id, l.compound, e.lap_time_s AS x, l.tire_age AS z, l.lap_time_s AS y
    FROM steady l JOIN steady e ON e.session_id = l.session_id AND e.driver = l.driver
                               AND e.stint = l.stint AND e.lap_number = l.lap_number - 1),
fits AS (
    SELECT session_id, compound AS current_compound,
           var_pop(x) * var_pop(z) - covar_pop(x, z) ** 2 AS det,
           (covar_pop(x, y) * var_pop(z) - covar_pop(z, y) * covar_pop(x, z)) / det AS b,
           (covar_pop(z, y) * var_pop(x) - covar_pop(x, y) * covar_pop(x, z)) / det AS c,
           avg(y) - b * avg(x) - c * avg(z) AS a
    FROM pairs GROUP BY session_id, compound
    HAVING count(*) >= 30 AND det > 1e-11 * var_pop(x) * var_pop(z)),
asked AS (
    SELECT request_id, current_lap, horizon, last_lap_s, a, b, c
    FROM ({PIT_REQUEST_EVIDENCE_SQL}) JOIN pit_requests USING (request_id)
    LEFT JOIN fits USING (session_id, current_compound)
    WHERE status = 'ok' AND len(earlier_laps_ms) >= 10),
steps AS (
    SELECT request_id, 0 AS step, last_lap_s AS predicted_s FROM asked
    UNION ALL
    SELECT request_id, step + 1,
           coalesce(a + b * predicted_s + c * (step + 1), last_lap_s + 0.02 * (step + 1))
    FROM steps JOIN asked USING (request_id) WHERE step < horizon)
SELECT request_id, step, current_lap + step - 1 AS lap_number,
       if(a IS NULL, 'fallback', 'fitted') AS method, predicted_s
FROM steps JOIN asked USING (request_id) WHERE step > 0
"""
