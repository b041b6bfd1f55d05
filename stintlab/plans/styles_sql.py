"""DuckDB SQL reference queries for the driving-style jobs."""

from stintlab.plans.pace_sql import CAR_PACE_SQL, RACING_LAPS_SQL
from stintlab.plans.stints_sql import STINT_DEGRADATION_SQL

STYLE_METRICS_SQL = f"""
WITH openings AS (
    SELECT session_id, driver, stint,
           list_avg(list(lap_time_s ORDER BY lap_number)[1:3]) AS opening_s
    FROM ({RACING_LAPS_SQL}) GROUP BY session_id, driver, stint),
wear AS (
    SELECT session_id, driver, avg(degradation_per_lap_s) AS wear_s, avg(total_laps) AS length,
           avg(opening_s) AS opening_s, count(*) AS total_stints
    FROM ({STINT_DEGRADATION_SQL}) JOIN openings USING (session_id, driver, stint) GROUP BY ALL)
SELECT session_id, driver,
       floor((avg_s + 1e-9) * 1e3 + 0.5) / 1e3 AS avg_pace,
       floor((std_s + 1e-9) * 1e3 + 0.5) / 1e3 AS pace_consistency,
       floor((wear_s + 1e-9) * 1e4 + 0.5) / 1e4 AS avg_degradation,
       floor((length + 1e-9) * 1e1 + 0.5) / 1e1 AS avg_stint_length,
       floor((opening_s + 1e-9) * 1e3 + 0.5) / 1e3 AS new_tire_attack,
       total_stints
FROM wear JOIN ({CAR_PACE_SQL}) USING (session_id, driver)
"""

EXACT_STYLE_METRICS_SQL = f"""
SELECT session_id, driver, COLUMNS('^(avg|pace)_')::DECIMAL(12, 4) FROM ({STYLE_METRICS_SQL})
"""

STYLE_VS_FIELD_SQL = f"""
WITH pace AS (
    SELECT session_id, avg(lap_time_ms) / 1000 AS field_pace FROM ({RACING_LAPS_SQL}) GROUP BY ALL),
wear AS (
    SELECT session_id, avg(degradation_per_lap_s) AS field_degradation
    FROM ({STINT_DEGRADATION_SQL}) GROUP BY ALL)
SELECT session_id, driver, field_pace, field_degradation, avg_pace - field_pace AS pace_vs_field,
       avg_degradation - field_degradation AS degradation_vs_field,
       CASE WHEN pace_vs_field < -0.5 - 1e-9 AND degradation_vs_field > 0.01 + 1e-9
                THEN 'Aggressive'
            WHEN pace_vs_field > 0.5 + 1e-9 AND degradation_vs_field < -0.01 - 1e-9
                THEN 'Conservative'
            ELSE 'Balanced' END AS style
FROM ({STYLE_METRICS_SQL}) JOIN pace USING (session_id) JOIN wear USING (session_id)
"""

STYLE_PAIR_LABELS_SQL = f"""
WITH figures AS ({EXACT_STYLE_METRICS_SQL}),
pairs AS (
    SELECT request_id, a.avg_pace - b.avg_pace AS p, a.avg_degradation - b.avg_degradation AS d
    FROM view_requests r
    JOIN figures a ON a.session_id = r.session_id AND a.driver = r.driver
    JOIN figures b ON b.session_id = r.session_id AND b.driver = r.other_driver
    WHERE kind = 'compare')
SELECT request_id, p::DOUBLE AS pace_diff, d::DOUBLE AS degradation_diff,
       CASE WHEN p < -0.5 THEN if(d > 0.02, 'Aggressive (Fast but hard on tires)',
                                  'Aggressive (Fast and tire-friendly)')
            WHEN p > 0.5 THEN if(d < -0.02, 'Conservative (Slow but tire-saving)',
                                 'Conservative (Slow pace)')
            ELSE 'Balanced' END AS style,
       CASE WHEN p > 0.5 THEN if(d < -0.02, 'Aggressive (Fast but hard on tires)',
                                 'Aggressive (Fast and tire-friendly)')
            WHEN p < -0.5 THEN if(d > 0.02, 'Conservative (Slow but tire-saving)',
                                  'Conservative (Slow pace)')
            ELSE 'Balanced' END AS other_style,
       CASE WHEN p < -0.3 THEN if(d > 0.015, 'Aggressive', 'Optimal')
            WHEN p > 0.3 AND d < -0.015 THEN 'Conservative'
            WHEN p > 0 AND d > 0 THEN 'Struggling' ELSE 'Balanced' END AS reading,
       CASE WHEN p < -0.3 THEN if(d > 0.015, 'Aggressive/Conservative', 'Optimal/Sub-optimal')
            WHEN p > 0.3 AND d > 0 THEN 'Struggling/Optimal'
            ELSE 'Conservative/Balanced' END AS badges
FROM pairs
"""

DRIVING_STYLE_REPORT_SQL = f"""
WITH figures AS ({EXACT_STYLE_METRICS_SQL}),
pairs AS (
    SELECT a.session_id, a.driver, b.driver AS baseline_driver, a.avg_pace - b.avg_pace AS p,
           a.avg_degradation - b.avg_degradation AS d, if(d > 0, 11, 0) AS cost,
           a.pace_consistency - b.pace_consistency AS c,
           a.avg_stint_length - b.avg_stint_length AS s
    FROM figures a JOIN figures b ON b.session_id = a.session_id AND b.driver <> a.driver
    QUALIFY row_number()
        OVER (PARTITION BY a.session_id, a.driver ORDER BY b.avg_degradation, b.driver) = 1)
SELECT session_id, driver, baseline_driver, p::DOUBLE AS pace_diff, d::DOUBLE AS degradation_diff,
       c::DOUBLE AS consistency_diff, s::DOUBLE AS stint_length_diff,
       floor(abs(d) * 100)::INT AS pit_shift_laps, if(d > 0, 'earlier', 'later') AS pit_direction,
       cost::DOUBLE AS pit_cost_s, (50 * p - cost)::DOUBLE AS net_advantage_s,
       if(50 * p < cost, 'Aggressive style wins', 'Conservative style wins') AS verdict,
       (50 * p + cost)::DOUBLE AS race_time_delta_s
FROM pairs
"""

STYLE_VS_BASELINE_SQL = f"""
WITH figures AS ({EXACT_STYLE_METRICS_SQL}),
asked AS (
    SELECT request_id, kind, session_id, driver,
           coalesce(other_driver, baseline_driver) AS other_driver
    FROM view_requests LEFT JOIN ({DRIVING_STYLE_REPORT_SQL}) USING (session_id, driver)
    WHERE kind = 'compare'),
labels AS (WITH view_requests AS (SELECT * FROM asked) SELECT * FROM ({STYLE_PAIR_LABELS_SQL})),
pairs AS (
    SELECT request_id, b.driver AS baseline_driver, a.avg_pace - b.avg_pace AS p,
           a.avg_degradation - b.avg_degradation AS d, 11 * (d > 0)::INT AS cost,
           a.pace_consistency - b.pace_consistency AS c,
           a.avg_stint_length - b.avg_stint_length AS s,
           CASE WHEN a.driver IS NULL THEN 'no_driver_data'
                WHEN b.driver IS NULL THEN 'no_baseline_data' ELSE 'ok' END AS status
    FROM asked r
    LEFT JOIN figures a ON a.session_id = r.session_id AND a.driver = r.driver
    LEFT JOIN figures b ON b.session_id = a.session_id AND b.driver = r.other_driver)
SELECT request_id, status, baseline_driver, pace_diff, degradation_diff,
       c::DOUBLE AS consistency_diff, s::DOUBLE AS stint_length_diff,
       floor(abs(d) * 100)::INT AS pit_shift_laps,
       CASE WHEN d > 0 THEN 'earlier' WHEN d <= 0 THEN 'later' END AS pit_direction,
       cost::DOUBLE AS pit_cost_s, (50 * p - cost)::DOUBLE AS net_advantage_s,
       CASE WHEN 50 * p < cost THEN 'Aggressive style wins'
            WHEN 50 * p >= cost THEN 'Conservative style wins' END AS verdict,
       (50 * p + cost)::DOUBLE AS race_time_delta_s, style, other_style AS baseline_style
FROM pairs LEFT JOIN labels USING (request_id)
"""
