"""DuckDB reference queries for the race state and advisor jobs."""

DISTINCT_STATES_SQL = "SELECT DISTINCT ON (state_id) * FROM race_states"

TIRE_CONDITION_SQL = f"""
WITH scored AS (
    SELECT *, if(tire.age IS NULL, NULL, greatest(10 - tire.age / 3, 1)) AS score
    FROM ({DISTINCT_STATES_SQL}))
SELECT state_id, round(score, 1) AS condition_score,
       CASE WHEN score IS NULL THEN NULL
            WHEN tire.compound = 'SOFT' AND tire.age > 15 THEN 'High'
            WHEN tire.compound = 'MEDIUM' AND tire.age > 20 THEN 'High'
            WHEN tire.compound = 'HARD' AND tire.age > 30 THEN 'Medium'
            ELSE 'Low' END AS cliff_risk,
       CASE WHEN score IS NULL THEN NULL
            WHEN cliff_risk = 'High' OR score < 4 THEN 'Pit now'
            WHEN cliff_risk = 'Medium' OR score < 6 THEN 'Monitor closely'
            ELSE 'Can extend' END AS tire_advice,
       fuel.laps_remaining_on_fuel < 5 AS fuel_critical,
       coalesce(len([t FOR t IN tire.temperatures IF t > 110 AND NOT isnan(t)]), 0) > 0
           AS overheating
FROM scored
"""

RACE_CONTROL_ADVICE_SQL = f"""
SELECT state_id,
       CASE WHEN race_control.red_flag THEN 'red_flag'
            WHEN race_control.safety_car THEN 'safety_car'
            WHEN race_control.virtual_safety_car THEN 'virtual_safety_car'
            WHEN len(race_control.yellow_flags) > 0 THEN 'yellow' ELSE 'clear' END AS situation,
       CASE situation WHEN 'red_flag' THEN 'Critical' WHEN 'yellow' THEN 'Minor'
                      WHEN 'clear' THEN 'Normal' ELSE 'Significant' END AS severity,
       situation NOT IN ('yellow', 'clear') AS pit_window_open,
       CASE situation WHEN 'yellow' THEN 'Wait for SC' WHEN 'clear' THEN 'Pit on schedule'
                      ELSE 'Pit now' END AS control_advice
FROM ({DISTINCT_STATES_SQL})
"""

PIT_THRESHOLD_DECISIONS_SQL = f"""
SELECT state_id,
       CASE tire.compound
           WHEN 'SOFT' THEN if(tire.age > 15, 0.25, 0.35)
           WHEN 'MEDIUM' THEN
               if(tire.age > 17, if(wear > 0.07 AND NOT isnan(wear), 0.25, 0.30), 0.40)
           WHEN 'HARD' THEN if(tire.age > 25, 0.35, 0.40)
           ELSE 0.35 END::DOUBLE AS threshold,
       p >= threshold AS should_pit, greatest(p, 1 - p) AS confidence
FROM (SELECT *, if(isnan(pit_score), NULL, pit_score) AS p, tire.degradation_rate AS wear
      FROM ({DISTINCT_STATES_SQL}))
"""

COMPETITOR_THREATS_SQL = f"""
WITH states AS ({DISTINCT_STATES_SQL}),
listed AS (
    SELECT state_id, position, tire.age AS age, unnest(rivals) AS r,
           generate_subscripts(rivals, 1) AS place
    FROM states),
chosen AS (
    SELECT state_id,
           first(r ORDER BY r.gap_to_us < 0, abs(r.gap_to_us), place) AS threat,
           first(r ORDER BY place) FILTER (r.gap_to_us > 0 AND r.tire_age > age + 5) AS target,
           first(r ORDER BY place) FILTER (r.gap_to_us < 0 AND r.tire_age < age - 5) AS chaser
    FROM listed
    WHERE r.gap_to_us <> 0 AND abs(r.gap_to_us) < 20 AND (r.position = position) IS NOT TRUE
    GROUP BY ALL)
SELECT state_id, threat.driver AS main_threat, target.driver AS undercut_target,
       CASE WHEN target IS NULL THEN 'Low' WHEN target.gap_to_us < 15 THEN 'High'
            ELSE 'Medium' END AS feasibility,
       if(target IS NULL, 'Pit on schedule', 'Pit early') AS rival_advice,
       if(target IS NULL, NULL, current_lap + 3) AS undercut_by_lap,
       chaser.driver AS risk_driver,
       CASE WHEN chaser IS NULL THEN 'Low' WHEN chaser.gap_to_us > -10 THEN 'High'
            ELSE 'Medium' END AS risk_level,
       if(chaser IS NULL, NULL, current_lap + 2) AS expected_pit_lap
FROM states LEFT JOIN chosen USING (state_id)
"""

STRATEGY_VOTES_SQL = f"""
WITH counted AS (
    SELECT state_id, tire.compound AS compound,
           if(should_pit, 2, 0) + if(tire_advice = 'Pit now', 1, 0)
               + if(rival_advice = 'Pit early', 1, 0) + if(feasibility = 'High', 1, 0)
               + if(pit_window_open, 3, 0) AS pit_votes,
           if(should_pit, 0, 2) + if(tire_advice = 'Can extend', 1, 0) AS stay_votes,
           pit_votes > stay_votes AS stops
    FROM ({DISTINCT_STATES_SQL})
    JOIN ({PIT_THRESHOLD_DECISIONS_SQL}) USING (state_id)
    JOIN ({TIRE_CONDITION_SQL}) USING (state_id)
    JOIN ({COMPETITOR_THREATS_SQL}) USING (state_id)
    JOIN ({RACE_CONTROL_ADVICE_SQL}) USING (state_id))
SELECT state_id, pit_votes, stay_votes, if(stops, 'PIT_NOW', 'STAY_OUT') AS decision,
       if(stops, if(compound = 'MEDIUM', 'HARD', 'MEDIUM'), compound) AS target_tire,
       if(stops, NULL, 5) AS laps_to_wait,
       greatest(pit_votes, stay_votes) / (pit_votes + stay_votes) AS confidence
FROM counted
"""

ADVICE_SIGNALS_SQL = r"""
WITH found AS (
    SELECT reply_id, regexp_extract(body, 'P([0-9]+)', 1) AS place,
           regexp_extract(body, '(?i)probability[:[:space:]]+([0-9]+(\.[0-9]+)?)', 1) AS chance,
           regexp_extract(body, '(?i)lap[:[:space:]]+([0-9]+)', 1) AS lap
    FROM advisor_replies WHERE kind = 'advice')
SELECT reply_id, if(len(place) <= 9, try_cast(place AS INT), NULL) AS position,
       try_cast(chance AS DOUBLE) / 100 AS pit_probability,
       if(len(lap) <= 9, try_cast(lap AS INT), NULL) AS pit_lap
FROM found
"""

ADVISOR_DECISIONS_SQL = f"""
WITH replies AS (
    SELECT *, if(json_valid(body), body, 'null') AS doc FROM advisor_replies
    WHERE kind = 'decision'),
members AS (
    SELECT reply_id, e.key, e.value, e.type FROM replies, json_each(doc) e
    WHERE json_type(doc) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY reply_id, e.key ORDER BY e.id DESC) = 1),
usable AS (
    SELECT reply_id,
           max(if(key = 'decision' AND type = 'VARCHAR', value ->> '$', NULL)) AS decision,
           max(if(key = 'target_tire' AND type = 'VARCHAR', value ->> '$', NULL)) AS target_tire,
           max(if(key = 'laps_to_wait' AND type LIKE '%BIGINT', try_cast(value AS INT), NULL))
               AS laps_to_wait,
           max(if(key = 'confidence' AND type IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
                  nullif(try_cast(value AS DOUBLE), 'NaN'), NULL)) AS confidence
    FROM members GROUP BY ALL
    HAVING decision IS NOT NULL AND confidence IS NOT NULL
       AND bool_or(key = 'reasoning' AND type = 'VARCHAR'))
SELECT reply_id, state_id, if(u.decision IS NULL, 'rule_based', 'advisor') AS method,
       coalesce(u.decision, v.decision) AS decision,
       if(method = 'advisor', u.target_tire, v.target_tire) AS target_tire,
       if(method = 'advisor', u.laps_to_wait, v.laps_to_wait) AS laps_to_wait,
       coalesce(u.confidence, v.confidence) AS confidence
FROM replies JOIN ({STRATEGY_VOTES_SQL}) v USING (state_id) LEFT JOIN usable u USING (reply_id)
"""
