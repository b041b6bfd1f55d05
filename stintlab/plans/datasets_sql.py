"""DuckDB reference queries for the training dataset jobs."""

from stintlab.plans.pace_sql import DISTINCT_LAPS_SQL, WEATHER_SAMPLES_SQL

TRAINING_LAPS_SQL = f"""
WITH medians AS (
    SELECT session_id, median(track_temp) AS track, median(air_temp) AS air
    FROM ({WEATHER_SAMPLES_SQL}) GROUP BY ALL)
SELECT session_id, driver, lap_number, replace(season || '_' || event_name, ' ', '_') AS race,
       lap_time_ms / 1000 AS lap_time_s, compound, tire_age, stint,
       coalesce(track, 30) AS track_temp, coalesce(air, 25) AS air_temp
FROM ({DISTINCT_LAPS_SQL}) JOIN race_sessions USING (session_id)
LEFT JOIN medians USING (session_id)
WHERE session_name = 'Race' AND lap_time_ms IS NOT NULL AND compound IS NOT NULL
  AND tire_age IS NOT NULL AND is_accurate IS NOT NULL
"""

DRY_TRAINING_LAPS_SQL = f"""
SELECT *, round(lap_time_s * 1000)::BIGINT AS ms
FROM ({TRAINING_LAPS_SQL}) WHERE compound IN ('SOFT', 'MEDIUM', 'HARD')
"""

PIT_FEATURES_SQL = f"""
SELECT session_id, driver, lap_number, tire_age, compound,
       lap_number / nullif(max(lap_number) OVER (PARTITION BY session_id), 0) AS race_progress,
       row_number() OVER (PARTITION BY session_id, lap_number ORDER BY ms, driver)::INT AS position,
       track_temp, air_temp,
       (lag(ms, 1) OVER car - lag(ms, 5) OVER car) / 1000 / 5 AS degradation_rate, lap_time_s,
       if(max(stint) OVER (car ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) > max(stint) OVER car,
          1, 0) AS should_pit
FROM ({DRY_TRAINING_LAPS_SQL})
WINDOW car AS (PARTITION BY session_id, driver ORDER BY lap_number),
       whole_car AS (PARTITION BY session_id, driver)
QUALIFY count(*) OVER whole_car >= 10 AND ms > 0
    AND row_number() OVER car BETWEEN 6 AND count(*) OVER whole_car - 3
"""

IQR_FILTERED_LAPS_SQL = f"""
WITH dry AS ({DRY_TRAINING_LAPS_SQL}),
quartiles AS (
    SELECT session_id, quantile_cont(ms, 0.25) AS q1, quantile_cont(ms, 0.75) AS q3
    FROM dry GROUP BY ALL)
SELECT dry.* EXCLUDE (ms), q1 / 1000 AS q1_s, q3 / 1000 AS q3_s
FROM dry JOIN quartiles USING (session_id)
WHERE ms BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""

CATEGORY_CODES_SQL = f"""
WITH counted AS (
    SELECT feature, value, count(*) AS laps
    FROM (SELECT unnest(['compound', 'driver', 'race']) AS feature,
                 unnest([compound, driver, race]) AS value
          FROM ({IQR_FILTERED_LAPS_SQL}))
    GROUP BY ALL)
SELECT feature, value, (rank() OVER (PARTITION BY feature ORDER BY value) - 1)::INT AS code, laps
FROM counted
"""

CODED_LAPS_SQL = f"""
SELECT *, dense_rank() OVER (ORDER BY compound) - 1 AS compound_code,
       dense_rank() OVER (ORDER BY driver) - 1 AS driver_code,
       dense_rank() OVER (ORDER BY race) - 1 AS race_code,
       lag(lap_time_s, 1, lap_time_s) OVER car AS prev_lap_s, row_number() OVER car AS n
FROM ({IQR_FILTERED_LAPS_SQL}) WINDOW car AS (PARTITION BY session_id, driver ORDER BY lap_number)
"""


def _z_score_sql(column: str) -> str:
    z_score = f"({column} - avg({column}) OVER ()) / stddev_pop({column}) OVER ()"
    return f"if(min({column}) OVER () = max({column}) OVER (), 0, {z_score})"


STANDARDIZED_FEATURES_SQL = f"""
SELECT session_id, driver, lap_number, prev_lap_s,
       {_z_score_sql("lap_number")} AS z_lap, {_z_score_sql("tire_age")} AS z_age,
       {_z_score_sql("track_temp")} AS z_track, {_z_score_sql("air_temp")} AS z_air,
       {_z_score_sql("compound_code")} AS z_compound,
       {_z_score_sql("driver_code")} AS z_driver, {_z_score_sql("race_code")} AS z_race,
       {_z_score_sql("prev_lap_s")} AS z_prev, {_z_score_sql("lap_time_s")} AS z_target
FROM ({CODED_LAPS_SQL})
"""

LAP_SEQUENCES_SQL = f"""
SELECT session_id, driver, lap_number,
       list([lap_number, tire_age, track_temp, air_temp, compound_code, driver_code, race_code,
             prev_lap_s])
           OVER (PARTITION BY session_id, driver ORDER BY lap_number
                 ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS steps,
       lap_time_s AS target_s
FROM ({CODED_LAPS_SQL}) QUALIFY len(steps) = 10
"""

TARGET_LAPS_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY driver, race, session_id, lap_number) AS sequence_no,
           count(*) OVER ()::DOUBLE AS total
    FROM ({CODED_LAPS_SQL}) WHERE n > 10)
SELECT *, CASE WHEN sequence_no <= floor(0.7 * total) THEN 'train'
               WHEN sequence_no <= floor(0.7 * total) + floor(0.15 * total) THEN 'validation'
               ELSE 'test' END AS split
FROM numbered
"""

ORDERED_SPLIT_SQL = f"""
SELECT session_id, driver, lap_number, sequence_no, split FROM ({TARGET_LAPS_SQL})
"""

DATASET_SUMMARY_SQL = f"""
SELECT CASE WHEN grouping(compound) = 0 THEN 'compound' WHEN grouping(race) = 0 THEN 'race'
            ELSE 'all' END AS level,
       coalesce(compound, race, 'ALL') AS value, count(*) AS laps,
       count(DISTINCT driver) AS drivers, count(DISTINCT race) AS races,
       count(DISTINCT compound) AS compounds
FROM ({TRAINING_LAPS_SQL}) GROUP BY GROUPING SETS ((), (compound), (race))
"""

SPLIT_PROFILE_SQL = f"""
SELECT split, count(*) AS laps, count(DISTINCT session_id) AS races,
       count(DISTINCT driver) AS drivers, avg(lap_time_s) AS mean_s, stddev(lap_time_s) AS std_s,
       min(lap_time_s) AS min_s, max(lap_time_s) AS max_s,
       avg(track_temp) AS track_mean, stddev(track_temp) AS track_std,
       avg(air_temp) AS air_mean, stddev(air_temp) AS air_std,
       count(*) FILTER (compound = 'SOFT') / count(*) AS soft_share,
       count(*) FILTER (compound = 'MEDIUM') / count(*) AS medium_share,
       count(*) FILTER (compound = 'HARD') / count(*) AS hard_share,
       avg(tire_age) AS age_mean, max(tire_age) AS age_max
FROM ({TARGET_LAPS_SQL}) GROUP BY ALL
"""

# Expects an `observed` table with columns split, feature, wanted (the bin count) and value.
HISTOGRAM_SQL = """
WITH ranges AS (
    SELECT split, feature, min(value) AS lo, max(value) AS hi,
           if(hi - lo > 1e-9, max(wanted), 1) AS bins
    FROM observed GROUP BY split, feature),
binned AS (
    SELECT split, feature, value,
           if(bins = 1, 0, least(floor(bins * (value - lo) / (hi - lo) + 1e-9), bins - 1)) AS bin
    FROM observed JOIN ranges USING (split, feature))
SELECT split, feature, bin::INT AS bin, lo + (hi - lo) * bin / bins AS bin_start,
       lo + (hi - lo) * (bin + 1) / bins AS bin_end, count(value) AS n
FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges) LEFT JOIN binned USING (split, feature, bin)
GROUP BY ALL
"""

SPLIT_HISTOGRAMS_SQL = f"""
WITH observed AS (
    SELECT split, unnest(['lap_time_s', 'track_temp', 'tire_age', 'lap_number']) AS feature,
           unnest([50, 30, 40, 58]) AS wanted,
           unnest([lap_time_s, track_temp, tire_age, lap_number]) AS value
    FROM ({TARGET_LAPS_SQL}))
SELECT * RENAME (n AS laps) FROM ({HISTOGRAM_SQL})
"""

RACE_PACE_RANKING_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY split ORDER BY mean_s, session_id)::INT AS pace_rank
FROM (SELECT split, session_id, race, count(*) AS laps,
             sum(round(lap_time_s * 1000)) / count(*) / 1000 AS mean_s
      FROM ({TARGET_LAPS_SQL}) GROUP BY ALL)
"""

CLASS_BALANCE_SQL = f"""
WITH counted AS (
    SELECT coalesce(compound, 'ALL') AS compound, count(*) AS samples,
           count(*) FILTER (should_pit = 1) AS pit_samples,
           count(*) FILTER (should_pit = 0) AS stay_samples
    FROM ({PIT_FEATURES_SQL}) f GROUP BY ROLLUP (f.compound))
SELECT *, pit_samples / nullif(samples, 0) AS pit_share,
       samples / nullif(max(samples) OVER (), 0) AS compound_share,
       stay_samples / nullif(pit_samples, 0) AS positive_weight
FROM counted
"""
