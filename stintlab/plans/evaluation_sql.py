"""DuckDB reference queries for the evaluation jobs that produce exact results."""

from stintlab.plans.datasets_sql import (
    DRY_TRAINING_LAPS_SQL,
    HISTOGRAM_SQL,
    PIT_FEATURES_SQL,
)
from stintlab.plans.decisions_sql import DISTINCT_STATES_SQL

PREDICTION_ERRORS_SQL = f"""
WITH paired AS (
    SELECT *, lag(ms) OVER (PARTITION BY session_id, driver, stint ORDER BY lap_number) AS before_ms
    FROM ({DRY_TRAINING_LAPS_SQL}) WHERE stint IS NOT NULL AND ms BETWEEN 70000 AND 110000)
SELECT session_id, driver, lap_number, compound, lap_time_s AS actual_s,
       before_ms / 1000 AS predicted_s, (before_ms - ms) / 1000 AS error_s,
       abs(error_s) AS abs_error_s, 100 * error_s / actual_s AS error_pct
FROM paired WHERE before_ms IS NOT NULL
"""

REGRESSION_METRICS_SQL = f"""
SELECT coalesce(compound, 'ALL') AS compound, count(*) AS predictions, avg(abs_error_s) AS mae,
       avg(error_s * error_s) AS mse, sqrt(mse) AS rmse,
       if(count(DISTINCT actual_s) > 1, 1 - mse / var_pop(actual_s), NULL) AS r2,
       avg(abs(error_pct)) AS mape, quantile_cont(abs_error_s, 0.5) AS median_ae,
       quantile_cont(abs_error_s, 0.9) AS p90_ae
FROM ({PREDICTION_ERRORS_SQL}) e GROUP BY ROLLUP (e.compound)
"""

PREDICTION_ERROR_HISTOGRAM_SQL = f"""
WITH observed AS (
    SELECT 'all' AS split, 'error' AS feature, 50 AS wanted, error_s AS value
    FROM ({PREDICTION_ERRORS_SQL}))
SELECT bin, bin_start, bin_end, n AS predictions FROM ({HISTOGRAM_SQL})
"""

LABELED_SCORES_SQL = f"""
SELECT pit_score, should_pit
FROM ({DISTINCT_STATES_SQL}) s JOIN ({PIT_FEATURES_SQL}) f
    ON f.session_id = s.session_id AND f.driver = s.driver AND f.lap_number = s.current_lap
WHERE NOT isnan(pit_score)
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH confusion AS (
    SELECT count(*) FILTER (should_pit = 1 AND pit_score > 0.5) AS tp,
           count(*) FILTER (should_pit = 0 AND pit_score > 0.5) AS fp,
           count(*) FILTER (should_pit = 1 AND pit_score <= 0.5) AS fn,
           count(*) FILTER (should_pit = 0 AND pit_score <= 0.5) AS tn
    FROM ({LABELED_SCORES_SQL})),
classes AS (
    SELECT scope, support, if(calls = 0, 0, hits / calls) AS p,
           if(support = 0, 0, hits / support) AS r, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM (SELECT 'pit' AS scope, tp AS hits, tp + fp AS calls, tp + fn AS support FROM confusion
          UNION ALL SELECT 'stay', tn, tn + fn, tn + fp FROM confusion)),
scopes AS (
    SELECT * FROM classes
    UNION ALL SELECT 'macro', sum(support), avg(p), avg(r), avg(f) FROM classes
    UNION ALL SELECT 'weighted', sum(support), sum(p * support) / greatest(sum(support), 1),
                     sum(r * support) / greatest(sum(support), 1),
                     sum(f * support) / greatest(sum(support), 1) FROM classes)
SELECT scope, support::BIGINT AS support, p AS "precision", r AS recall, f AS f1,
       (tp + tn) / greatest(tp + fp + fn + tn, 1) AS accuracy, tp, fp, fn, tn
FROM scopes, confusion
"""

ROC_PR_CURVES_SQL = f"""
WITH scores AS (
    SELECT pit_score AS threshold, sum(should_pit) AS stops, sum(1 - should_pit) AS stays
    FROM ({LABELED_SCORES_SQL}) GROUP BY ALL),
points AS (
    SELECT row_number() OVER falling AS point, threshold,
           sum(stops) OVER falling::BIGINT AS tp, sum(stays) OVER falling::BIGINT AS fp,
           tp / nullif(sum(stops) OVER (), 0) AS recall,
           fp / nullif(sum(stays) OVER (), 0) AS false_positive_rate, tp / (tp + fp) AS "precision"
    FROM scores WINDOW falling AS (ORDER BY threshold DESC)),
strips AS (
    SELECT (false_positive_rate - lag(false_positive_rate, 1, 0) OVER along)
               * (recall + lag(recall, 1, 0) OVER along) / 2 AS roc,
           (recall - lag(recall, 1, 0) OVER along)
               * ("precision" + lag("precision", 1, 1) OVER along) / 2 AS pr
    FROM points WINDOW along AS (ORDER BY point))
SELECT * FROM points, (SELECT sum(roc) AS roc_auc, sum(pr) AS pr_auc FROM strips)
"""
