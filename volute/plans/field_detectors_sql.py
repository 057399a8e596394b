"""DuckDB SQL equivalents of the jobs in ``field_detectors``."""

from volute.plans.shared_sql import ALL_SENSORS, CONFUSION_COUNTS, F1, PREDICTIONS_CTES

_MAIN_DETECTOR = "(SELECT * FROM predictions WHERE model_name = 'field_a')"

JOIN_PREDICTIONS = f"""
WITH {PREDICTIONS_CTES}
SELECT reading_id, pump_id, ts, operational_hr, label, score, broken_pred
FROM filled LEFT JOIN {_MAIN_DETECTOR} USING (reading_id)"""

ACTUAL_OR_PREDICTED = f"""
WITH {PREDICTIONS_CTES}
SELECT reading_id, pump_id, ts, label, broken_pred,
    CASE WHEN label = 0 THEN 'FP' WHEN broken_pred = 1 THEN 'TP' WHEN broken_pred = 0 THEN 'FN' ELSE 'UNSCORED' END
        AS outcome
FROM readings LEFT JOIN {_MAIN_DETECTOR} USING (reading_id) WHERE label = 1 OR broken_pred = 1"""

PREDICTED_FAILURES = f"""
WITH {PREDICTIONS_CTES}
SELECT model_name, reading_id, pump_id, ts, {ALL_SENSORS}, operational_hr, label, score,
    count(*) OVER (PARTITION BY model_name) AS n_flagged
FROM predictions JOIN cleaned USING (reading_id) WHERE broken_pred = 1"""

CONFUSION_MATRIX = f"""
WITH {PREDICTIONS_CTES}
SELECT model_name, actual, predicted, count(*) FILTER (label = actual AND broken_pred = predicted) AS n
FROM judged, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted) GROUP BY ALL"""

CLASSIFICATION_METRICS = f"""
WITH {PREDICTIONS_CTES}
SELECT *, (tp + tn) / (tp + tn + fp + fn) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 1) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, {F1} AS f1,
    coalesce((tp::HUGEINT * tn - fp::HUGEINT * fn)
        / nullif(sqrt(tp + fp) * sqrt(tp + fn) * sqrt(tn + fp) * sqrt(tn + fn), 0), 0) AS mcc,
    fp / nullif(fp + tn, 0) AS false_positive_rate, fp / nullif(fp + tp, 0) AS false_discovery_rate
FROM (SELECT model_name, {CONFUSION_COUNTS} FROM judged GROUP BY model_name)"""


def _auc_sql(group_keys: str, table: str) -> str:
    """Build a query for the ROC AUC (using the rank-sum formula) and average precision of each group."""
    return f"""
    SELECT {group_keys}, count(*) AS n, count(*) FILTER (label = 1) AS n_failures,
        (sum(mid_rank) FILTER (label = 1) - n_failures * (n_failures + 1) / 2)
            / nullif(n_failures * (n - n_failures), 0) AS roc_auc,
        avg(failure_share) FILTER (label = 1) AS average_precision
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
            avg(label) OVER (PARTITION BY {group_keys} ORDER BY score DESC) AS failure_share
        FROM {table} WINDOW rising AS (PARTITION BY {group_keys} ORDER BY score))
    GROUP BY {group_keys}"""


AREA_UNDER_CURVES = f"WITH {PREDICTIONS_CTES} {_auc_sql('model_name', 'judged')}"

EXACT_MONTHLY_AUC = f"""
WITH {PREDICTIONS_CTES},
monthly AS (SELECT *, date_trunc('month', ts)::DATE AS month_start FROM judged WHERE ts IS NOT NULL)
SELECT * EXCLUDE (average_precision) FROM ({_auc_sql("model_name, month_start", "monthly")})"""

THRESHOLD_CURVE = f"""
WITH {PREDICTIONS_CTES},
cuts AS (
    SELECT DISTINCT model_name, score AS threshold,
        count(*) FILTER (label = 1) OVER falling AS tp, count(*) FILTER (label = 0) OVER falling AS fp,
        count(*) FILTER (label = 1) OVER model AS failures, count(*) FILTER (label = 0) OVER model AS others
    FROM judged WINDOW model AS (PARTITION BY model_name), falling AS (PARTITION BY model_name ORDER BY score DESC))
SELECT model_name, threshold, tp, fp, tp / (tp + fp) AS precision, coalesce(tp / nullif(failures, 0), 0) AS recall,
    fp / nullif(others, 0) AS false_positive_rate, 2 * tp / (tp + fp + failures) AS f1,
    row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1 AS is_best
FROM cuts"""

SCORE_CALIBRATION = f"""
WITH {PREDICTIONS_CTES},
bins AS (SELECT model_name, unnest(range(10))::INT AS bin FROM (SELECT DISTINCT model_name FROM judged))
SELECT model_name, bin, count(score) AS n, count(*) FILTER (label = 1) AS n_failures, avg(score) AS mean_score,
    avg(label) AS failure_rate
FROM bins LEFT JOIN (SELECT *, least(floor(10 * score), 9)::INT AS bin FROM judged) USING (model_name, bin)
GROUP BY ALL"""

METRICS_BY_SITE_AND_TYPE = f"""
WITH {PREDICTIONS_CTES},
placed AS (
    SELECT model_name, label, broken_pred, grain,
        CASE WHEN grain IN ('site_type', 'site') THEN coalesce(site, 'unknown') ELSE 'ALL' END AS site,
        CASE WHEN grain IN ('site_type', 'type') THEN coalesce(pump_type, 'unknown') ELSE 'ALL' END AS pump_type
    FROM judged LEFT JOIN pumps USING (pump_id), (VALUES ('site_type'), ('site'), ('type'), ('total')) grains(grain))
SELECT model_name, grain, site, pump_type, n, tp, fp, fn, {F1} AS f1
FROM (SELECT model_name, grain, site, pump_type, count(*) AS n, {CONFUSION_COUNTS} FROM placed GROUP BY ALL)"""

MODEL_AGREEMENT = f"""
WITH {PREDICTIONS_CTES}
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_shared,
    count(*) FILTER (a.broken_pred + b.broken_pred = 2) AS n_both,
    count(*) FILTER (a.broken_pred > b.broken_pred) AS n_only_a,
    count(*) FILTER (a.broken_pred < b.broken_pred) AS n_only_b,
    count(*) FILTER (a.broken_pred + b.broken_pred = 0) AS n_neither,
    count(*) FILTER (a.broken_pred = a.label AND b.broken_pred <> a.label) AS n_a_better,
    count(*) FILTER (a.broken_pred <> a.label AND b.broken_pred = a.label) AS n_b_better
FROM judged a JOIN judged b ON a.reading_id = b.reading_id AND a.model_name < b.model_name GROUP BY ALL"""
