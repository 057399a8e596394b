"""DuckDB reference queries for the jobs in ``scoring``."""

from volute.plans.shared_sql import (
    ALL_SENSORS,
    CONFUSION_COUNTS,
    F1,
    READINGS_CTES,
    unpivot_sql,
)

LATEST_MODEL = (
    "(SELECT * FROM saved_models ORDER BY saved_at DESC, model_id DESC LIMIT 1)"
)


def scoring_ctes(
    table: str, models: str = LATEST_MODEL, losses: str = "(SELECT '' AS lost)"
) -> str:
    """Build CTEs that traverse the trees with recursive joins and produce ``leaves`` and ``scored``.

    Each input row is scored once per model and per row of ``losses``, which names a feature to ablate by setting its
    standardised value to 0.
    """
    centred_expr = "(CASE WHEN feature = lost THEN 0 ELSE z END - center)"
    component_exprs = ", ".join(
        f"coalesce(sum({centred_expr} * loading_{c}), 0) AS pc{c}" for c in (1, 2, 3)
    )
    return f"""
    inputs AS (
        SELECT reading_id, sensor AS feature, value FROM {unpivot_sql(table, "reading_id")}
        UNION ALL SELECT reading_id, 'operational_hr', operational_hr FROM {table}),
    standardised AS (
        SELECT *, coalesce((value - train_mean) / nullif(train_std, 0), 0) AS z
        FROM (SELECT reading_id, model_id FROM {table}, {models})
            LEFT JOIN model_features USING (model_id) LEFT JOIN inputs USING (reading_id, feature)),
    components AS MATERIALIZED (
        SELECT reading_id, model_id, lost, {component_exprs} FROM standardised, {losses} GROUP BY ALL),
    walk AS (
        SELECT reading_id, lost, [pc1, pc2, pc3] AS point, node.*
        FROM components JOIN model_nodes node USING (model_id) WHERE node_no = 1
        UNION ALL
        SELECT reading_id, lost, point, node.*
        FROM walk JOIN model_nodes node ON node.model_id = walk.model_id AND node.tree_no = walk.tree_no
            AND node.node_no = 2 * walk.node_no + CASE WHEN point[walk.split_pc] < walk.threshold THEN 0 ELSE 1 END
        WHERE walk.leaf_value IS NULL),
    leaves AS (SELECT reading_id, model_id, lost, tree_no, leaf_value FROM walk WHERE leaf_value IS NOT NULL),
    sums AS (SELECT reading_id, model_id, lost, sum(leaf_value) AS log_odds FROM leaves GROUP BY ALL),
    scored AS (
        SELECT *, 1 / (1 + exp(-coalesce(log_odds, 0))) AS probability, (probability > 0.5)::INT AS broken_pred
        FROM components LEFT JOIN sums USING (reading_id, model_id, lost) JOIN {table} USING (reading_id))"""


SCORE_HISTORY = f"""
WITH RECURSIVE {READINGS_CTES}, {scoring_ctes("filled")}
SELECT reading_id, pump_id, operational_hr, pc1, pc2, pc3, probability, broken_pred, label FROM scored"""

SAVED_MODEL_OUTCOMES = f"""
WITH RECURSIVE {READINGS_CTES}, {scoring_ctes("filled")}
SELECT reading_id, pump_id, ts, {ALL_SENSORS}, operational_hr, label, probability, broken_pred,
    CASE WHEN label = 0 THEN 'FP' WHEN broken_pred = 0 THEN 'FN' ELSE 'TP' END AS outcome,
    count(*) OVER (PARTITION BY label, broken_pred) AS n_outcome
FROM scored WHERE label = 1 OR broken_pred = 1"""

COMPARE_SAVED_MODELS = f"""
WITH RECURSIVE {READINGS_CTES}, {scoring_ctes("filled", "saved_models")}
SELECT * EXCLUDE (saved_at), {F1} AS f1,
    row_number() OVER (ORDER BY f1 DESC, saved_at DESC, model_id DESC) = 1 AS is_best
FROM (SELECT model_id, saved_at, {CONFUSION_COUNTS} FROM saved_models LEFT JOIN scored USING (model_id) GROUP BY ALL)"""

LOSS_BY_TREE_COUNT = f"""
WITH RECURSIVE {READINGS_CTES}, {scoring_ctes("filled")},
trees AS (SELECT DISTINCT tree_no FROM model_nodes JOIN {LATEST_MODEL} USING (model_id)),
staged AS (
    SELECT tree_no, label, sum(coalesce(leaf_value, 0)) OVER (PARTITION BY reading_id ORDER BY tree_no) AS log_odds,
        (log_odds > 0)::INT AS broken_pred
    FROM (SELECT reading_id, label, tree_no FROM filled, trees) LEFT JOIN leaves USING (reading_id, tree_no))
SELECT tree_no, log_loss, tp, fp, fn, {F1} AS f1
FROM (SELECT tree_no, avg(ln(1 + exp((1 - 2 * label) * log_odds))) AS log_loss, {CONFUSION_COUNTS}
      FROM staged GROUP BY tree_no)"""

_EACH_FEATURE_OR_NONE = f"""
(SELECT feature AS lost FROM model_features JOIN {LATEST_MODEL} USING (model_id) UNION ALL SELECT '')"""

FEATURE_INFLUENCE = f"""
WITH RECURSIVE {READINGS_CTES}, {scoring_ctes("filled", losses=_EACH_FEATURE_OR_NONE)}
SELECT changed.lost AS feature, avg(abs(changed.probability - intact.probability)) AS mean_abs_change,
    count(*) FILTER (intact.broken_pred > changed.broken_pred) AS n_flags_lost,
    count(*) FILTER (intact.broken_pred < changed.broken_pred) AS n_flags_gained
FROM scored intact JOIN scored changed USING (reading_id) WHERE intact.lost = '' AND changed.lost <> '' GROUP BY ALL"""

SENSOR_DRIFT = f"""
WITH {READINGS_CTES}
SELECT date_trunc('month', ts)::DATE AS month_start, sensor, count(*) AS n,
    (avg(value) - train_mean) / nullif(train_std, 0) AS mean_shift,
    stddev_pop(value) / nullif(train_std, 0) AS std_ratio
FROM {unpivot_sql("timed", "ts")} JOIN model_features ON feature = sensor JOIN {LATEST_MODEL} USING (model_id)
WHERE value IS NOT NULL GROUP BY month_start, sensor, train_mean, train_std"""
