"""DuckDB reference SQL for the evaluation queries, run against views named after the tables."""

_HAS_VALID_SCORE = "is_purchased IN (0, 1) AND score BETWEEN 0 AND 1"
_VALID_SCORES = f"(SELECT * FROM model_scores WHERE {_HAS_VALID_SCORE})"
_VALID_PREDICTIONS = (
    "(SELECT * FROM model_scores WHERE is_purchased IN (0, 1) AND predict IN (0, 1))"
)
_VALID_FOLD_SCORES = f"""(
    SELECT * FROM fold_scores UNPIVOT (score FOR model IN (gbm, random_forest, logistic)) WHERE {_HAS_VALID_SCORE})"""


def _auc_sql(scores: str, group_cols: str) -> str:
    """Return SQL that computes AUC from the sum of positive-class mid-ranks (the Mann-Whitney U statistic)."""
    return f"""
    SELECT {group_cols}, count(*) AS n,
        (sum(mid_rank * is_purchased) - sum(is_purchased) * (sum(is_purchased) + 1) / 2)
            / nullif(sum(is_purchased) * sum(1 - is_purchased), 0) AS auc
    FROM (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
        FROM {scores} WINDOW by_score AS (PARTITION BY {group_cols} ORDER BY score)
    ) GROUP BY {group_cols}"""


def _confusion_counts_sql(positive_label: int) -> str:
    return f"""
    SELECT feature_set, model, count(*) AS n,
        count(*) FILTER (predict = {positive_label} AND is_purchased = {positive_label}) AS tp,
        count(*) FILTER (predict = {positive_label} AND is_purchased != {positive_label}) AS fp,
        count(*) FILTER (predict != {positive_label} AND is_purchased = {positive_label}) AS fn,
        count(*) FILTER (predict != {positive_label} AND is_purchased != {positive_label}) AS tn
    FROM {_VALID_PREDICTIONS} GROUP BY feature_set, model"""


_CONFUSION_CELLS = f"""
SELECT feature_set, model, unnest([1, 1, 0, 0]) AS predicted, unnest([1, 0, 1, 0]) AS actual,
    unnest([tp, fp, fn, tn]) AS freq
FROM ({_confusion_counts_sql(1)})
"""

CONFUSION_TABLE = f"""
SELECT feature_set, model, predicted AS prediction, actual AS reference, freq,
    if(predicted = actual, 'good', 'bad') AS goodbad,
    freq / nullif(sum(freq) OVER (PARTITION BY feature_set, model, actual), 0) AS prop
FROM ({_CONFUSION_CELLS})
"""

CONFUSION_SHARES = f"""
SELECT feature_set, model, actual, predicted, freq,
    freq / sum(freq) OVER (PARTITION BY feature_set, model) AS share
FROM ({_CONFUSION_CELLS})
"""

CLASSIFICATION_METRICS = f"""
SELECT feature_set, model, tp, fp, fn, tn, (tp + tn) / n AS accuracy,
    tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
    (if(tp = 0, 0, (tp + fn) * 5 * tp / (5 * tp + fn + 4 * fp))
        + if(tn = 0, 0, (tn + fp) * 5 * tn / (5 * tn + fp + 4 * fn))) / n AS weighted_fbeta
FROM ({_confusion_counts_sql(1)})
"""

CONFUSION_STATISTICS = f"""
SELECT feature_set, model, n, (tp + tn) / n AS accuracy, greatest(tp + fn, tn + fp) / n AS no_information_rate,
    (accuracy - chance) / nullif(1 - chance, 0) AS kappa,
    tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
    tp / nullif(tp + fp, 0) AS ppv, tn / nullif(tn + fn, 0) AS npv,
    (tp + fn) / n AS prevalence, tp / n AS detection_rate, (tp + fp) / n AS detection_prevalence,
    (sensitivity + specificity) / 2 AS balanced_accuracy
FROM (SELECT *, ((tp + fn) * (tp + fp) + (tn + fp) * (tn + fn)) / (n * n) AS chance FROM ({_confusion_counts_sql(0)}))
"""

ROC_CURVE = f"""
WITH points AS (
    SELECT DISTINCT feature_set, model, dense_rank() OVER downwards AS point, score AS threshold,
        (sum(is_purchased) OVER downwards)::BIGINT AS tp, (sum(1 - is_purchased) OVER downwards)::BIGINT AS fp
    FROM {_VALID_SCORES} WINDOW downwards AS (PARTITION BY feature_set, model ORDER BY score DESC)
    UNION ALL
    SELECT DISTINCT feature_set, model, 0, NULL, 0, 0 FROM {_VALID_SCORES}
)
SELECT *, tp / nullif(max(tp) OVER curve, 0) AS tpr, fp / nullif(max(fp) OVER curve, 0) AS fpr
FROM points WINDOW curve AS (PARTITION BY feature_set, model)
"""

ROC_AUC = _auc_sql(_VALID_SCORES, "feature_set, model")

MODEL_PERFORMANCE = f"""
SELECT feature_set, model, n, auc, 2 * auc - 1 AS gini, mse, sqrt(mse) AS rmse, log_loss
FROM ({ROC_AUC}) JOIN (
    SELECT feature_set, model, avg((score - is_purchased) ^ 2) AS mse,
        avg(-ln(greatest(if(is_purchased = 1, score, 1 - score), 1e-15))) AS log_loss
    FROM {_VALID_SCORES} GROUP BY feature_set, model
) USING (feature_set, model)
"""

LEADERBOARD = f"""
SELECT feature_set,
    first(model ORDER BY auc DESC, model) FILTER (model != 'stacked' AND auc IS NOT NULL) AS best_base_model,
    max(auc) FILTER (model != 'stacked') AS best_base_auc,
    max(auc) FILTER (model = 'stacked') AS ensemble_auc,
    ensemble_auc - best_base_auc AS ensemble_gain
FROM ({ROC_AUC}) GROUP BY feature_set
"""

CROSS_VALIDATION_SUMMARY = f"""
SELECT *, avg(auc) OVER folds AS mean_auc, stddev_samp(auc) OVER folds AS sd_auc
FROM ({_auc_sql(_VALID_FOLD_SCORES, "model, fold")}) WINDOW folds AS (PARTITION BY model)
"""

MAX_F1_THRESHOLD = f"""
WITH candidates AS (
    SELECT model, score AS threshold, (sum(is_purchased) OVER downwards)::BIGINT AS tp,
        (sum(1 - is_purchased) OVER downwards)::BIGINT AS fp,
        (sum(is_purchased) OVER (PARTITION BY model))::BIGINT - tp AS fn
    FROM {_VALID_FOLD_SCORES} WINDOW downwards AS (PARTITION BY model ORDER BY score DESC)
)
SELECT model, threshold, 2 * tp / (2 * tp + fp + fn) AS f1, tp, fp, fn FROM candidates
QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold DESC) = 1
"""

TUNED_PREDICTIONS = f"""
SELECT DISTINCT cart_id, model, threshold, score, is_purchased,
    CASE WHEN score BETWEEN 0 AND 1 THEN (score >= threshold)::INT END AS predict
FROM model_scores LEFT JOIN ({MAX_F1_THRESHOLD}) USING (model)
WHERE feature_set = 'with_rfm' AND model IN ('gbm', 'random_forest', 'logistic')
"""

PAIRED_LIFT = f"""
WITH usable AS (SELECT DISTINCT * FROM {_VALID_PREDICTIONS} WHERE {_HAS_VALID_SCORE}),
pairs AS (
    SELECT model, is_purchased, a.score AS score_with, b.score AS score_without,
        a.predict = is_purchased AS right_with, b.predict = is_purchased AS right_without
    FROM usable a JOIN usable b USING (model, cart_id, is_purchased)
    WHERE a.feature_set = 'with_rfm' AND b.feature_set = 'without_rfm'
), agreement AS (
    SELECT model, count(*) AS carts, count(*) FILTER (right_with AND right_without) AS both_right,
        count(*) FILTER (right_with AND NOT right_without) AS only_with_right,
        count(*) FILTER (right_without AND NOT right_with) AS only_without_right,
        count(*) FILTER (NOT (right_with OR right_without)) AS both_wrong
    FROM pairs GROUP BY model
)
SELECT agreement.*, a.auc AS auc_with, b.auc AS auc_without, a.auc - b.auc AS auc_gain
FROM agreement
JOIN ({_auc_sql("(SELECT *, score_with AS score FROM pairs)", "model")}) a USING (model)
JOIN ({_auc_sql("(SELECT *, score_without AS score FROM pairs)", "model")}) b USING (model)
"""

CALIBRATION_BANDS = f"""
SELECT *, sum(n * abs(mean_score - purchase_rate)) OVER own / sum(n) OVER own AS calibration_error FROM (
    SELECT feature_set, model, if(score = 1, 9, floor(10 * score))::INT AS band, count(*) AS n,
        sum(is_purchased)::BIGINT AS purchases, avg(score) AS mean_score, avg(is_purchased) AS purchase_rate
    FROM {_VALID_SCORES} GROUP BY ALL
) WINDOW own AS (PARTITION BY feature_set, model)
"""


def _float_range_sql(table: str, column: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, min(value) AS min_value, max(value) AS max_value,
        if(bool_and(fits), 'float', 'double') AS narrow_type, count(*) FILTER (kept != value) AS changed_rows,
        coalesce(max(abs(kept - value)) FILTER (kept != value), 0) AS max_error,
        count(DISTINCT value) AS distinct_before, count(DISTINCT kept) AS distinct_after
    FROM (
        SELECT {column} AS value, max(abs({column})) OVER () < 3.4028234663852886e38 AS fits,
            if(fits, TRY_CAST({column} AS FLOAT)::DOUBLE, {column}) AS kept
        FROM {table} WHERE NOT isnan({column}))"""


FLOAT_RANGES = " UNION ALL ".join(
    [_float_range_sql("model_scores", "score")]
    + [
        _float_range_sql("fold_scores", name)
        for name in ("gbm", "random_forest", "logistic")
    ]
)
