"""DuckDB SQL equivalents of ``plans.evaluation``. The connection time zone must be UTC."""

_SCORES = """
SELECT *, coalesce(label IN (0, 1) AND isfinite(score), false) AS usable,
       CASE WHEN isfinite(score) THEN (score > 0.5)::INT END AS predicted,
       date_trunc('week', scored_at)::DATE AS week
FROM model_scores
"""

# AUC as the normalized Mann-Whitney U statistic, computed from the mid-ranks of the positive samples.
_AUC = """
(sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)
"""


def _rank_scores_sql(partition_keys: str) -> str:
    return f"""
SELECT *, rank() OVER (PARTITION BY {partition_keys} ORDER BY score)
          + (count(*) OVER (PARTITION BY {partition_keys}, score) - 1) / 2 AS mid_rank
FROM ({_SCORES}) WHERE usable
"""


CLASSIFY = f"SELECT score_id, provider, product_id, model_version, label, predicted FROM ({_SCORES})"

ACCURACY = f"""
SELECT provider, product_id, model_version, split,
       count(*) FILTER (usable) AS n_samples, count(*) FILTER (NOT usable) AS n_skipped,
       count(*) FILTER (usable AND predicted = label) AS n_correct, n_correct / nullif(n_samples, 0) AS accuracy
FROM ({_SCORES}) GROUP BY 1, 2, 3, 4
"""

CONFUSION_MATRIX = f"""
SELECT provider, product_id, model_version,
       count(*) FILTER (predicted = 1 AND label = 1) AS true_positive,
       count(*) FILTER (predicted = 0 AND label = 0) AS true_negative,
       count(*) FILTER (predicted = 1 AND label = 0) AS false_positive,
       count(*) FILTER (predicted = 0 AND label = 1) AS false_negative
FROM ({_SCORES}) WHERE usable AND split = 'validation' GROUP BY ALL
"""

ROC_AUC = f"""
SELECT provider, product_id, model_version, split,
       count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative, {_AUC} AS auc
FROM ({_rank_scores_sql("provider, product_id, model_version, split")}) GROUP BY ALL
"""

POOLED_ROC_AUC = f"""
SELECT model_version, split,
       count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative, {_AUC} AS auc
FROM ({_rank_scores_sql("model_version, split")}) GROUP BY ALL
"""

WEEKLY_MODEL_METRICS = f"""
SELECT provider, model_version, week, count(*) AS n_samples, count(DISTINCT product_id) AS n_products,
       avg((predicted = label)::INT) AS accuracy, {_AUC} AS auc
FROM ({_rank_scores_sql("provider, model_version, week, split")}) WHERE split = 'validation' GROUP BY ALL
"""
