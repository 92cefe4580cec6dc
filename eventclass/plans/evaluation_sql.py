"""DuckDB SQL reference queries for ``eventclass.plans.evaluation``."""

from eventclass.plans.inputs_sql import (
    ALL_MODELS,
    LATEST_MODEL,
    TRANSACTION_CTES,
    scoring_ctes,
)


def _scored_ctes(models_sql: str) -> str:
    return f"""
{TRANSACTION_CTES}, {scoring_ctes("SELECT txn_id, features FROM usable", models_sql)},
scored AS (SELECT *, round(fraud_score * 1000000)::BIGINT AS level FROM usable JOIN scores ON id = txn_id)
"""


CONFUSION_METRICS = f"""
WITH RECURSIVE {_scored_ctes(ALL_MODELS)}
SELECT model_id,
       count(*) FILTER (txn_class = 1 AND predicted_class = 1) AS true_pos,
       count(*) FILTER (txn_class = 0 AND predicted_class = 1) AS false_pos,
       count(*) FILTER (txn_class = 1 AND predicted_class = 0) AS false_neg,
       count(*) FILTER (txn_class = 0 AND predicted_class = 0) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS fraud_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS fraud_recall,
       2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0) AS f1
FROM saved_models LEFT JOIN scored USING (model_id) GROUP BY model_id
"""

RANKING_METRICS = f"""
WITH RECURSIVE {_scored_ctes(ALL_MODELS)},
frauds AS (SELECT model_id, level AS fraud_level, count(*) AS copies FROM scored WHERE txn_class = 1 GROUP BY ALL),
standings AS (
    SELECT model_id, copies, avg((sign(fraud_level - level) + 1) / 2) FILTER (txn_class = 0) AS beaten,
           avg(txn_class) FILTER (level >= fraud_level) AS precision_here
    FROM frauds JOIN scored USING (model_id) GROUP BY model_id, fraud_level, copies),
areas AS (
    SELECT model_id, sum(beaten * copies) / sum(copies) AS roc_auc,
           sum(precision_here * copies) / sum(copies) AS average_precision
    FROM standings WHERE beaten IS NOT NULL GROUP BY model_id)
SELECT model_id, (SELECT count(*) FROM usable) AS row_count,
       (SELECT count(*) FROM usable WHERE txn_class = 1) AS fraud_rows, roc_auc, average_precision
FROM saved_models LEFT JOIN areas USING (model_id)
"""

THRESHOLD_SWEEP = f"""
WITH RECURSIVE {_scored_ctes(LATEST_MODEL)}
SELECT pct::INTEGER AS threshold_pct, count(level) AS flagged_rows, count(*) FILTER (txn_class = 1) AS caught_frauds,
       coalesce(sum(amount) FILTER (txn_class = 1), 0) AS caught_amount,
       caught_frauds / nullif(flagged_rows, 0) AS fraud_precision,
       caught_frauds / (SELECT nullif(count(*), 0) FROM usable WHERE txn_class = 1) AS fraud_recall
FROM range(101) AS thresholds(pct) LEFT JOIN scored ON level >= pct * 10000 GROUP BY pct
"""

SCORE_CALIBRATION = f"""
WITH RECURSIVE {_scored_ctes(ALL_MODELS)}
SELECT model_id, len([k FOR k IN range(1, 10) IF level >= k * 100000])::INTEGER AS score_band, count(*) AS row_count,
       count(*) FILTER (txn_class = 1) AS fraud_rows, avg(fraud_score) AS mean_score,
       fraud_rows / row_count AS fraud_rate
FROM scored GROUP BY model_id, score_band
"""

_LOSS_AGGREGATES = """
count(*) AS row_count, count(*) FILTER (txn_class = 1) AS fraud_rows,
count(*) FILTER (txn_class = 1 AND predicted_class = 1) AS caught_frauds,
count(*) FILTER (txn_class = 0 AND predicted_class = 1) AS false_alarms,
coalesce(sum(amount) FILTER (txn_class = 1 AND predicted_class = 0), 0) AS missed_amount,
caught_frauds / nullif(fraud_rows, 0) AS fraud_recall
"""

MODEL_DECAY_BY_PERIOD = f"""
WITH RECURSIVE {_scored_ctes(ALL_MODELS)}
SELECT model_id, floor(time_s / 2592000)::BIGINT AS period_no, {_LOSS_AGGREGATES} FROM scored GROUP BY model_id, period_no
"""

MODEL_RECALL_BY_AMOUNT = f"""
WITH RECURSIVE {_scored_ctes(ALL_MODELS)}
SELECT model_id, coalesce(list_max([edge FOR edge IN [10, 50, 100, 500, 1000] IF amount >= edge]), 0) AS amount_from,
       {_LOSS_AGGREGATES}
FROM scored GROUP BY model_id, amount_from
"""

RANKING_CONFIDENCE = f"""
WITH RECURSIVE {_scored_ctes(ALL_MODELS)},
numbered AS (SELECT model_id, txn_class, level, row_number() OVER () AS row_no FROM scored),
duels AS (
    SELECT model_id, f.row_no AS fraud_no, o.row_no AS other_no, (sign(f.level - o.level) + 1) / 2 AS won
    FROM numbered AS f JOIN numbered AS o USING (model_id) WHERE f.txn_class = 1 AND o.txn_class = 0),
by_fraud AS (
    SELECT model_id, avg(wins) AS roc_auc, var_samp(wins) / count(*) AS fraud_part
    FROM (SELECT model_id, avg(won) AS wins FROM duels GROUP BY model_id, fraud_no) GROUP BY model_id),
by_other AS (
    SELECT model_id, var_samp(wins) / count(*) AS other_part
    FROM (SELECT model_id, avg(won) AS wins FROM duels GROUP BY model_id, other_no) GROUP BY model_id)
SELECT model_id, (SELECT count(*) FROM usable) AS row_count,
       (SELECT count(*) FROM usable WHERE txn_class = 1) AS fraud_rows, roc_auc,
       sqrt(fraud_part + other_part) AS standard_error,
       if(standard_error IS NULL, NULL, greatest(roc_auc - 1.959963984540054 * standard_error, 0)) AS auc_low,
       if(standard_error IS NULL, NULL, least(roc_auc + 1.959963984540054 * standard_error, 1)) AS auc_high
FROM saved_models LEFT JOIN by_fraud USING (model_id) LEFT JOIN by_other USING (model_id)
"""

ALERT_COST_OPTIMUM = f"""
WITH RECURSIVE {_scored_ctes(ALL_MODELS)},
outcomes AS (
    SELECT DISTINCT model_id, level / 1000000 AS threshold, count(*) OVER above AS flagged_rows,
           (sum(txn_class) OVER above)::BIGINT AS caught_frauds, sum(txn_class * amount) OVER above AS caught_amount
    FROM scored WINDOW above AS (PARTITION BY model_id ORDER BY level DESC)
    UNION ALL
    SELECT DISTINCT model_id, NULL, 0, 0, 0 FROM scored)
SELECT *, caught_amount - 5 * flagged_rows AS net_saving FROM outcomes
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY round(net_saving, 2) DESC, threshold DESC) = 1
"""

REVIEW_BUDGET_CAPTURE = f"""
WITH RECURSIVE {_scored_ctes(ALL_MODELS)},
queued AS (
    SELECT *, 10000 * count(*) OVER (PARTITION BY model_id, budget_bp ORDER BY level DESC)
              <= budget_bp * (SELECT count(*) FROM usable) AS reviewed
    FROM (SELECT model_id, level, txn_class, unnest([10, 50, 100, 200, 500, 1000]) AS budget_bp FROM scored))
SELECT model_id, budget_bp, min(level) FILTER (reviewed) / 1000000 AS threshold,
       count(*) FILTER (reviewed) AS flagged_rows, count(*) FILTER (reviewed AND txn_class = 1) AS caught_frauds,
       caught_frauds / nullif(sum(txn_class), 0) AS fraud_recall,
       avg(txn_class) FILTER (reviewed) / nullif(avg(txn_class), 0) AS lift
FROM queued GROUP BY model_id, budget_bp
"""

_RAW_AND_PRESCALED = """
SELECT (txn_id, 'raw'), features FROM usable
UNION ALL
SELECT (txn_id, 'prescaled'), list(if(std = 0, 0, (value - mean) / std) ORDER BY feature_no)
FROM (SELECT DISTINCT * FROM usable_values) JOIN moments USING (feature_no) GROUP BY txn_id
"""

DOUBLE_SCALING_IMPACT = f"""
WITH RECURSIVE {TRANSACTION_CTES},
moments AS (
    SELECT feature_no, avg(value) AS mean, if(count(DISTINCT value) = 1, 0, stddev_pop(value)) AS std
    FROM usable_values GROUP BY feature_no),
{scoring_ctes(_RAW_AND_PRESCALED)}
SELECT txn_class, count(*) AS row_count, count(*) FILTER (once.predicted_class = 1) AS flagged_raw,
       count(*) FILTER (twice.predicted_class = 1) AS flagged_prescaled,
       count(*) FILTER (once.predicted_class <> twice.predicted_class) AS changed_rows
FROM usable JOIN scores AS once ON once.id = (txn_id, 'raw') JOIN scores AS twice ON twice.id = (txn_id, 'prescaled')
GROUP BY txn_class
"""
