"""DuckDB SQL reference queries for ``eventclass.plans.scoring``."""

from eventclass.plans.inputs_sql import (
    FEATURE_NAMES,
    REQUEST_CTES,
    TRANSACTION_CTES,
    feature_columns_sql,
    scoring_ctes,
)

_VALID_REQUESTS = "SELECT request_id, features FROM valid_requests"
_LATEST_TWO_MODELS = """
SELECT *, row_number() OVER (ORDER BY saved_at DESC, model_id DESC) AS age FROM saved_models QUALIFY age <= 2
"""

REQUEST_FEATURES = f"""
WITH {REQUEST_CTES}
SELECT request_id, received_at, caller, {feature_columns_sql("features")} FROM valid_requests
"""

REQUEST_REJECTS = f"""
WITH {REQUEST_CTES}
SELECT request_id, caller, status, if(status = 'wrong_length', len(features), NULL)::INTEGER AS feature_count,
       'Expected 30 features, got ' || feature_count AS detail
FROM requests WHERE status <> 'ok'
"""

SCORE_REQUESTS_BATCH = f"""
WITH RECURSIVE {REQUEST_CTES}, {scoring_ctes(_VALID_REQUESTS)}
SELECT request_id, status, prediction, predicted_class, fraud_score FROM requests LEFT JOIN scores ON id = request_id
"""

SCORE_HISTORY = f"""
WITH RECURSIVE {TRANSACTION_CTES}, {scoring_ctes("SELECT txn_id, features FROM complete")}
SELECT txn_id, txn_class, prediction, predicted_class, fraud_score FROM complete JOIN scores ON id = txn_id
"""

BATCH_SMOKE_TEST = f"""
WITH RECURSIVE {TRANSACTION_CTES},
firsts AS (SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY txn_id) = 1),
{scoring_ctes("SELECT txn_id, features FROM firsts")}
SELECT batch_id, txn_id, features, predicted_class, fraud_score FROM firsts JOIN scores ON id = txn_id
"""

MODEL_SWAP_IMPACT = f"""
WITH RECURSIVE {REQUEST_CTES}, {scoring_ctes(_VALID_REQUESTS, _LATEST_TWO_MODELS)}
SELECT id AS request_id, arg_max(predicted_class, age) AS old_class, arg_min(predicted_class, age) AS new_class,
       arg_max(fraud_score, age) AS old_score, arg_min(fraud_score, age) AS new_score
FROM scores JOIN chosen USING (model_id) GROUP BY id HAVING old_class <> new_class
"""

TOP_RISK_REQUESTS = f"""
WITH RECURSIVE {REQUEST_CTES}, {scoring_ctes(_VALID_REQUESTS)}
SELECT timezone('UTC', received_at)::DATE AS request_day,
       row_number() OVER (PARTITION BY request_day ORDER BY round(fraud_score, 6) DESC, id)::INTEGER AS risk_rank,
       request_id, features[30] AS amount, fraud_score
FROM valid_requests JOIN scores ON id = request_id QUALIFY risk_rank <= 5
"""

REQUEST_DRIFT = f"""
WITH {TRANSACTION_CTES}, {REQUEST_CTES},
deciles AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM usable_values GROUP BY feature)),
sent AS (SELECT caller, unnest({FEATURE_NAMES}) AS feature, unnest(features) AS value FROM valid_requests),
history_bins AS (
    SELECT feature, len([edge FOR edge IN edges IF edge < value]) AS bin, count(*) AS in_history
    FROM usable_values JOIN deciles USING (feature) GROUP BY ALL),
sent_bins AS (
    SELECT caller, feature, coalesce(len([edge FOR edge IN edges IF edge < value]), 0) AS bin, count(*) AS in_sent
    FROM sent LEFT JOIN deciles USING (feature) GROUP BY ALL),
every_bin AS (SELECT caller, feature, count(*) AS request_count, unnest(range(10)) AS bin FROM sent GROUP BY 1, 2),
bin_shares AS (
    SELECT b.caller, b.feature, request_count, (coalesce(in_sent, 0) + 0.5) / (request_count + 5) AS q,
           (coalesce(in_history, 0) + 0.5) / (SELECT count(*) + 5 FROM usable) AS p
    FROM every_bin AS b LEFT JOIN history_bins USING (feature, bin)
    LEFT JOIN sent_bins AS s ON s.caller IS NOT DISTINCT FROM b.caller AND s.feature = b.feature AND s.bin = b.bin)
SELECT caller, feature, request_count, sum((q - p) * ln(q / p)) AS psi FROM bin_shares GROUP BY ALL
"""

_HISTORY_AND_REQUESTS = """
SELECT {'is_request': false, 'no': txn_id}, features FROM usable
UNION ALL
SELECT {'is_request': true, 'no': request_id}, features FROM valid_requests
"""

SCORE_DRIFT_BY_WEEK = f"""
WITH RECURSIVE {TRANSACTION_CTES}, {REQUEST_CTES}, {scoring_ctes(_HISTORY_AND_REQUESTS)},
banded AS (SELECT *, least(round(fraud_score * 1000000)::BIGINT // 100000, 9) AS band FROM scores),
history AS (
    SELECT band, count(*) AS in_history FROM usable JOIN banded ON NOT id.is_request AND id.no = txn_id GROUP BY band),
answered AS (
    SELECT *, date_trunc('week', timezone('UTC', received_at))::DATE AS week_start
    FROM valid_requests JOIN banded ON id.is_request AND id.no = request_id),
weeks AS (
    SELECT week_start, count(*) AS request_count, avg(fraud_score) AS mean_score, avg(predicted_class) AS flag_rate,
           unnest(range(10)) AS band
    FROM answered GROUP BY week_start),
band_shares AS (
    SELECT weeks.*, (coalesce(in_week, 0) + 0.5) / (request_count + 5) AS q,
           (coalesce(in_history, 0) + 0.5) / (SELECT count(*) + 5 FROM usable) AS p
    FROM weeks LEFT JOIN history USING (band)
    LEFT JOIN (SELECT week_start, band, count(*) AS in_week FROM answered GROUP BY ALL) USING (week_start, band))
SELECT week_start, request_count, mean_score, flag_rate, sum((q - p) * ln(q / p)) AS psi FROM band_shares GROUP BY ALL
"""

REQUEST_RETRIES = """
WITH numbered AS (
    SELECT caller, if(body IS NULL, 1, row_number() OVER (PARTITION BY caller, received_at::DATE, body)) AS attempt_no
    FROM (SELECT DISTINCT * FROM score_requests))
SELECT caller, count(*) AS request_count, count(*) FILTER (attempt_no > 1) AS retry_count,
       max(attempt_no) AS most_attempts, retry_count / request_count AS retry_rate
FROM numbered GROUP BY caller
"""
