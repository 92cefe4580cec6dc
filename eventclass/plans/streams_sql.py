"""DuckDB SQL equivalents of the final results of ``eventclass.plans.streams``."""

from eventclass.plans.inputs_sql import (
    ARRIVAL_CTES,
    ALL_MODELS,
    LATEST_MODEL,
    REQUEST_CTES,
    TRANSACTION_CTES,
    scoring_ctes,
)

_VALID_REQUESTS = "SELECT request_id, features FROM valid_requests"

SCORE_REQUESTS_STREAM = f"""
WITH RECURSIVE {REQUEST_CTES}, {scoring_ctes(_VALID_REQUESTS)}
SELECT request_id, received_at, prediction, predicted_class, fraud_score
FROM valid_requests JOIN scores ON id = request_id
"""

SCORE_STREAM_MODEL_SWAP = f"""
WITH RECURSIVE {REQUEST_CTES}, {scoring_ctes(_VALID_REQUESTS, ALL_MODELS)},
served AS (
    SELECT request_id AS id, last(model_id ORDER BY saved_at, model_id) AS model_id
    FROM valid_requests LEFT JOIN saved_models ON saved_at <= received_at GROUP BY request_id)
SELECT id AS request_id, model_id, predicted_class, fraud_score FROM served LEFT JOIN scores USING (id, model_id)
"""

STREAM_DAILY_FLAG_RATE = f"""
WITH RECURSIVE {REQUEST_CTES}, {scoring_ctes(_VALID_REQUESTS)}
SELECT timezone('UTC', received_at)::DATE AS request_day, caller, count(*) AS request_count,
       count(*) FILTER (status <> 'ok') AS rejected_count, count(*) FILTER (predicted_class = 1) AS flagged_count,
       flagged_count / nullif(request_count - rejected_count, 0) AS flag_rate
FROM requests LEFT JOIN scores ON id = request_id GROUP BY request_day, caller
"""

STREAM_CLASS_WEIGHTS = f"""
WITH {TRANSACTION_CTES},
counts AS (
    SELECT floor(time_s / 2592000)::BIGINT AS period_no, txn_class, count(*) AS row_count FROM usable GROUP BY ALL)
SELECT *, (sum(row_count) OVER (PARTITION BY period_no))::BIGINT AS period_rows, period_rows / row_count AS weight
FROM counts
"""

STREAM_SCALER_DRIFT = f"""
WITH {TRANSACTION_CTES},
moments AS (
    SELECT floor(time_s / 2592000)::BIGINT AS period_no, feature, feature_no + 1 AS i, count(*) AS row_count,
           avg(value) AS mean, coalesce(stddev_samp(value), 0) AS std
    FROM usable_values GROUP BY ALL)
SELECT period_no, feature, row_count, mean, std, (mean - feature_means[i]) / nullif(feature_stds[i], 0) AS mean_shift,
       std / nullif(feature_stds[i], 0) AS std_ratio
FROM moments, ({LATEST_MODEL})
"""

DISPATCH_TRAINING_RUNS = f"""
WITH {ARRIVAL_CTES}
SELECT root || object_key AS trigger_uri, event_time, 'started' AS status, root || 'raw/' AS input_uri,
       root || 'processed/' AS processed_uri, root || 'models/card_model_latest/' AS model_uri,
       sha256(epoch_us(event_time) || ' ' || root || object_key) AS job_run_id
FROM (SELECT *, 's3://' || bucket_name || '/' AS root FROM arrivals)
"""

STREAM_LISTING_MERGE = f"""
WITH {ARRIVAL_CTES},
history AS (
    SELECT bucket_name, object_key, size_bytes, modified_at, false AS removed FROM store_objects
    UNION ALL
    SELECT bucket_name, decoded_key, size_bytes, event_time, starts_with(event_name, 'ObjectRemoved:') FROM records
    WHERE regexp_matches(event_name, '^Object(Created|Removed):'))
SELECT bucket_name, object_key, size_bytes, modified_at FROM history
QUALIFY NOT removed AND row_number() OVER (
    PARTITION BY bucket_name, object_key ORDER BY modified_at DESC, removed DESC, size_bytes DESC NULLS LAST) = 1
"""

STREAM_TRIGGER_BURSTS = f"""
WITH {ARRIVAL_CTES},
pauses AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY bucket_name ORDER BY event_time) + INTERVAL 60 MINUTE
        AS after_pause
    FROM arrivals),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY bucket_name ORDER BY event_time) AS burst FROM pauses)
SELECT bucket_name, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS arrival_count,
       count(DISTINCT object_key) AS file_count
FROM numbered GROUP BY bucket_name, burst
"""
