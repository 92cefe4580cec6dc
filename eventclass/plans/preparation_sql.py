"""DuckDB SQL reference queries for ``eventclass.plans.preparation``."""

from eventclass.plans.inputs_sql import TRANSACTION_CTES

CLASS_COUNTS = """
SELECT txn_class, count(*) AS row_count, (SELECT count(*) FROM card_txns) AS total_rows,
       (SELECT count(*) FROM card_txns) / count(*) AS inverse_frequency
FROM card_txns GROUP BY txn_class
"""

CLASS_WEIGHTS = """
SELECT txn_id, txn_class,
       count(*) OVER () / if(txn_class = 0, count(*) FILTER (txn_class = 0) OVER (),
                             count(*) FILTER (txn_class = 1) OVER ()) AS weight
FROM card_txns
"""

ASSEMBLE_FEATURES = f"WITH {TRANSACTION_CTES} SELECT txn_id, features FROM complete"

_STD = "if(count(DISTINCT value) = 1, 0, stddev_samp(value))"
_SCALED = (
    "[if(stds[i] = 0, 0, (features[i] - means[i]) / stds[i]) FOR i IN range(1, 31)]"
)

FEATURE_STATS = f"""
WITH {TRANSACTION_CTES}
SELECT feature, feature_no::INTEGER AS feature_no, count(*) AS row_count, avg(value) AS mean, {_STD} AS std
FROM usable_values GROUP BY feature, feature_no
"""

STANDARDIZE_FEATURES = f"""
WITH {TRANSACTION_CTES},
scaler AS (
    SELECT list(mean ORDER BY feature_no) AS means, list(std ORDER BY feature_no) AS stds FROM ({FEATURE_STATS}))
SELECT txn_id, txn_class, {_SCALED} AS scaled_features FROM usable, scaler
"""

LABEL_INDEX = """
WITH ranks AS (
    SELECT txn_class, (row_number() OVER (ORDER BY count(*) DESC, txn_class::VARCHAR) - 1)::DOUBLE AS label
    FROM card_txns WHERE txn_class IS NOT NULL GROUP BY txn_class)
SELECT txn_id, txn_class, label FROM card_txns JOIN ranks USING (txn_class)
"""

PREPARE_EACH_BATCH = f"""
WITH {TRANSACTION_CTES},
moments AS (SELECT batch_id, feature_no, avg(value) AS mean, {_STD} AS std FROM usable_values GROUP BY ALL),
scalers AS (
    SELECT batch_id, list(mean ORDER BY feature_no) AS means, list(std ORDER BY feature_no) AS stds
    FROM moments GROUP BY batch_id),
counts AS (
    SELECT batch_id, count(*) FILTER (txn_class = 0) AS zeros, count(*) FILTER (txn_class = 1) AS ones
    FROM usable GROUP BY batch_id HAVING zeros > 0 AND ones > 0)
SELECT txn_id, batch_id, txn_class, (zeros + ones) / if(txn_class = 0, zeros, ones) AS weight,
       if(zeros >= ones, txn_class, 1 - txn_class)::DOUBLE AS label, {_SCALED} AS scaled_features
FROM usable JOIN counts USING (batch_id) JOIN scalers USING (batch_id)
"""

BEST_SPLIT_PER_FEATURE = f"""
WITH {TRANSACTION_CTES},
sorted_values AS (SELECT feature, list(value ORDER BY value) AS sorted FROM usable_values GROUP BY feature),
candidates AS (
    SELECT DISTINCT feature, unnest([sorted[(k * len(sorted) + 31) // 32] FOR k IN range(1, 32)]) AS threshold
    FROM sorted_values),
counts AS (
    SELECT feature, threshold, count(*) AS n, count(*) FILTER (txn_class = 1) AS frauds,
           count(*) FILTER (value <= threshold) AS left_rows,
           count(*) FILTER (value <= threshold AND txn_class = 1) AS left_frauds
    FROM candidates JOIN usable_values USING (feature) GROUP BY feature, threshold
    HAVING left_rows < n AND frauds NOT IN (0, n)),
gains AS (
    SELECT *, left_frauds * n / frauds AS left_1, left_1 + (left_rows - left_frauds) * n / (n - frauds) AS left_all,
           left_1 / left_all AS p, (n - left_1) / (2 * n - left_all) AS q,
           0.5 - (left_all * 2 * p * (1 - p) + (2 * n - left_all) * 2 * q * (1 - q)) / (2 * n) AS gain
    FROM counts)
SELECT feature, threshold, gain, left_rows, left_frauds FROM gains
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY round(gain, 9) DESC, threshold) = 1
"""
