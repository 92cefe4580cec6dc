"""DuckDB SQL reference queries for ``eventclass.plans.ingestion``."""

from eventclass.plans.inputs_sql import (
    CSV_LINE_CTES,
    DECIMAL_PATTERN,
    FEATURE_NAMES,
    FEATURE_VALUES,
    TRANSACTION_CTES,
    WHITE_SPACE,
    feature_columns_sql,
)
from eventclass.schema import CSV_HEADER

CSV_QUARANTINE = f"""
WITH {CSV_LINE_CTES}
SELECT upload_id, line_no, reason, line_text FROM data_lines WHERE reason IS NOT NULL
"""

CSV_LOAD_GUARD = f"""
WITH {CSV_LINE_CTES}
SELECT upload_id, object_key, count(line_no) AS data_lines, count(line_no) - count(reason) AS valid_rows,
       count(*) FILTER (reason IS NULL AND txn_class = 1) AS fraud_rows,
       CASE WHEN valid_rows = 0 THEN 'no_rows' WHEN fraud_rows IN (0, valid_rows) THEN 'one_class'
            ELSE 'trainable' END AS verdict
FROM uploads LEFT JOIN data_lines USING (upload_id) GROUP BY upload_id, object_key
"""

CSV_HEADER_CHECK = f"""
WITH {CSV_LINE_CTES},
headers AS (
    SELECT upload_id, {list(CSV_HEADER)} AS spelt, [lower(name) FOR name IN spelt] AS expected,
           coalesce([if(strlen(name) = length(name), lower(name), name) FOR name IN fields], []) AS found
    FROM uploads LEFT JOIN (SELECT * FROM split_lines WHERE line_no = 1) USING (upload_id))
SELECT upload_id,
       CASE WHEN found = [] THEN 'no_header' WHEN found = expected THEN 'ok'
            WHEN list_sort(found) = list_sort(expected) THEN 'reordered' ELSE 'different' END AS verdict,
       len(found)::INTEGER AS field_count,
       if(found = [], NULL, [i FOR i IN range(1, 33) IF found[i] IS DISTINCT FROM expected[i]][1])::INTEGER
           AS first_mismatch,
       [name FOR name IN spelt IF NOT list_contains(found, lower(name))] AS missing_names
FROM headers
"""

CSV_INFER_TYPES = f"""
WITH {CSV_LINE_CTES},
header_cells AS (
    SELECT upload_id, len(fields) AS width, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS column_name
    FROM split_lines WHERE line_no = 1),
cells AS (
    SELECT upload_id, width, field_no,
        CASE WHEN cell = '' THEN 'empty'
             WHEN regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL THEN 'integer'
             WHEN regexp_full_match(cell, '{DECIMAL_PATTERN}|NaN|-?Inf') THEN 'decimal' ELSE 'text' END AS kind
    FROM (SELECT upload_id, len(fields) AS width, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS cell
          FROM data_lines)),
tallies AS (
    SELECT upload_id, field_no, column_name,
           count(*) FILTER (kind = 'empty') AS empty_cells, count(*) FILTER (kind = 'integer') AS integer_cells,
           count(*) FILTER (kind = 'decimal') AS decimal_cells, count(*) FILTER (kind = 'text') AS text_cells
    FROM header_cells LEFT JOIN cells USING (upload_id, width, field_no) GROUP BY ALL)
SELECT upload_id, field_no::INTEGER AS field_no, column_name,
       CASE WHEN text_cells > 0 OR integer_cells + decimal_cells = 0 THEN 'string'
            WHEN decimal_cells > 0 THEN 'double' ELSE 'bigint' END AS inferred_type,
       empty_cells, integer_cells, decimal_cells, text_cells
FROM tallies
"""

UPSERT_TRAINING_TABLE = f"""
WITH {CSV_LINE_CTES},
current_files AS (
    SELECT object_key, last(upload_id ORDER BY uploaded_at, upload_id) AS upload_id, count(*)::INTEGER AS file_version
    FROM uploads WHERE starts_with(object_key, 'raw/') GROUP BY object_key)
SELECT object_key, line_no, upload_id, features, txn_class, file_version
FROM current_files JOIN valid_lines USING (upload_id)
"""

CAST_FEATURES = f"""
WITH converted AS (
    SELECT row_id, txn_class, [trim(cell, {WHITE_SPACE}) FOR cell IN {FEATURE_VALUES}] AS cells,
           [if(regexp_full_match(cell, '(?i){DECIMAL_PATTERN}|nan|[+-]?inf(inity)?'), try_cast(cell AS DOUBLE), NULL)
            FOR cell IN cells] AS numbers
    FROM catalog_txns)
SELECT row_id, {feature_columns_sql("numbers")}, txn_class,
       [{FEATURE_NAMES}[i] FOR i IN range(1, 31) IF numbers[i] IS NULL AND cells[i] <> ''] AS failed_features
FROM converted
"""

TXN_QUARANTINE = f"""
WITH {TRANSACTION_CTES}
SELECT txn_id, batch_id,
       CASE WHEN list_count(features) < 30 THEN 'null_feature'
            WHEN list_bool_or([isnan(x) FOR x IN features]) THEN 'nan_feature'
            WHEN list_bool_or([isinf(x) FOR x IN features]) THEN 'infinite_feature'
            WHEN txn_class IS NULL THEN 'null_class' WHEN txn_class NOT IN (0, 1) THEN 'unknown_class' END AS reason,
       [{FEATURE_NAMES}[i] FOR i IN range(1, 31) IF isfinite(features[i]) IS NOT TRUE] AS bad_features
FROM transactions WHERE reason IS NOT NULL
"""

FEATURE_QUALITY_PROFILE = f"""
WITH {TRANSACTION_CTES}
SELECT batch_id, feature, count(*) - count(x) AS null_count, count(*) FILTER (isnan(x)) AS nan_count,
       count(*) FILTER (isinf(x)) AS infinite_count, count(*) FILTER (isfinite(x)) AS finite_count,
       min(x) FILTER (isfinite(x)) AS min_value, max(x) FILTER (isfinite(x)) AS max_value,
       finite_count >= 2 AND min_value = max_value AS is_constant
FROM (SELECT batch_id, unnest({FEATURE_NAMES}) AS feature, unnest(features) AS x FROM transactions)
GROUP BY batch_id, feature
"""
