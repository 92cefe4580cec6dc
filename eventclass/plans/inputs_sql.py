"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The queries validate the Spark plans on small datasets. They prioritise readability over performance and
deliberately use different techniques: whole-partition windows, joins on ``starts_with``, and recursive CTEs.
"""

from eventclass.schema import FEATURES

FEATURE_NAMES = str(list(FEATURES))
FEATURE_VALUES = f"[{', '.join(FEATURES)}]"
WHITE_SPACE = "' ' || chr(9) || chr(13) || chr(10)"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def feature_columns_sql(vector: str) -> str:
    """Build a SELECT list that unpacks a list column into named feature columns."""
    return ", ".join(
        f"{vector}[{position}] AS {name}" for position, name in enumerate(FEATURES, 1)
    )


# Defines transactions, complete, usable and usable_values (one row per usable transaction and feature).
TRANSACTION_CTES = f"""
transactions AS (SELECT *, {FEATURE_VALUES} AS features FROM card_txns),
complete AS (SELECT * FROM transactions WHERE len(list_filter(features, lambda x: isfinite(x))) = 30),
usable AS (SELECT * FROM complete WHERE txn_class IN (0, 1)),
usable_values AS (
    SELECT txn_id, batch_id, txn_class, time_s, generate_subscripts(features, 1) - 1 AS feature_no,
           unnest({FEATURE_NAMES}) AS feature, unnest(features) AS value
    FROM usable)
"""

# Defines split_lines (parsed fields), data_lines (rejection reason, if any) and valid_lines (typed values).
CSV_LINE_CTES = f"""
split_lines AS (
    SELECT *, [regexp_replace(trim(field, {WHITE_SPACE}), '(?s)^"(.*)"$', '\\1') FOR field IN regexp_extract_all(
        ',' || if(line_no = 1 AND starts_with(line_text, chr(65279)), line_text[2:], line_text),
        ',((?:[^,"]|"[^"]*"?)*)', 1)] AS fields
    FROM csv_lines),
data_lines AS (
    SELECT *, [try_cast(field AS DOUBLE) FOR field IN fields[:30]] AS features,
        try_cast(fields[31] AS INTEGER) AS txn_class,
        CASE WHEN len(fields) < 31 THEN 'too_few_fields'
             WHEN len(fields) > 31 THEN 'too_many_fields'
             WHEN NOT list_bool_and([regexp_full_match(f, '({DECIMAL_PATTERN}|NaN|-?Inf)?') FOR f IN fields[:30]])
                 THEN 'bad_feature'
             WHEN fields[31] <> '' AND (txn_class IS NULL OR NOT regexp_full_match(fields[31], '[+-]?[0-9]+'))
                 THEN 'bad_class'
             WHEN list_contains(fields[:30], '') THEN 'null_feature'
             WHEN NOT list_bool_and([isfinite(x) FOR x IN features]) THEN 'nonfinite_feature'
             WHEN fields[31] = '' THEN 'null_class'
             WHEN txn_class NOT IN (0, 1) THEN 'unknown_class' END AS reason
    FROM split_lines WHERE line_no > 1 AND trim(line_text, {WHITE_SPACE}) <> ''),
valid_lines AS (SELECT upload_id, line_no, features, txn_class FROM data_lines WHERE reason IS NULL)
"""

# Defines requests (one row per ID, with its status) and valid_requests.
# DuckDB's JSON parser accepts NaN and trailing commas, so these are rejected explicitly.
REQUEST_CTES = rf"""
strict_bodies AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) AND NOT regexp_matches(
        regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]') THEN body END AS strict_body
    FROM score_requests),
members AS (
    SELECT *, json_extract(strict_body, '$.*')[-list_position(list_reverse(json_keys(strict_body)), 'features')] AS sent
    FROM strict_bodies),
requests AS (
    SELECT request_id, received_at, caller,
        [if(regexp_full_match(text, '{DECIMAL_PATTERN}'), try_cast(text AS DOUBLE), NULL)
         FOR text IN json_extract_string(sent, '$[*]')] AS features,
        CASE WHEN json_type(sent) IS DISTINCT FROM 'ARRAY' THEN 'bad_body'
             WHEN len(list_filter(features, lambda x: isfinite(x))) < len(features) THEN 'bad_body'
             WHEN len(features) <> 30 THEN 'wrong_length' ELSE 'ok' END AS status
    FROM members),
valid_requests AS (SELECT * FROM requests WHERE status = 'ok')
"""

# Defines forest_nodes (one row per tree node).
NODE_CTES = """
forest_nodes AS (
    SELECT model_id, tree_no, (generate_subscripts(nodes, 1) - 1)::INTEGER AS node_no, unnest(nodes, recursive := true)
    FROM forest_trees)
"""

LATEST_MODEL = (
    "SELECT * FROM saved_models ORDER BY saved_at DESC, model_id DESC LIMIT 1"
)
ALL_MODELS = "SELECT * FROM saved_models"


def scoring_ctes(inputs_query: str, models_query: str = LATEST_MODEL) -> str:
    """Build the ``visits``, ``leaves`` and ``scores`` CTEs.

    ``inputs_query`` must return ``(id, features)``. ``models_query`` selects the models to score with.
    """
    return f"""
{NODE_CTES},
chosen AS ({models_query}),
inputs(id, features) AS (SELECT DISTINCT * FROM ({inputs_query})),
shares AS (
    SELECT forest_nodes.*, if(class_order[2] = 1, weight_1, weight_0) / (weight_0 + weight_1) AS share
    FROM forest_nodes JOIN chosen USING (model_id)),
scaled AS (
    SELECT model_id, id, i - 1 AS feature_no,
           if(feature_stds[i] = 0, 0, (features[i] - feature_means[i]) / feature_stds[i]) AS z
    FROM inputs, chosen, range(1, 31) AS positions(i)),
visits AS (
    SELECT model_id, id, tree_no, node_no, NULL::INTEGER AS by_feature, 0::DOUBLE AS previous_share
    FROM inputs, shares WHERE node_no = 0
    UNION ALL
    SELECT model_id, id, tree_no, if(z <= threshold, left_no, right_no), feature_no, share
    FROM visits JOIN shares USING (model_id, tree_no, node_no) JOIN scaled USING (model_id, id, feature_no)),
leaves AS (SELECT * FROM visits JOIN shares USING (model_id, tree_no, node_no) WHERE feature_no < 0),
scores AS (
    SELECT model_id, id, avg(share) AS fraud_score,
           (fsum((weight_1 - weight_0) / (weight_0 + weight_1)) > 0)::INTEGER::DOUBLE AS prediction,
           any_value(class_order)[prediction::INTEGER + 1] AS predicted_class
    FROM leaves JOIN chosen USING (model_id) GROUP BY model_id, id)
"""


# Defines records (events with a timestamp, bucket and key, plus the URL-decoded key)
# and arrivals (deduplicated training file arrivals).
ARRIVAL_CTES = """
records AS (
    SELECT *, CASE WHEN regexp_full_match(object_key, '([^%]|%[0-9a-fA-F]{2})*')
        THEN coalesce(try(url_decode(replace(object_key, '+', ' '))), object_key) ELSE object_key END AS decoded_key
    FROM (SELECT delivered_at, unnest(records, recursive := true) FROM bucket_events)
    WHERE event_time IS NOT NULL AND bucket_name IS NOT NULL AND object_key IS NOT NULL),
arrivals AS (
    SELECT DISTINCT bucket_name, decoded_key AS object_key, event_time FROM records
    WHERE starts_with(event_name, 'ObjectCreated:')
      AND starts_with(decoded_key, 'raw/') AND ends_with(decoded_key, '.csv'))
"""
