"""DuckDB SQL reference queries for ``eventclass.plans.explanation``."""

from eventclass.plans.inputs_sql import (
    FEATURE_NAMES,
    LATEST_MODEL,
    NODE_CTES,
    REQUEST_CTES,
    TRANSACTION_CTES,
    scoring_ctes,
)

MODEL_SUMMARY = f"""
WITH RECURSIVE {NODE_CTES},
depths AS (
    SELECT model_id, tree_no, 0 AS node_no, 0 AS depth FROM forest_trees
    UNION ALL
    SELECT model_id, tree_no, unnest([left_no, right_no]), depth + 1
    FROM depths JOIN forest_nodes USING (model_id, tree_no, node_no) WHERE feature_no >= 0)
SELECT model_id, len(stage_uids)::INTEGER AS stage_count,
       [if(contains(uid, '_'), array_to_string(string_split(uid, '_')[:-2], '_'), uid) FOR uid IN stage_uids]
           AS stage_types,
       count(DISTINCT tree_no)::INTEGER AS tree_count, count(*) AS total_nodes,
       count(*) FILTER (feature_no = -1) AS leaf_count, max(depth) AS max_depth,
       model_id = (SELECT model_id FROM ({LATEST_MODEL})) AS is_latest
FROM saved_models JOIN forest_nodes USING (model_id) JOIN depths USING (model_id, tree_no, node_no)
GROUP BY model_id, stage_uids
"""

FOREST_FEATURE_IMPORTANCE = f"""
WITH {NODE_CTES},
masses AS (SELECT *, 2 * weight_0 * weight_1 / (weight_0 + weight_1) AS mass FROM forest_nodes),
splits AS (
    SELECT s.model_id, s.tree_no, s.feature_no, s.mass - l.mass - r.mass AS decrease,
           sum(s.mass - l.mass - r.mass) OVER (PARTITION BY s.model_id, s.tree_no) AS tree_total
    FROM masses AS s
    JOIN masses AS l ON (l.model_id, l.tree_no, l.node_no) = (s.model_id, s.tree_no, s.left_no)
    JOIN masses AS r ON (r.model_id, r.tree_no, r.node_no) = (s.model_id, s.tree_no, s.right_no)),
models AS (
    SELECT model_id, count(DISTINCT tree_no) FILTER (tree_total > 0) AS trees, unnest(range(30)) AS feature_no
    FROM forest_trees LEFT JOIN splits USING (model_id, tree_no) GROUP BY model_id)
SELECT model_id, {FEATURE_NAMES}[feature_no + 1] AS feature, count(decrease) AS split_count,
       coalesce(sum(if(tree_total > 0, decrease / tree_total, NULL)) / nullif(trees, 0), 0) AS importance
FROM models LEFT JOIN splits USING (model_id, feature_no) GROUP BY model_id, feature_no, trees
"""

EXPLAIN_FLAGGED_REQUESTS = f"""
WITH RECURSIVE {REQUEST_CTES}, {scoring_ctes("SELECT request_id, features FROM valid_requests")},
credits AS (
    SELECT id, by_feature + 1 AS i, sum(share - previous_share) AS credit
    FROM visits JOIN shares USING (model_id, tree_no, node_no) GROUP BY ALL),
roots AS (SELECT count(*) AS trees, avg(share) AS base_score FROM shares WHERE node_no = 0),
flagged AS (SELECT *, unnest(range(1, 31)) AS i FROM inputs JOIN scores USING (id), roots WHERE predicted_class = 1)
SELECT id AS request_id, {FEATURE_NAMES}[i] AS feature, features[i] AS feature_value,
       coalesce(credit, 0) / trees AS contribution, base_score, fraud_score
FROM flagged LEFT JOIN credits USING (id, i)
"""

FOREST_SIZE_CURVE = f"""
WITH RECURSIVE {TRANSACTION_CTES}, {scoring_ctes("SELECT txn_id, features FROM usable")},
sizes AS (SELECT unnest([1, 5, 10, 20, 50, 100]) AS tree_count),
flags AS (
    SELECT tree_count, id, round(avg(share), 6) > 0.5 AS flagged
    FROM sizes JOIN leaves ON tree_no < tree_count GROUP BY ALL),
answers AS (
    SELECT few.*, many.flagged AS flagged_by_all, txn_class
    FROM flags AS few JOIN flags AS many USING (id) JOIN usable ON id = txn_id WHERE many.tree_count = 100)
SELECT tree_count, count(*) FILTER (flagged AND txn_class = 1) AS true_pos,
       count(*) FILTER (flagged AND txn_class = 0) AS false_pos,
       count(*) FILTER (NOT flagged AND txn_class = 1) AS false_neg,
       count(*) FILTER (flagged <> flagged_by_all) AS changed_rows
FROM sizes LEFT JOIN answers USING (tree_count) GROUP BY tree_count
"""
