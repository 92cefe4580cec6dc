"""DuckDB SQL reference queries for ``eventclass.plans.stores``."""

from eventclass.plans.inputs_sql import ARRIVAL_CTES


def _location_columns_sql(uri: str) -> str:
    """Build a SELECT list that parses a URI column into ``bucket_name`` and ``prefix``."""
    parts = f"string_split({uri}, '/')"
    return f"""
if({uri}[:5] IN ('s3://', 'S3://'), nullif({parts}[3], ''), NULL) AS bucket_name,
if(bucket_name IS NULL, NULL, trim({uri}[6 + length(bucket_name):], '/')) AS prefix
"""


_LOCATION_CTES = f"""
located AS (SELECT *, {_location_columns_sql("model_uri")} FROM job_runs),
folders AS (SELECT DISTINCT bucket_name, prefix FROM located WHERE prefix <> ''),
contents AS (
    SELECT *, object_key[length(prefix) + 2:] AS path FROM folders JOIN store_objects USING (bucket_name)
    WHERE starts_with(object_key, prefix || '/'))
"""

_PUBLICATION_CTES = f"""
{_LOCATION_CTES},
publishers AS (
    SELECT *, row_number() OVER (ORDER BY started_at, run_id) AS turn FROM located
    WHERE prefix <> '' AND run_id IN (SELECT run_id FROM staged_files)),
written AS (
    SELECT bucket_name, replace(prefix || '/' || rel_path, chr(92), '/') AS object_key, max(size_bytes) AS size_bytes,
           run_id, turn
    FROM publishers JOIN staged_files USING (run_id) GROUP BY ALL),
last_written AS (
    SELECT *, EXISTS (
        SELECT 1 FROM publishers AS p
        WHERE p.bucket_name = o.bucket_name AND p.turn > o.turn AND starts_with(o.object_key, p.prefix || '/')
    ) AS is_stale
    FROM (SELECT * FROM written UNION ALL SELECT bucket_name, object_key, size_bytes, NULL, 0 FROM store_objects) AS o
    QUALIFY turn = max(turn) OVER (PARTITION BY bucket_name, object_key))
"""

PUBLISH_MODEL_REPLACE = f"""
WITH {_PUBLICATION_CTES} SELECT bucket_name, object_key, size_bytes, run_id FROM last_written WHERE NOT is_stale
"""

PUBLISH_MODEL_ADDITIVE = f"""
WITH {_PUBLICATION_CTES} SELECT bucket_name, object_key, size_bytes, run_id, is_stale FROM last_written
"""

PUBLISH_REPORT = f"""
WITH {_PUBLICATION_CTES},
totals AS (SELECT run_id, count(*) AS files, sum(size_bytes)::BIGINT AS bytes FROM staged_files GROUP BY run_id),
samples AS (
    SELECT run_id, list(object_key ORDER BY object_key) AS keys, list(size_bytes ORDER BY object_key) AS sizes
    FROM written GROUP BY run_id)
SELECT run_id,
       CASE WHEN coalesce(prefix, '') = '' THEN 'bad_uri' WHEN files IS NULL THEN 'no_files'
            ELSE 'published' END AS status,
       coalesce(files, 0) AS local_files, coalesce(bytes, 0) AS local_bytes,
       coalesce(keys[:10], []) AS sample_keys, coalesce(sizes[:10], []) AS sample_sizes
FROM located LEFT JOIN totals USING (run_id) LEFT JOIN samples USING (run_id)
"""

MODEL_VERSION_HISTORY = f"""
WITH {_PUBLICATION_CTES}
SELECT run_id, bucket_name, prefix, row_number() OVER here AS version_no, started_at AS live_from,
       lead(started_at) OVER here AS live_until, lead(run_id) OVER here IS NULL AS is_latest
FROM publishers WINDOW here AS (PARTITION BY bucket_name, prefix ORDER BY turn)
"""

RETIRE_MODEL_VERSIONS = f"""
WITH {_PUBLICATION_CTES},
parts AS (SELECT run_id, size_bytes, string_split(replace(rel_path, chr(92), '/'), '/') AS part FROM staged_files),
stages AS (
    SELECT *, if(size_bytes > 0 AND part[1] = 'stages' AND len(part) > 2, nullif(part[2], ''), NULL) AS stage
    FROM parts),
saved AS (
    SELECT run_id, count(*) AS files, sum(size_bytes)::BIGINT AS bytes,
           bool_or(size_bytes > 0 AND part[1] = 'metadata' AND len(part) > 1) AND count(DISTINCT stage) >= 5
           AND count(DISTINCT stage) FILTER (part[3] = 'data' AND len(part) > 3) >= 3 AS is_whole
    FROM stages GROUP BY run_id)
SELECT run_id, bucket_name, prefix, is_whole,
       first_value(if(is_whole, run_id, NULL) IGNORE NULLS) OVER later AS retired_by,
       if(retired_by IS NULL, files, 0) AS files_left, files - files_left AS freed_files,
       if(retired_by IS NULL, 0, bytes) AS freed_bytes
FROM publishers JOIN saved USING (run_id)
WINDOW later AS (PARTITION BY bucket_name, prefix ORDER BY turn ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
"""

MODEL_FRESHNESS = f"""
WITH {_PUBLICATION_CTES}, {ARRIVAL_CTES},
live AS (
    SELECT bucket_name, arg_max(run_id, turn) AS live_run_id, max(started_at) AS live_from
    FROM publishers GROUP BY bucket_name),
files AS (SELECT bucket_name, object_key, max(event_time) AS written_at FROM arrivals GROUP BY ALL)
SELECT bucket_name, live_run_id, live_from,
       count(written_at) FILTER (live_from IS NULL OR written_at > live_from) AS waiting_files,
       min(written_at) FILTER (live_from IS NULL OR written_at > live_from) AS waiting_since
FROM live FULL JOIN files USING (bucket_name) GROUP BY bucket_name, live_run_id, live_from
"""

MODEL_DOWNLOAD_MANIFEST = f"""
WITH {_LOCATION_CTES}
SELECT bucket_name, prefix, object_key, ltrim(path, '/') AS rel_path,
       string_split(prefix, '/')[-1] || '/' || rel_path AS local_path, size_bytes
FROM contents WHERE rel_path <> ''
"""

MODEL_FOLDER_AUDIT = f"""
WITH {_LOCATION_CTES},
files AS (
    SELECT *, string_split(path, '/') AS segments,
           if(segments[1] = 'stages' AND len(segments) > 2, segments[2], '') AS stage
    FROM contents WHERE NOT ends_with(object_key, '/'))
SELECT bucket_name, prefix, count(path) AS file_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       count(*) FILTER (size_bytes > 0 AND starts_with(path, 'metadata/')) > 0 AS has_metadata,
       count(DISTINCT nullif(stage, '')) AS stage_folders,
       count(DISTINCT nullif(stage, '')) FILTER (size_bytes > 0 AND segments[3] = 'data' AND len(segments) > 3)
           AS data_stages,
       CASE WHEN file_count = 0 THEN 'missing' WHEN stage_folders > 5 THEN 'stale'
            WHEN NOT has_metadata OR stage_folders < 5 OR data_stages < 3 THEN 'incomplete' ELSE 'ok' END AS verdict
FROM folders LEFT JOIN files USING (bucket_name, prefix) GROUP BY bucket_name, prefix
"""

PREFIX_COLLISION_AUDIT = f"""
WITH {_LOCATION_CTES}
SELECT bucket_name, prefix, object_key, size_bytes, run_count
FROM (SELECT bucket_name, prefix, count(*) AS run_count FROM located GROUP BY ALL)
JOIN store_objects USING (bucket_name)
WHERE prefix = '' OR (starts_with(object_key, prefix) AND NOT starts_with(object_key, prefix || '/'))
"""

STORE_URI_CHECK = f"""
WITH uris AS (
    SELECT run_id, unnest(['input', 'processed', 'model', 'trigger']) AS uri_role,
           unnest([input_uri, processed_uri, model_uri, nullif(trigger_uri, '')]) AS uri
    FROM job_runs)
SELECT run_id, uri_role, bucket_name IS NOT NULL AS is_valid, bucket_name, prefix
FROM (SELECT *, {_location_columns_sql("uri")} FROM uris WHERE uri IS NOT NULL)
"""

STORE_FOLDER_REPORT = """
SELECT bucket_name, folder, count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes,
       list(object_key ORDER BY object_key)[:10] AS sample_keys
FROM (SELECT *, unnest([object_key[:i] FOR i IN range(length(object_key) + 1) IF i = 0 OR object_key[i] = '/'])
          AS folder
      FROM store_objects)
GROUP BY bucket_name, folder
"""

RUN_INPUT_RESOLUTION = f"""
WITH inputs AS (
    SELECT run_id, started_at, if(trigger_uri <> '', 'trigger', 'folder') AS input_kind,
           if(trigger_uri <> '', trigger_uri, input_uri) AS input_used, {_location_columns_sql("input_used")}
    FROM job_runs)
SELECT run_id, input_kind, input_used,
       CASE WHEN i.bucket_name IS NULL THEN 'bad_uri' WHEN count(object_key) = 0 THEN 'not_found'
            ELSE 'found' END AS status,
       count(object_key) AS file_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM inputs AS i LEFT JOIN store_objects AS o
  ON o.bucket_name = i.bucket_name AND modified_at <= started_at AND NOT ends_with(object_key, '/')
 AND (prefix = '' OR object_key = prefix OR starts_with(object_key, prefix || '/'))
GROUP BY run_id, input_kind, input_used, i.bucket_name
"""

TRIGGER_ADMISSION = f"""
WITH RECURSIVE {ARRIVAL_CTES},
queue AS (SELECT *, row_number() OVER (PARTITION BY bucket_name ORDER BY event_time, object_key) AS turn FROM arrivals),
decided AS (
    SELECT *, true AS admitted, event_time AS slot_started_at FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.*, q.event_time >= d.slot_started_at + INTERVAL 60 MINUTE AS is_free,
           if(is_free, q.event_time, d.slot_started_at)
    FROM decided AS d JOIN queue AS q ON q.bucket_name = d.bucket_name AND q.turn = d.turn + 1)
SELECT bucket_name, object_key, event_time, admitted, slot_started_at FROM decided
"""

TRIGGER_RUN_RECONCILIATION = f"""
WITH {ARRIVAL_CTES},
announced AS (
    SELECT 's3://' || bucket_name || '/' || object_key AS trigger_uri, count(DISTINCT event_time) AS times,
           min(event_time) AS first_event_at
    FROM records
    WHERE starts_with(event_name, 'ObjectCreated:')
      AND starts_with(object_key, 'raw/') AND ends_with(object_key, '.csv')
    GROUP BY ALL),
started AS (
    SELECT trigger_uri, count(*) AS runs, min(started_at) AS first_run_at
    FROM job_runs WHERE trigger_uri <> '' GROUP BY trigger_uri)
SELECT trigger_uri, coalesce(times, 0) AS arrival_count, coalesce(runs, 0) AS run_count,
       ['missed', 'matched', 'surplus'][sign(run_count - arrival_count) + 2] AS verdict, first_event_at, first_run_at
FROM announced FULL JOIN started USING (trigger_uri)
"""

TRIGGER_DELIVERY_DELAYS = f"""
WITH {ARRIVAL_CTES},
deliveries AS (
    SELECT a.bucket_name, min(epoch_us(delivered_at) - epoch_us(a.event_time)) / 1e6 AS delay,
           count(DISTINCT delivered_at) AS times
    FROM arrivals a JOIN records r
      ON (a.bucket_name, a.object_key, a.event_time) = (r.bucket_name, r.decoded_key, r.event_time)
    WHERE starts_with(event_name, 'ObjectCreated:') GROUP BY a.bucket_name, a.object_key, a.event_time)
SELECT bucket_name, count(*) AS arrival_count, count(*) FILTER (delay > 3600) AS late_count,
       count(*) FILTER (times > 1) AS resent_count, avg(delay) AS mean_delay_s, max(delay) AS max_delay_s
FROM deliveries GROUP BY bucket_name
"""
