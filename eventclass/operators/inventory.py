"""Object listing queries: the contents of each folder, model location and run input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    left,
    length,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    sequence,
    sort_array,
    substring_index,
    when,
)

from eventclass.functions.locations import (
    to_folder_prefix,
    folder_at_depth,
    folder_depth,
    strip_key_prefix,
    uri_bucket,
    uri_prefix,
)
from eventclass.functions.times import MINUTE, interval_no
from eventclass.operators.relational import top_n_per_key, join_lookup, running_totals
from eventclass.settings import SAMPLE_SIZE

LOCATION_KEY = ("bucket_name", "prefix")

# A complete model has five stages, of which the scaler, the label indexer and the forest store fitted values.
_STAGES = 5
_FITTED_STAGE_COUNT = 3


def with_bucket_and_prefix(df: DataFrame, uri_col: str) -> DataFrame:
    """Add the ``bucket_name`` and ``prefix`` of a URI column; both are null where it is not a valid store URI."""
    return df.withColumns(
        {"bucket_name": uri_bucket(col(uri_col)), "prefix": uri_prefix(col(uri_col))}
    )


def join_by_folder(
    objects: DataFrame, folders: DataFrame, key: Column, how: str = "inner"
) -> DataFrame:
    """Join objects to rows in the same bucket whose ``folder`` (empty or slash-terminated) is a prefix of their key.

    Joining on the bucket and filtering with ``startswith`` would produce a cross product of each bucket's objects and
    folders. Instead the key is exploded into its parent folders, which allows an equi-join. Only depths that occur in
    ``folders`` are tried. A left join returns one row per depth tried, and at least one per object.
    """
    depths = folders.agg(collect_set(folder_depth(col("folder")))).scalar()
    exploded = (
        objects.withColumn(
            "depth",
            explode_outer(array_intersect(sequence(lit(0), folder_depth(key)), depths)),
        )
        .withColumn("folder", folder_at_depth(key, col("depth")))
        .drop("depth")
    )
    return join_lookup(exploded, folders, ["bucket_name", "folder"], how)


def _join_by_prefix(objects: DataFrame, locations: DataFrame) -> DataFrame:
    """Like ``join_by_folder``, but for arbitrary prefixes: keys are truncated to each prefix length in their bucket."""
    key = col("object_key")
    prefix_lengths = locations.groupBy("bucket_name").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    exploded = (
        join_lookup(objects, prefix_lengths, ["bucket_name"])
        .withColumn("length", explode("lengths"))
        .filter(col("length") <= length(key))
        .select(*objects.columns, left(key, "length").alias("prefix"))
    )
    return join_lookup(exploded, locations, LOCATION_KEY)


def split_run_uris(runs: DataFrame) -> DataFrame:
    """Return one row per run and supplied URI, with valid URIs split into bucket and prefix."""
    roles = ["input", "processed", "model", "trigger"]
    renamed = runs.withColumnsRenamed({f"{role}_uri": role for role in roles})
    is_supplied = (col("uri_role") != "trigger") | (col("uri") != "")
    uris = renamed.unpivot("run_id", roles, "uri_role", "uri").filter(is_supplied)
    is_valid = col("bucket_name").isNotNull()
    return with_bucket_and_prefix(uris, "uri").select(
        "run_id", "uri_role", is_valid.alias("is_valid"), *LOCATION_KEY
    )


def summarize_folders(objects: DataFrame) -> DataFrame:
    """Return the object count, total bytes and first few keys per bucket and folder, including subfolders."""
    folder_cols = ["bucket_name", "folder"]
    key = col("object_key")
    depths = sequence(lit(0), folder_depth(key))
    exploded = objects.withColumn("depth", explode(depths)).withColumn(
        "folder", folder_at_depth(key, col("depth"))
    )
    totals = exploded.groupBy(*folder_cols).agg(
        count("*").alias("object_count"), F.sum("size_bytes").alias("total_bytes")
    )
    first_keys = top_n_per_key(exploded, folder_cols, ["object_key"], SAMPLE_SIZE)
    samples = first_keys.groupBy(*folder_cols).agg(
        sort_array(collect_list("object_key")).alias("sample_keys")
    )
    return totals.join(samples, folder_cols)


def _get_model_locations(runs: DataFrame) -> DataFrame:
    """Return the distinct valid model locations, each with its ``run_count``. The prefix may be empty."""
    valid_runs = with_bucket_and_prefix(runs, "model_uri").filter(
        col("bucket_name").isNotNull()
    )
    return valid_runs.groupBy(*LOCATION_KEY).agg(count("*").alias("run_count"))


def get_model_folders(runs: DataFrame) -> DataFrame:
    """Return the distinct locations that runs can publish a model to: those with a bucket and a non-empty prefix."""
    return _get_model_locations(runs).filter(col("prefix") != "").select(*LOCATION_KEY)


def _list_folder_contents(folders: DataFrame, objects: DataFrame) -> DataFrame:
    contents = join_by_folder(
        objects,
        folders.withColumn("folder", to_folder_prefix(col("prefix"))),
        col("object_key"),
    )
    return contents.withColumn(
        "rel_path", strip_key_prefix(col("object_key"), to_folder_prefix(col("prefix")))
    )


def build_download_manifest(folders: DataFrame, objects: DataFrame) -> DataFrame:
    """List every object under each folder, with its relative path and local download path."""
    local_path = concat(
        to_folder_prefix(substring_index("prefix", "/", -1)), "rel_path"
    )
    return (
        _list_folder_contents(folders, objects)
        .withColumn("rel_path", ltrim("rel_path", lit("/")))
        .filter(col("rel_path") != "")
        .select(
            *LOCATION_KEY,
            "object_key",
            "rel_path",
            local_path.alias("local_path"),
            "size_bytes",
        )
    )


def _exclude_folder_markers(objects: DataFrame) -> DataFrame:
    """Filter out folder markers (keys ending in a slash)."""
    return objects.filter(~col("object_key").endswith("/"))


def summarize_model_files(files: DataFrame, *keys: str) -> DataFrame:
    """Aggregate files (rel_path, size_bytes) per key into file count, total bytes and the model components present.

    ``is_loadable`` requires non-empty metadata, enough non-empty stages, and fitted data in enough of those stages.
    """
    path = col("rel_path")
    has_content = col("size_bytes") > 0
    stage = nullif(regexp_extract(path, r"\Astages/([^/]++)/", 1), lit(""))
    per_stage = files.groupBy(*keys, stage.alias("stage")).agg(
        count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        bool_or(has_content).alias("has_content"),
        bool_or(has_content & path.startswith("metadata/")).alias("has_metadata"),
        bool_or(has_content & path.rlike(r"\Astages/[^/]++/data/")).alias("has_data"),
    )
    has_metadata = bool_or("has_metadata")
    data_stages = count_if("has_data")
    non_empty_stages = count_if(col("stage").isNotNull() & col("has_content"))
    return per_stage.groupBy(*keys).agg(
        F.sum("file_count").alias("file_count"),
        F.sum("total_bytes").alias("total_bytes"),
        has_metadata.alias("has_metadata"),
        count("stage").alias("stage_folders"),
        data_stages.alias("data_stages"),
        (
            has_metadata
            & (non_empty_stages >= _STAGES)
            & (data_stages >= _FITTED_STAGE_COUNT)
        ).alias("is_loadable"),
    )


def audit_model_folders(folders: DataFrame, objects: DataFrame) -> DataFrame:
    """Classify each model folder as ``missing``, ``stale`` (stages from several models), ``incomplete`` or ``ok``."""
    summary = summarize_model_files(
        _list_folder_contents(folders, _exclude_folder_markers(objects)), *LOCATION_KEY
    ).drop("is_loadable")
    is_complete = (
        col("has_metadata")
        & (col("stage_folders") == _STAGES)
        & (col("data_stages") >= _FITTED_STAGE_COUNT)
    )
    verdict = (
        when(col("file_count") == 0, "missing")
        .when(col("stage_folders") > _STAGES, "stale")
        .when(is_complete, "ok")
        .otherwise("incomplete")
    )
    return (
        folders.join(summary, list(LOCATION_KEY), "left")
        .fillna(0)
        .fillna(False)
        .withColumn("verdict", verdict)
    )


def find_prefix_collisions(runs: DataFrame, objects: DataFrame) -> DataFrame:
    """Find objects outside a model folder that deleting by its prefix without a trailing slash would also remove."""
    key, prefix = col("object_key"), col("prefix")
    return (
        _join_by_prefix(objects, _get_model_locations(runs))
        .filter((prefix == "") | ~key.startswith(to_folder_prefix(prefix)))
        .select(*LOCATION_KEY, "object_key", "size_bytes", "run_count")
    )


def resolve_inputs(runs: DataFrame, objects: DataFrame) -> DataFrame:
    """Resolve each run's input (its trigger URI, if set) and total the listed files present when the run started.

    Joining runs to files would produce a cross product within a hot folder. Instead both are unioned into one timeline
    per input, where a running total gives the file count and size as of each run start.
    """
    is_triggered = col("trigger_uri") != ""
    inputs = runs.select(
        "run_id",
        col("started_at").alias("at"),
        when(is_triggered, "trigger").otherwise("folder").alias("input_kind"),
        when(is_triggered, col("trigger_uri"))
        .otherwise(col("input_uri"))
        .alias("input_used"),
    )
    # With a trailing slash on both path and key, one prefix match covers the file itself and everything under it.
    folder = when(col("prefix") == "", "").otherwise(to_folder_prefix(col("prefix")))
    parsed_inputs = with_bucket_and_prefix(inputs, "input_used").withColumn(
        "folder", folder
    )
    folder_cols = ["bucket_name", "folder"]
    run_starts = parsed_inputs.filter(col("bucket_name").isNotNull()).select(
        *folder_cols, "at"
    )
    files = join_by_folder(
        _exclude_folder_markers(objects),
        run_starts.select(*folder_cols).distinct(),
        to_folder_prefix(col("object_key")),
    )
    timeline = (
        files.select(
            *folder_cols,
            col("modified_at").alias("at"),
            lit(1).alias("new_files"),
            "size_bytes",
        )
        .unionByName(
            run_starts.withColumns({"new_files": lit(0), "size_bytes": lit(0)})
        )
        .withColumn("slice", interval_no("at", MINUTE))
    )
    total_cols = {"file_count": "new_files", "total_bytes": "size_bytes"}
    cumulative = running_totals(timeline, folder_cols, "at", total_cols).select(
        *folder_cols, "at", *total_cols
    )
    status = (
        when(col("bucket_name").isNull(), "bad_uri")
        .when(col("file_count") > 0, "found")
        .otherwise("not_found")
    )
    resolved = join_lookup(
        parsed_inputs, cumulative, [*folder_cols, "at"], "left"
    ).fillna(0, list(total_cols))
    return resolved.select(
        "run_id", "input_kind", "input_used", status.alias("status"), *total_cols
    )
