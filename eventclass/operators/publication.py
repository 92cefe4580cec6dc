"""Compute how the object listing changes when training runs across many deployments publish their models.

Runs are not replayed sequentially. An object's final state depends only on the last run that wrote its key and the
last run that published to one of its parent folders, which are found with two aggregations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lead,
    lit,
    replace,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from eventclass.functions.locations import to_folder_prefix, build_object_key
from eventclass.functions.times import MINUTE, interval_no
from eventclass.operators.inventory import (
    LOCATION_KEY,
    join_by_folder,
    summarize_model_files,
    with_bucket_and_prefix,
)
from eventclass.operators.relational import top_n_per_key, max_row_per_key, join_lookup
from eventclass.runtime.workspace import materialize
from eventclass.settings import SAMPLE_SIZE

PUBLICATION_SCHEMA = (
    "run_id bigint, bucket_name string, prefix string, started_at timestamp"
)
# The order in which runs publish.
RUN_ORDER = ("started_at", "run_id")

OBJECT_KEY_COLUMNS = ("bucket_name", "object_key")
# The object version that sorts highest by these columns is kept. Objects from the listing have no run and sort lowest.
OBJECT_PRECEDENCE = (*RUN_ORDER, "size_bytes")


def get_publishing_runs(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Return the runs that can publish: those with a valid model location and at least one saved file.

    A location without a prefix is rejected, because clearing it would clear the whole bucket.
    """
    valid_runs = with_bucket_and_prefix(runs, "model_uri").filter(col("prefix") != "")
    return valid_runs.join(files.select("run_id").distinct(), "run_id").select(
        "run_id", *LOCATION_KEY, "started_at"
    )


def get_uploaded_objects(publishing_runs: DataFrame, files: DataFrame) -> DataFrame:
    """Map each run's files to objects in its bucket, tagged with the run that writes them. Keys may be duplicated."""
    key = build_object_key(col("prefix"), col("rel_path")).alias("object_key")
    return files.join(publishing_runs, "run_id").select(
        "bucket_name", key, "size_bytes", *RUN_ORDER
    )


def normalize_listing(listing: DataFrame) -> DataFrame:
    """Convert a listing to the schema of ``get_uploaded_objects``, with null run columns as the writer is unknown."""
    return listing.selectExpr(
        *OBJECT_KEY_COLUMNS,
        "size_bytes",
        "timestamp(NULL) AS started_at",
        "bigint(NULL) AS run_id",
    )


def get_latest_objects(versions: DataFrame, publishing_runs: DataFrame) -> DataFrame:
    """Return the latest version of each object, with the ``run_id`` that wrote it.

    An object ``is_stale`` if a later run published to one of its parent folders, in which case a scorer would load it
    together with that run's files.
    """
    folders = publishing_runs.groupBy(
        "bucket_name", to_folder_prefix(col("prefix")).alias("folder")
    ).agg(F.max(struct(*RUN_ORDER)).alias("publisher"))
    writer_run = struct(*RUN_ORDER)
    return (
        join_by_folder(versions, folders, col("object_key"), "left")
        .groupBy(*OBJECT_KEY_COLUMNS)
        .agg(
            F.max(struct(*OBJECT_PRECEDENCE)).alias("current"),
            F.max("publisher").alias("publisher"),
        )
        .select(*OBJECT_KEY_COLUMNS, "current.*", "publisher")
        .select(
            *OBJECT_KEY_COLUMNS,
            "size_bytes",
            "run_id",
            (writer_run < col("publisher")).eqNullSafe(True).alias("is_stale"),
        )
    )


def publish_with_overwrite(
    listing: DataFrame, runs: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the listing after every run has cleared its model folder and uploaded its files, dropping stale objects.

    Only the latest run per location needs to be applied, since it deletes what earlier runs wrote. The exception is a
    prefix containing a backslash, whose files are written outside the folder that is cleared.
    """
    uncleared_run_id = when(col("prefix").contains("\\"), col("run_id"))
    publishing_runs = get_publishing_runs(runs, files).withColumn(
        "never_cleared", uncleared_run_id
    )
    effective_runs = materialize(
        max_row_per_key(publishing_runs, [*LOCATION_KEY, "never_cleared"], RUN_ORDER),
        "last-publishers",
    )
    versions = normalize_listing(listing).unionByName(
        get_uploaded_objects(effective_runs, files)
    )
    return (
        get_latest_objects(versions, effective_runs)
        .filter(~col("is_stale"))
        .drop("is_stale")
    )


def summarize_uploads(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Return each run's publish status, saved file count and bytes, and first few uploaded objects by key."""
    totals = files.groupBy("run_id").agg(
        count("*").alias("local_files"), F.sum("size_bytes").alias("local_bytes")
    )
    # All keys of a run share its prefix, so the first keys can be selected before joining to get the prefix.
    paths = files.groupBy(
        "run_id", replace("rel_path", lit("\\"), lit("/")).alias("path")
    ).agg(F.max("size_bytes").alias("size_bytes"))
    samples = (
        top_n_per_key(paths, ["run_id"], ["path"], SAMPLE_SIZE)
        .groupBy("run_id")
        .agg(sort_array(collect_list(struct("path", "size_bytes"))).alias("sample"))
    )
    has_valid_uri = col("prefix") != ""
    has_files = col("local_files") > 0
    status = (
        when(has_valid_uri & has_files, "published")
        .when(has_valid_uri, "no_files")
        .otherwise("bad_uri")
    )
    sample = coalesce(when(has_valid_uri, col("sample")), array())
    return (
        with_bucket_and_prefix(runs, "model_uri")
        .join(totals.join(samples, "run_id"), "run_id", "left")
        .select(
            "run_id",
            status.alias("status"),
            zeroifnull("local_files").alias("local_files"),
            zeroifnull("local_bytes").alias("local_bytes"),
            transform(
                sample["path"], lambda path: build_object_key(col("prefix"), path)
            ).alias("sample_keys"),
            sample["size_bytes"].alias("sample_sizes"),
        )
    )


def assign_version_numbers(
    publications: DataFrame, location_cols: Sequence[str] = LOCATION_KEY
) -> DataFrame:
    """Add a 1-based ``version_no`` per location, and ``live_until``, the start time of the next publication.

    To avoid skew on a hot location, each minute is numbered in parallel; only one summary row per minute passes
    through the location-wide window.
    """
    binned = publications.withColumn("minute", interval_no("started_at", MINUTE))
    minute_cols = [*location_cols, "minute"]
    location_window = Window.partitionBy(*location_cols).orderBy("minute")
    minute_window = Window.partitionBy(*minute_cols).orderBy(*RUN_ORDER)
    minute_offsets = (
        binned.groupBy(*minute_cols)
        .agg(count("*").alias("published"), F.min("started_at").alias("first_at"))
        .select(
            *minute_cols,
            (F.sum("published").over(location_window) - col("published")).alias(
                "earlier"
            ),
            lead("first_at").over(location_window).alias("next_at"),
        )
    )
    return binned.join(minute_offsets, minute_cols).select(
        *publications.columns,
        (col("earlier") + row_number().over(minute_window)).alias("version_no"),
        coalesce(lead("started_at").over(minute_window), "next_at").alias("live_until"),
    )


def plan_version_retention(
    runs: DataFrame, files: DataFrame, keep_versions: int
) -> DataFrame:
    """Return one row per version, with whether it is complete (``is_whole``) and the files and bytes retention frees.

    Each publishing run stores a separate version. A version is ``retired_by`` the run that brings the number of newer
    complete versions at its location to ``keep_versions``. The latest version is therefore always retained, as is the
    latest complete one, however many incomplete versions follow it.
    """
    if keep_versions < 1:
        raise ValueError(f"keep_versions must be at least 1, got {keep_versions}")
    normalized_files = files.withColumn(
        "rel_path", replace("rel_path", lit("\\"), lit("/"))
    )
    file_summary = summarize_model_files(normalized_files, "run_id").selectExpr(
        "run_id", "file_count", "total_bytes", "is_loadable AS is_whole"
    )
    versions = materialize(
        get_publishing_runs(runs, files).join(file_summary, "run_id"), "versions"
    )
    numbered_by_completeness = assign_version_numbers(
        versions, [*LOCATION_KEY, "is_whole"]
    ).withColumnRenamed("version_no", "kind_no")
    numbered = numbered_by_completeness.join(
        assign_version_numbers(versions).select("run_id", "version_no"), "run_id"
    )
    running_complete_count = when(col("is_whole"), col("kind_no")).otherwise(
        col("version_no") - col("kind_no")
    )
    complete_versions = numbered_by_completeness.filter("is_whole").selectExpr(
        *LOCATION_KEY, "kind_no AS whole_no", "run_id AS retired_by"
    )
    retention_plan = join_lookup(
        numbered.withColumn("whole_no", running_complete_count + keep_versions),
        complete_versions,
        complete_versions.columns[:-1],
        "left",
    )
    retired_flag = col("retired_by").isNotNull().cast("bigint")
    return retention_plan.select(
        "run_id",
        *LOCATION_KEY,
        "is_whole",
        "retired_by",
        (col("file_count") * (1 - retired_flag)).alias("files_left"),
        (col("file_count") * retired_flag).alias("freed_files"),
        (col("total_bytes") * retired_flag).alias("freed_bytes"),
    )


def summarize_pending_files(
    arrivals: DataFrame, publishing_runs: DataFrame
) -> DataFrame:
    """Return each bucket's latest publishing run and the count of distinct training files that arrived after its start.

    A bucket that never published has a null run, and all its files are pending.
    """
    latest_runs = max_row_per_key(
        publishing_runs.select("bucket_name", *RUN_ORDER), ["bucket_name"], RUN_ORDER
    )
    live_runs = latest_runs.withColumnsRenamed(
        {"run_id": "live_run_id", "started_at": "live_from"}
    )
    files = arrivals.groupBy(*OBJECT_KEY_COLUMNS).agg(
        F.max("event_time").alias("written_at")
    )
    pending = (
        join_lookup(files, live_runs, ["bucket_name"], "left")
        .filter(col("live_from").isNull() | (col("written_at") > col("live_from")))
        .groupBy("bucket_name")
        .agg(
            count("*").alias("waiting_files"),
            F.min("written_at").alias("waiting_since"),
        )
    )
    return live_runs.join(pending, "bucket_name", "full").select(
        "bucket_name",
        "live_run_id",
        "live_from",
        zeroifnull("waiting_files").alias("waiting_files"),
        "waiting_since",
    )
