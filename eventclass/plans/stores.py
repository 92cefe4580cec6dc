"""Plans for publishing models and auditing buckets, triggers and training runs across all deployments."""

from pyspark.sql import DataFrame, SparkSession

from eventclass.jobs.additive_listing import UpsertListing
from eventclass.jobs.model_distribution import write_manifest
from eventclass.jobs.version_registry import VersionRegistry
from eventclass.jobs.version_retention import VersionedListing
from eventclass.operators import inventory, publication
from eventclass.operators.notifications import (
    get_training_arrivals,
    compute_delivery_delays,
    reconcile_with_runs,
)
from eventclass.operators.pacing import RUN_LIMIT_SECONDS, throttle_arrivals
from eventclass.runtime.workspace import new_folder, write_table
from eventclass.sources.tables import read_table


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def publish_model_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the object listing that results from each run overwriting its model folder."""
    listing = publication.publish_with_overwrite(
        *_read_tables(spark, data_dir, "store_objects", "job_runs", "staged_files")
    )
    return write_table(listing, new_folder(spark, "listing"))


def publish_model_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every run's files into a stored object listing, flagging stale files without deleting them."""
    listing = UpsertListing(spark, new_folder(spark, "listing"))
    listing.load(read_table(spark, data_dir, "store_objects"))
    listing.upsert(
        *_read_tables(spark, data_dir, "job_runs", "staged_files"), label="logged-runs"
    )
    return listing.read()


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's model upload, or report why it cannot be published."""
    return publication.summarize_uploads(
        *_read_tables(spark, data_dir, "job_runs", "staged_files")
    )


def model_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every published model version and return its validity interval at its location."""
    registry = VersionRegistry(spark, new_folder(spark, "version-registry"))
    registry.register(
        publication.get_publishing_runs(
            *_read_tables(spark, data_dir, "job_runs", "staged_files")
        )
    )
    return registry.history()


def retire_model_versions(
    spark: SparkSession, data_dir: str, keep_versions: int = 1
) -> DataFrame:
    """Drop superseded models from a stored listing, retaining each location's latest and last complete versions."""
    listing = VersionedListing(spark, new_folder(spark, "listing"))
    return listing.retire(
        *_read_tables(spark, data_dir, "job_runs", "staged_files"), keep_versions
    )


def model_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stale models by counting the training files that arrived after each deployment's latest model."""
    notifications, runs, staged_files = _read_tables(
        spark, data_dir, "bucket_events", "job_runs", "staged_files"
    )
    return publication.summarize_pending_files(
        get_training_arrivals(notifications),
        publication.get_publishing_runs(runs, staged_files),
    )


def model_download_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest of files a scorer must download from each model location, and report empty locations."""
    manifest, _ = write_manifest(
        *_read_tables(spark, data_dir, "job_runs", "store_objects"),
        new_folder(spark, "downloads")
    )
    return manifest


def model_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag model folders that are missing or partially uploaded, lack fitted parameters, or contain stale stages."""
    runs, objects = _read_tables(spark, data_dir, "job_runs", "store_objects")
    return inventory.audit_model_folders(inventory.get_model_folders(runs), objects)


def prefix_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unrelated objects that would be lost if a model prefix were deleted without a trailing slash."""
    return inventory.find_prefix_collisions(
        *_read_tables(spark, data_dir, "job_runs", "store_objects")
    )


def store_uri_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's URIs and split them into bucket and prefix."""
    return inventory.split_run_uris(read_table(spark, data_dir, "job_runs"))


def store_folder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the recursive object count, total bytes and first ten keys for every folder in every bucket."""
    return inventory.summarize_folders(read_table(spark, data_dir, "store_objects"))


def run_input_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's input URI and count the listed files available at its start time."""
    return inventory.resolve_inputs(
        *_read_tables(spark, data_dir, "job_runs", "store_objects")
    )


def trigger_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which file arrivals trigger a run, given a limit of one concurrent run per bucket."""
    return throttle_arrivals(
        get_training_arrivals(read_table(spark, data_dir, "bucket_events"))
    )


def trigger_run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile file notifications with the run log to find files with missing or extra training runs."""
    return reconcile_with_runs(
        *_read_tables(spark, data_dir, "bucket_events", "job_runs")
    )


def trigger_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retraining notification latency per bucket, counting delays above the run time limit as late."""
    return compute_delivery_delays(
        read_table(spark, data_dir, "bucket_events"), RUN_LIMIT_SECONDS
    )
