"""Apply a retention policy to superseded model versions across deployments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventclass.operators.inventory import LOCATION_KEY
from eventclass.operators.publication import plan_version_retention
from eventclass.operators.relational import join_lookup
from eventclass.runtime.storage import join_uri
from eventclass.runtime.workspace import write_table
from eventclass.sinks.commit_log import CommitLog
from eventclass.sinks.tables import read_parquet_folders

_FILES_SCHEMA = "bucket_name string, prefix string, run_id bigint, rel_path string, size_bytes bigint"
_RETIRED_SCHEMA = "run_id bigint, bucket_name string, prefix string, retired_by bigint, freed_files bigint, freed_bytes bigint"


class VersionedListing:
    """A persisted file listing for retained versions, plus a record of retired versions.

    Both are derived solely from the run log and committed atomically, so an interrupted job leaves them unchanged
    and reruns are idempotent.
    """

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self._log = CommitLog(spark, uri)

    def retire(
        self, runs: DataFrame, files: DataFrame, keep_versions: int
    ) -> DataFrame:
        """Apply ``plan_version_retention`` to all runs so far, and return the retention plan."""
        folder = self._log.new_folder("retention")
        plan = write_table(
            plan_version_retention(runs, files, keep_versions),
            join_uri(folder.uri, "versions"),
        )
        retained_versions = plan.filter(col("retired_by").isNull()).select(
            "run_id", *LOCATION_KEY
        )
        write_table(
            join_lookup(files, retained_versions, ["run_id"]),
            join_uri(folder.uri, "files"),
        )
        self._log.commit(folder)
        return plan

    def files(self) -> DataFrame:
        """Return the files of the retained versions."""
        return self._read("files", _FILES_SCHEMA)

    def retired(self) -> DataFrame:
        """Return the retired versions, each with the run that superseded it and the files and bytes freed."""
        return self._read("versions", _RETIRED_SCHEMA).filter(
            col("retired_by").isNotNull()
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        return read_parquet_folders(
            self._spark,
            [join_uri(folder.uri, name) for folder in self._log.folders()[-1:]],
            schema,
        )
