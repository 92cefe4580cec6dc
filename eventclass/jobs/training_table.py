"""A table of training rows loaded incrementally from the landing zone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from eventclass.operators.csv_validation import valid_rows
from eventclass.operators.relational import broadcast_if_small
from eventclass.runtime.storage import list_child_names, join_uri
from eventclass.runtime.workspace import write_table
from eventclass.schema import LABELLED_ROW_SCHEMA, TABLE_SCHEMAS
from eventclass.settings import BucketLayout
from eventclass.sinks.commit_log import CommitLog
from eventclass.sinks.tables import read_parquet_folders
from eventclass.sources.landing import UPLOAD_ORDER, LandingZone

_ROW_SCHEMA = (
    f"upload_id bigint, object_key string, line_no bigint, {LABELLED_ROW_SCHEMA}"
)
_MAX_BROADCAST_FILES = 1_000_000
_PARTITION_COLUMN = "upload"


class TrainingTable:
    """The valid rows from the latest upload of each raw file.

    A merge parses and stores only new uploads, committing their rows together with the upload metadata. That metadata
    determines the latest upload per key, so overwriting a file supersedes all its earlier rows without rewriting
    other files, and merges are idempotent and order-independent. Rows are partitioned by upload, so reads skip the
    partitions of superseded uploads.
    """

    def __init__(
        self, spark: SparkSession, uri: str, layout: BucketLayout = BucketLayout()
    ):
        self._spark = spark
        self._layout = layout
        self._log = CommitLog(spark, uri)

    def merge(self, landing: LandingZone, uploads: DataFrame) -> None:
        """Ingest the uploads under the raw prefix that have not been merged yet."""
        raw_uploads = uploads.filter(self._layout.is_raw(col("object_key")))
        folder = self._log.new_folder("merge")
        new_uploads = write_table(
            raw_uploads.join(self._uploads(), "upload_id", "left_anti"),
            join_uri(folder.uri, "uploads"),
        )
        valid_df = valid_rows(landing.lines(new_uploads)).withColumn(
            _PARTITION_COLUMN, col("upload_id")
        )
        valid_df.write.parquet(
            join_uri(folder.uri, "rows"), partitionBy=_PARTITION_COLUMN
        )
        self._log.commit(folder)

    def files(self, upload_filter: Column | None = None) -> DataFrame:
        """Return the latest ``upload_id`` for each key, with the key's upload count as ``file_version``.

        ``upload_filter`` restricts which uploads are considered, allowing point-in-time reads.
        """
        uploads = (
            self._uploads()
            if upload_filter is None
            else self._uploads().filter(upload_filter)
        )
        latest_upload_id = F.max(struct(*UPLOAD_ORDER))["upload_id"].alias("upload_id")
        return uploads.groupBy("object_key").agg(
            latest_upload_id, count("*").cast("int").alias("file_version")
        )

    def read(self, upload_filter: Column | None = None) -> DataFrame:
        """Return the rows of the uploads selected by ``files``."""
        files = broadcast_if_small(
            self.files(upload_filter).drop("object_key"), _MAX_BROADCAST_FILES
        )
        # Collect only the IDs to the driver, since Spark's readers take their paths as arguments.
        active_partitions = {
            f"{_PARTITION_COLUMN}={row.upload_id}"
            for row in files.select("upload_id").collect()
        }
        uris = [
            join_uri(uri, name)
            for uri in self._parts("rows")
            for name in active_partitions & {*list_child_names(self._spark, uri)}
        ]
        return read_parquet_folders(self._spark, sorted(uris), _ROW_SCHEMA).join(
            files, "upload_id"
        )

    def _uploads(self) -> DataFrame:
        return read_parquet_folders(
            self._spark, self._parts("uploads"), TABLE_SCHEMAS["uploads"]
        )

    def _parts(self, name: str) -> list[str]:
        return [join_uri(folder.uri, name) for folder in self._log.folders()]
