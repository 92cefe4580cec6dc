"""Streaming ingestion of raw files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventclass.functions.features import feature_vector
from eventclass.operators.csv_validation import valid_rows
from eventclass.schema import CLASS_COLUMN
from eventclass.settings import BucketLayout
from eventclass.sources.landing import LandingZone
from eventclass.streaming.landing_job import LandingJob

_ROW_SCHEMA = f"upload_id bigint, line_no bigint, object_key string, features array<double>, {CLASS_COLUMN} int"


class FileIngestor(LandingJob):
    """Appends the valid rows of each new raw CSV file exactly once, with their source file and line number."""

    def __init__(
        self, landing: LandingZone, uri: str, layout: BucketLayout = BucketLayout()
    ):
        super().__init__(landing, uri, "rows", _ROW_SCHEMA)
        self._layout = layout

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        lines_df = self._landing.lines(
            batch_df.filter(self._layout.is_trigger(col("object_key")))
        )
        self.table.append(
            valid_rows(lines_df).withColumn("features", feature_vector()), label
        )
