"""A persisted object listing where runs upsert their model files and nothing is deleted."""

from pyspark.sql import DataFrame, SparkSession

from eventclass.operators.publication import (
    OBJECT_KEY_COLUMNS,
    OBJECT_PRECEDENCE,
    PUBLICATION_SCHEMA,
    get_latest_objects,
    normalize_listing,
    get_publishing_runs,
    get_uploaded_objects,
)
from eventclass.operators.relational import max_row_per_key
from eventclass.runtime.storage import join_uri
from eventclass.sinks.tables import AppendTable, KeyedTable

_OBJECT_VERSION_SCHEMA = "bucket_name string, object_key string, size_bytes bigint, started_at timestamp, run_id bigint"


class UpsertListing:
    """An object listing that is upserted by bucket and key.

    The last writer of a key is determined by run order rather than upsert order, so replayed or late-arriving runs
    produce the same listing.
    """

    def __init__(self, spark: SparkSession, uri: str):
        self._objects = KeyedTable(
            spark,
            join_uri(uri, "objects"),
            _OBJECT_VERSION_SCHEMA,
            OBJECT_KEY_COLUMNS,
            OBJECT_PRECEDENCE,
        )
        self._publishers = AppendTable(
            spark, join_uri(uri, "publishers"), PUBLICATION_SCHEMA
        )

    def load(self, listing: DataFrame) -> None:
        """Initialize the table from a full bucket listing. Subsequent calls are no-ops."""
        self._objects.upsert(normalize_listing(listing), "initial-listing")

    def upsert(self, runs: DataFrame, files: DataFrame, label: str) -> None:
        """Upsert the files of runs that publish a model. If interrupted, retry with the same label."""
        self._publishers.append(get_publishing_runs(runs, files), label)
        uploads = get_uploaded_objects(self._publishers.increment(label), files)
        self._objects.upsert(
            max_row_per_key(uploads, OBJECT_KEY_COLUMNS, OBJECT_PRECEDENCE), label
        )

    def read(self) -> DataFrame:
        """Return one row per object. ``run_id`` is its last writer; ``is_stale`` means a later run did not rewrite it."""
        return get_latest_objects(self._objects.read(), self._publishers.read())
