"""Registry of the model versions published across deployments."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from eventclass.operators.inventory import LOCATION_KEY
from eventclass.operators.publication import (
    PUBLICATION_SCHEMA,
    RUN_ORDER,
    assign_version_numbers,
)
from eventclass.operators.relational import max_row_per_key, join_lookup
from eventclass.runtime.storage import join_uri
from eventclass.sinks.tables import AppendTable, KeyedTable


class VersionRegistry:
    """Tracks each location's published versions and a pointer to its live version.

    Versions are recorded before pointers are updated. An interruption between the two steps leaves the previous
    versions live, and the next ``register`` call completes the update.
    """

    def __init__(self, spark: SparkSession, uri: str):
        self._versions = AppendTable(
            spark, join_uri(uri, "publications"), PUBLICATION_SCHEMA
        )
        self._pointers = KeyedTable(
            spark,
            join_uri(uri, "latest"),
            PUBLICATION_SCHEMA,
            LOCATION_KEY,
            precedence=RUN_ORDER,
        )

    def register(self, publications: DataFrame) -> None:
        """Record new publishing runs and promote each location's latest version to live."""
        self.record(publications)
        self.move_pointers()

    def record(self, publications: DataFrame) -> None:
        """Append versions without promoting them. Runs that are already recorded are skipped."""
        self._versions.append(
            publications.join(self._versions.read(), "run_id", "left_anti"),
            uuid.uuid4().hex,
        )

    def move_pointers(self) -> None:
        """Point each location at its latest recorded version. Only changed pointers are written."""
        latest_versions = max_row_per_key(
            self._versions.read(), LOCATION_KEY, RUN_ORDER
        )
        self._pointers.upsert(
            latest_versions.join(self.live(), "run_id", "left_anti"), uuid.uuid4().hex
        )

    def live(self) -> DataFrame:
        """Return the live version for each location."""
        return self._pointers.read()

    def history(self) -> DataFrame:
        """Return all current and past live versions, numbered per location, with their validity intervals."""
        pointers = self.live().select(*LOCATION_KEY, struct(*RUN_ORDER).alias("live"))
        released_versions = join_lookup(
            self._versions.read(), pointers, LOCATION_KEY
        ).filter(struct(*RUN_ORDER) <= col("live"))
        return assign_version_numbers(released_versions).select(
            "run_id",
            *LOCATION_KEY,
            "version_no",
            col("started_at").alias("live_from"),
            "live_until",
            col("live_until").isNull().alias("is_latest"),
        )
