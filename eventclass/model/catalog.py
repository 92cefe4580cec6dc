"""Model catalog backed by the ``saved_models`` and ``forest_trees`` tables."""

from collections.abc import Iterator, Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, unix_micros

from eventclass.errors import ModelNotFound
from eventclass.model.forest import Forest
from eventclass.model.nodes import build_forest, collect_nodes, explode_trees
from eventclass.sources.tables import read_table

MODELS_PER_TASK = 8

_RECENCY_COLUMNS = ("saved_at", "model_id")


class ModelCatalog:
    """Loads saved models, re-reading the tables on every call so long-running jobs pick up new ones."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def models(self) -> DataFrame:
        """Read ``saved_models``, which has one row per model."""
        return read_table(self._spark, self._data_dir, "saved_models")

    def trees(self) -> DataFrame:
        """Read ``forest_trees``, which has one row per model and tree."""
        return read_table(self._spark, self._data_dir, "forest_trees")

    def latest_entry(self) -> Row:
        """Return the latest model's metadata row, without its trees. Raises ``ModelNotFound`` if there is none."""
        entry = self._newest_first(self.models()).first()
        if entry is None:
            raise ModelNotFound(f"No model has been saved in {self._data_dir}")
        return entry

    def latest(self) -> Forest:
        """Load the latest model. Raises ``ModelNotFound`` if there is none."""
        return self.load([self.latest_entry()])[0]

    def newest(self, count: int) -> list[Forest]:
        """Load up to ``count`` models, newest first."""
        return self.load(self._newest_first(self.models()).take(count))

    def in_groups(self) -> Iterator[list[Forest]]:
        """Lazily load all models in batches small enough to fit in one task."""
        remaining = models = self.models()
        while entries := remaining.orderBy("model_id").take(MODELS_PER_TASK):
            yield self.load(entries)
            remaining = models.filter(col("model_id") > entries[-1].model_id)

    def live_between(self, start_micros: int, end_micros: int) -> list[Row]:
        """Return rows for models that were the latest at any time in the range, oldest first, with ``saved_micros``."""
        models = self.models().withColumn("saved_micros", unix_micros("saved_at"))
        active_at_start = self._newest_first(
            models.filter(col("saved_micros") < start_micros)
        ).limit(1)
        entries = active_at_start.union(
            models.filter(col("saved_micros").between(start_micros, end_micros))
        ).collect()
        entries.sort(key=lambda entry: (entry.saved_micros, entry.model_id))
        return list({entry.saved_micros: entry for entry in entries}.values())

    def load(self, entries: Sequence[Row]) -> list[Forest]:
        """Load the models for the given catalog entries in a single scan."""
        model_filter = col("model_id").isin([entry.model_id for entry in entries])
        nodes = collect_nodes(explode_trees(self.trees().filter(model_filter)))
        return [
            build_forest(
                entry.model_id,
                entry.feature_means,
                entry.feature_stds,
                entry.class_order,
                nodes.filter(pc.field("model_id") == entry.model_id),
            )
            for entry in entries
        ]

    @staticmethod
    def _newest_first(models: DataFrame) -> DataFrame:
        return models.orderBy(*_RECENCY_COLUMNS, ascending=False)
