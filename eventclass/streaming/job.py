"""Base class and helpers for streaming jobs: checkpointing, result tables and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventclass.runtime.session import default_settings
from eventclass.runtime.storage import join_uri
from eventclass.sinks.tables import AppendTable, KeyedTable

# These jobs never drop late data, so state is never evicted. RocksDB keeps it on disk instead of on the heap, and
# changelog checkpointing uploads only the changes from each micro-batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream by ``keys`` without a watermark. Rows with the same keys must be exact duplicates.

    Only the keys are stored as state. Spark's stateful deduplication has no map-side step, so a heavily redelivered
    row would overload one task. To limit this skew, duplicates are first dropped within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", pa.arange(0, batch.num_rows)
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


class StreamJob(ABC):
    """A streaming query that maintains ``table`` and stores its checkpoint under ``uri``.

    Each micro-batch is written under its own label, and ``table`` is written last. If Spark replays a batch after a
    restart, writes that were already committed are skipped.
    """

    output_mode = "append"

    def __init__(self, stream_df: DataFrame, uri: str, table: AppendTable | KeyedTable):
        self._stream = stream_df
        self._checkpoint_uri = join_uri(uri, "checkpoint")
        self.table = table

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        """Process one micro-batch and write its output under ``label``."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if none is given."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._stream.writeStream.foreachBatch(self._on_batch)
            .outputMode(self.output_mode)
            .trigger(**trigger)
        )
        # The query copies the session config at startup, so the settings can be unset afterwards.
        with default_settings(self._stream.sparkSession, _STATE_SETTINGS):
            return writer.start(checkpointLocation=self._checkpoint_uri)

    def drain(self) -> Self:
        """Process all available input and block until the query terminates."""
        self.start().awaitTermination()
        return self

    def result(self) -> DataFrame:
        """Return the job's committed output."""
        return self.table.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if self.table.has(label):
            # A replayed batch must still be consumed so that stateful operators commit their state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.write_batch(batch_df, label)
