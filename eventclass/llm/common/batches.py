"""Apply vectorised functions to a text column with bounded memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from eventclass.runtime.shipping import ship_package

SLICE_BYTES = 2**19
# Arrow batches default to up to 64 MB, and both the JVM and Python hold several copies, straining small executors' memory.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each up to ``slice_bytes`` plus one text. Nulls become empty strings."""
    texts = texts.fill_null("")
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, starts, counts = np.unique(
        (sizes.cumsum() - sizes) // slice_bytes, return_index=True, return_counts=True
    )
    for start, count in zip(starts, counts, strict=True):
        yield texts.slice(start, count)


def map_texts(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` to a text column in small batches with an Arrow UDF. Nulls are passed as empty strings."""
    ship_package(spark)

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_text_slices(batch, slice_bytes))
        # Python workers are reused across tasks, so release unused memory when this task finishes.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return apply(column)


def group_into_lists(
    group_ids: np.ndarray, values: np.ndarray | pa.Array, n_groups: int
) -> pa.ListArray:
    """Group ``values`` into ``n_groups`` lists. The input must be sorted by group ID."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32), values
    )


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )
