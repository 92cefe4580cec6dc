"""Shared working directories that are accessible to all executors and survive executor loss."""

import atexit
import contextlib
import functools
import itertools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from eventclass.runtime.session import default_settings
from eventclass.runtime.storage import join_uri, literal_path, get_fs_and_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
# Shuffle files are not needed once a step is materialized, but by default Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A function that materializes a DataFrame and returns the stored result.
type Keep = Callable[[DataFrame], DataFrame]


@functools.cache
def _get_process_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="eventclass-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.startswith("local"):
        return _get_process_temp_dir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
    )


def new_folder(spark: SparkSession, purpose: str) -> str:
    """An unused location beneath ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then works in a temporary folder that goes with the process.
    """
    return join_uri(_get_checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def write_table(
    df: DataFrame,
    uri: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The target path must not already exist."""
    df.write.parquet(uri, partitionBy=partition_by, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(uri))


def materialize(
    df: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Materialize a DataFrame to shared storage to truncate its lineage and give the planner its actual size."""
    return write_table(
        df, new_folder(df.sparkSession, purpose), compression=compression
    )


def materialize_sequentially(dfs: Iterable[DataFrame], purpose: str) -> DataFrame:
    """Materialize one or more DataFrames with the same schema in sequence, and read them back as one DataFrame.

    Unlike a union, this holds only one query plan at a time, along with any data that plan sends to the executors.
    """
    uris = []
    for df in dfs:
        uris.append(new_folder(df.sparkSession, purpose))
        written_df = write_table(df, uris[-1])
    if not uris:
        raise ValueError("There must be at least one table")
    return written_df.sparkSession.read.schema(written_df.schema).parquet(
        *map(literal_path, uris)
    )


@contextlib.contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Keep]:
    """Yield a function that materializes intermediate results in a scratch directory deleted when the block exits."""
    scratch_dir = new_folder(spark, purpose)
    table_ids = itertools.count()

    def materialize_step(df: DataFrame) -> DataFrame:
        with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            return write_table(
                df, join_uri(scratch_dir, str(next(table_ids))), compression="zstd"
            )

    try:
        yield materialize_step
    finally:
        file_system, path = get_fs_and_path(spark, scratch_dir)
        file_system.delete(path, True)
