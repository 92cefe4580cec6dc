"""Batch and streaming readers for Parquet tables, by URI or by name within a data directory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from eventclass.runtime.storage import join_uri, literal_path, size_in_bytes
from eventclass.schema import TABLE_SCHEMAS

REPARTITION_SETTING = "spark.eventclass.spreadSmallTables"

_ROW_GROUP_BYTES = 128 * 2**20
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 128 * 2**10
_MICRO_BATCH_BYTES_PER_CORE = 4 * _ROW_GROUP_BYTES


def _repartition_if_small(df: DataFrame, uri: str) -> DataFrame:
    """Repartition a table that has too few row groups to fully use the cluster. Other tables are not shuffled."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = size_in_bytes(spark, uri)
    if not _MIN_BYTES_PER_TASK < size_bytes < num_cores * _ROW_GROUP_BYTES:
        return df
    # Counting non-empty partitions reads only the Parquet footers.
    if (
        size_bytes > num_cores * _MIN_SPLIT_BYTES
        and df.select(spark_partition_id()).distinct().count() > num_cores // 2
    ):
        return df
    return df.repartition(
        min(num_cores, math.ceil(size_bytes / _MIN_BYTES_PER_TASK)),
        "_metadata.row_index",
    )


def read_parquet(
    spark: SparkSession,
    uri: str,
    schema: StructType | str | None = None,
    *,
    spread: bool = False,
) -> DataFrame:
    """Read a Parquet file or directory, inferring the schema if none is given.

    Set ``spread`` to repartition small tables when rows cost far more to process than to read. It takes effect only
    if ``spark.eventclass.spreadSmallTables`` is true; by default, tables are not repartitioned regardless of size.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(literal_path(uri))
    return (
        _repartition_if_small(df, uri)
        if spread and spark.conf.get(REPARTITION_SETTING, "false") == "true"
        else df
    )


def stream_parquet(spark: SparkSession, uri: str, schema: str) -> DataFrame:
    """Read a Parquet table as a file stream. Any backlog is processed in micro-batches sized to the cluster."""
    batch_bytes = spark.sparkContext.defaultParallelism * _MICRO_BATCH_BYTES_PER_CORE
    # The streaming file source rejects a single-file path, but accepts a glob that matches only that file.
    pattern = literal_path(uri.rstrip("/"))
    if pattern[-1].isalnum():
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )


def table_uri(data_dir: str, name: str) -> str:
    """Return the URI of a table in ``data_dir``. It may be a single Parquet file or a directory."""
    return join_uri(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return read_parquet(
        spark, table_uri(data_dir, name), TABLE_SCHEMAS[name], spread=spread
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table with an inferred schema, for jobs that derive their feature list from its columns."""
    return read_parquet(spark, table_uri(data_dir, name), spread=spread)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` as a stream using its declared schema."""
    return stream_parquet(spark, table_uri(data_dir, name), TABLE_SCHEMAS[name])
