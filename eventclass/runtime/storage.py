"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import contextlib
import re

from pyspark.sql import SparkSession


def join_uri(base: str, *parts: str) -> str:
    """Append path segments to a base URI."""
    if not base:
        raise ValueError("A location must not be empty")
    return "/".join([base.rstrip("/"), *parts])


def literal_path(uri: str) -> str:
    """Escape glob characters in a URI, because Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", uri)


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")


def get_fs_and_path(spark: SparkSession, uri: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a URI."""
    path = _get_hadoop_class(spark, "fs.Path")(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified URI as it appears in file listings: with a scheme and no trailing slash."""
    file_system, path = get_fs_and_path(spark, uri)
    return file_system.makeQualified(path).toString().rstrip("/")


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or directory exists at the URI."""
    file_system, path = get_fs_and_path(spark, uri)
    return file_system.exists(path)


def size_in_bytes(spark: SparkSession, uri: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, path = get_fs_and_path(spark, uri)
    return file_system.getContentSummary(path).getLength()


def list_child_names(spark: SparkSession, uri: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, path = get_fs_and_path(spark, uri)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def read_text(spark: SparkSession, uri: str) -> str:
    """Read a small text file, such as model metadata."""
    file_system, path = get_fs_and_path(spark, uri)
    with contextlib.closing(file_system.open(path)) as stream:
        return bytes(
            _get_hadoop_class(spark, "io.IOUtils").readFullyToByteArray(stream)
        ).decode()


def write_bytes(spark: SparkSession, uri: str, content: bytes) -> None:
    """Write a small binary file. The file must not already exist."""
    file_system, path = get_fs_and_path(spark, uri)
    with contextlib.closing(file_system.create(path, False)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, uri: str, text: str) -> None:
    """Write a small text file. The file must not already exist."""
    write_bytes(spark, uri, text.encode())


def copy_file(spark: SparkSession, uri: str, target_uri: str) -> None:
    """Copy a file by streaming it to ``target_uri``, which must not already exist."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    _get_hadoop_class(spark, "fs.FileUtil").copy(
        *get_fs_and_path(spark, uri),
        *get_fs_and_path(spark, target_uri),
        False,
        False,
        hadoop_conf,
    )


def create_marker(spark: SparkSession, uri: str) -> None:
    """Create a marker file. It is empty, so readers can never see a partial write."""
    write_text(spark, uri, "")
