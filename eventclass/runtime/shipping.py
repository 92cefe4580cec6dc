"""Distribute this package to executors that do not have it installed."""

import io
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

import eventclass
from eventclass.runtime.storage import write_bytes
from eventclass.runtime.workspace import new_folder

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources and distribute them to all current and future executors, once per application.

    Does nothing if the package was imported from an archive, since executors already have it via ``--py-files``.
    """
    package_dir = Path(eventclass.__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    uri = f"{new_folder(spark, package_dir.name)}.zip"
    write_bytes(spark, uri, buffer.getvalue())
    spark.sparkContext.addPyFile(uri)
    _shipped_contexts.add(spark.sparkContext)
