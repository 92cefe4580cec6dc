"""Write model download manifests for scorers."""

import logging

from pyspark.sql import DataFrame

from eventclass.operators.inventory import (
    LOCATION_KEY,
    build_download_manifest,
    get_model_folders,
)
from eventclass.runtime.storage import join_uri
from eventclass.runtime.workspace import write_table

log = logging.getLogger(__name__)


def write_manifest(
    runs: DataFrame, objects: DataFrame, output_uri: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return ``manifest/`` (objects per model location) and ``not_found/`` (locations with no objects)."""
    model_folders = get_model_folders(runs)
    manifest_df = write_table(
        build_download_manifest(model_folders, objects),
        join_uri(output_uri, "manifest"),
    )
    empty_folders = model_folders.join(
        manifest_df.select(*LOCATION_KEY).distinct(), list(LOCATION_KEY), "left_anti"
    )
    not_found_uri = join_uri(output_uri, "not_found")
    not_found_df = write_table(empty_folders, not_found_uri)
    if not not_found_df.isEmpty():
        log.warning(
            "Some model locations hold no objects; they are listed in %s", not_found_uri
        )
    return manifest_df, not_found_df
