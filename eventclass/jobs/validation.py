"""Validation jobs that quarantine lines and transactions that would cause training to fail."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventclass.errors import InvalidRows
from eventclass.functions.features import is_trainable
from eventclass.operators.csv_profile import check_headers
from eventclass.operators.csv_validation import load_verdicts, rejected_lines
from eventclass.operators.row_validation import get_rejected_rows
from eventclass.runtime.storage import join_uri
from eventclass.runtime.workspace import write_table
from eventclass.settings import BucketLayout
from eventclass.sources.landing import LandingZone


def validate_transactions(
    df: DataFrame, output_uri: str, *, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split rows into the ``validated/`` and ``rejects/`` tables, and return both.

    If ``strict``, any rejected row raises ``InvalidRows``, and only ``rejects/`` is written, for inspection.
    """
    rejects_uri = join_uri(output_uri, "rejects")
    rejected_df = write_table(get_rejected_rows(df), rejects_uri)
    if strict and (rejected_count := rejected_df.count()):
        raise InvalidRows(
            f"{rejected_count} rows cannot be trained on; they are listed in {rejects_uri}"
        )
    return (
        write_table(df.filter(is_trainable()), join_uri(output_uri, "validated")),
        rejected_df,
    )


def validate_files(
    landing: LandingZone, output_uri: str, layout: BucketLayout = BucketLayout()
) -> DataFrame:
    """Validate the raw files in a landing zone before training.

    Writes every line a run would drop to ``quarantine/``, with the reason. Also writes and returns ``files/``, which
    reports each file's load results, whether a run could start from it, and whether it has the expected header.
    """
    uploads = landing.uploads().filter(layout.is_raw(col("object_key")))
    lines = landing.lines(uploads)
    write_table(rejected_lines(lines), join_uri(output_uri, "quarantine"))
    header_checks = check_headers(uploads, lines).withColumnRenamed("verdict", "header")
    return write_table(
        load_verdicts(uploads, lines).join(header_checks, "upload_id"),
        join_uri(output_uri, "files"),
    )
