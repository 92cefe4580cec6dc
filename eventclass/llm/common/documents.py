"""The document key shared by corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def document_key() -> Column:
    """Return a join key that sorts by doc_id (nulls first) and distinguishes different texts with the same ID."""
    return struct(col("doc_id"), F.hash("text").alias("text_hash"))
