"""Input readers shared by multiple plans."""

from pyspark.sql import DataFrame, SparkSession

from eventclass.functions.features import is_trainable
from eventclass.operators.requests import filter_valid_requests, validate_requests
from eventclass.sources.tables import read_table


def read_usable_transactions(
    spark: SparkSession, data_dir: str, *, spread: bool = False
) -> DataFrame:
    """Read transactions with 30 finite features and class 0 or 1, without deduplicating."""
    return read_table(spark, data_dir, "card_txns", spread=spread).filter(
        is_trainable()
    )


def read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scoring service's request log, without deduplicating."""
    return read_table(spark, data_dir, "score_requests", spread=True)


def read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid scoring requests with their parsed ``features``, without deduplicating."""
    return filter_valid_requests(validate_requests(read_request_log(spark, data_dir)))
