"""Validation and retry statistics for scoring service requests.

A request may be logged more than once, always with the same content. Validation keeps the duplicates so that a job
can deduplicate where its rows are narrowest, usually after scoring.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat,
    count_distinct,
    lit,
    sha2,
    size,
    unhex,
    when,
)

from eventclass.functions.request_body import body_numbers
from eventclass.functions.times import utc_day
from eventclass.operators.relational import with_column_no_pushdown
from eventclass.schema import FEATURES

STATUS_OK = "ok"
STATUS_BAD_BODY = "bad_body"
STATUS_WRONG_LENGTH = "wrong_length"


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each request, plus ``features`` if it is valid, or ``feature_count`` and
    ``detail`` if it has the wrong number of features."""
    numbers = col("numbers")
    is_parsable = ~arrays_overlap(numbers, lit([float("-inf"), float("inf")]))
    is_valid = is_parsable & (size(numbers) == len(FEATURES))
    wrong_count = when(is_parsable & (size(numbers) != len(FEATURES)), size(numbers))
    return with_column_no_pushdown(
        requests_df, "numbers", body_numbers(col("body"))
    ).select(
        *requests_df.columns,
        when(is_valid, STATUS_OK)
        .when(is_parsable, STATUS_WRONG_LENGTH)
        .otherwise(STATUS_BAD_BODY)
        .alias("status"),
        when(is_valid, numbers).alias("features"),
        wrong_count.alias("feature_count"),
        concat(
            lit(f"Expected {len(FEATURES)} features, got "), wrong_count.cast("string")
        ).alias("detail"),
    )


def filter_valid_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that passed validation and can be scored."""
    return validated_df.filter(col("status") == STATUS_OK).select(
        "request_id", "received_at", "caller", "features"
    )


def filter_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with the rejection reason."""
    return validated_df.filter(col("status") != STATUS_OK).select(
        "request_id", "caller", "status", "feature_count", "detail"
    )


def count_retries_by_caller(requests_df: DataFrame) -> DataFrame:
    """Count requests and retries per caller. A retry resends the same body under a new ID on the same UTC day.

    ``most_attempts`` is the maximum request count for one body and day. Requests with a null body never count as
    retries. Only a digest of each body is shuffled.
    """
    digest = unhex(sha2("body", 256)).alias("digest")
    body_counts_df = requests_df.groupBy("caller", utc_day("received_at"), digest).agg(
        count_distinct("request_id").alias("requests")
    )
    attempts = when(col("digest").isNotNull(), col("requests")).otherwise(1)
    totals_df = body_counts_df.groupBy("caller").agg(
        F.sum("requests").alias("request_count"),
        F.sum(attempts - 1).alias("retry_count"),
        F.max(attempts).alias("most_attempts"),
    )
    return totals_df.withColumn("retry_rate", col("retry_count") / col("request_count"))
