"""Measure drift between requests and the training history without labels, which arrive weeks later.

The metric is the population stability index (PSI) over ten bins. By convention, below 0.1 is stable and above 0.25
indicates drift.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count_if,
    element_at,
    expr,
    get,
    lit,
    log,
    posexplode,
    size,
    transform,
    zeroifnull,
    zip_with,
)

from eventclass.functions.features import feature_name
from eventclass.operators.metrics import SCORE_BANDS, score_band
from eventclass.operators.quantiles import exact_quantiles
from eventclass.operators.relational import create_local_df
from eventclass.operators.row_validation import unpivot_features
from eventclass.schema import CLASS_COLUMN, FEATURES

_FEATURE_BINS = 10


def _bin_shares(cum_counts: Column) -> Column:
    """Convert cumulative counts to per-bin proportions, with additive smoothing of 0.5 to avoid empty bins."""
    total = element_at(cum_counts, -1) + size(cum_counts) / 2
    return transform(
        cum_counts,
        lambda count, i: (count - zeroifnull(get(cum_counts, i - 1)) + 0.5) / total,
    )


def _population_stability_index(
    expected_counts: Column, actual_counts: Column
) -> Column:
    """Compute the PSI between two arrays of cumulative counts over the same bins."""
    terms = zip_with(
        _bin_shares(expected_counts),
        _bin_shares(actual_counts),
        lambda p, q: (q - p) * log(q / p),
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def _compute_deciles(df: DataFrame) -> DataFrame:
    """Return one row per feature with its upper bin ``edges`` and the number of rows at or below each edge."""
    edges = [[float("inf")] * _FEATURE_BINS for _ in FEATURES]
    cum_counts = [[0] * _FEATURE_BINS for _ in FEATURES]
    for decile in exact_quantiles(
        unpivot_features(df, CLASS_COLUMN), _FEATURE_BINS, range(1, _FEATURE_BINS)
    ).collect():
        edges[decile.feature_no][decile.cut_no - 1] = decile.value
        cum_counts[decile.feature_no][decile.cut_no - 1] = decile.left_rows
        cum_counts[decile.feature_no][-1] = decile.row_count
    schema = "feature_no int, edges array<double>, history_up_to array<bigint>"
    return broadcast(
        create_local_df(
            df.sparkSession, zip(range(len(FEATURES)), edges, cum_counts), schema
        )
    )


def input_drift(history_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Compute the PSI of requests per caller and feature, using the training history's deciles as bins."""
    deciles_df = _compute_deciles(history_df)
    cum_counts_sql = ", ".join(
        f"count_if(value <= edges[{bin_no}])" for bin_no in range(_FEATURE_BINS)
    )
    return (
        requests_df.select(
            "caller", posexplode("features").alias("feature_no", "value")
        )
        .join(deciles_df, "feature_no")
        .groupBy("caller", "feature_no")
        .agg(expr(f"array({cum_counts_sql})").alias("sent_up_to"))
        .join(deciles_df, "feature_no")
        .select(
            "caller",
            feature_name(col("feature_no")).alias("feature"),
            element_at("sent_up_to", -1).alias("request_count"),
            _population_stability_index(col("history_up_to"), col("sent_up_to")).alias(
                "psi"
            ),
        )
    )


def score_drift(
    scored_history_df: DataFrame, scored_requests_df: DataFrame, group_col: str
) -> DataFrame:
    """Compute the request count, mean score, flag rate and score-band PSI for each value of ``group_col``."""
    band = score_band(col("fraud_score"))
    cum_counts = array(*(count_if(band <= band_no) for band_no in range(SCORE_BANDS)))
    metrics_df = scored_requests_df.groupBy(group_col).agg(
        F.count("*").alias("request_count"),
        avg("fraud_score").alias("mean_score"),
        avg("predicted_class").alias("flag_rate"),
        cum_counts.alias("sent_up_to"),
    )
    return (
        metrics_df.withColumn(
            "history_up_to", scored_history_df.agg(cum_counts).scalar()
        )
        .withColumn(
            "psi", _population_stability_index(col("history_up_to"), col("sent_up_to"))
        )
        .drop("history_up_to", "sent_up_to")
    )
