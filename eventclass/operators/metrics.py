"""Model evaluation metrics, computed from rows that have both the true label and the model's predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline_outer,
    least,
    lit,
    nullifzero,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from eventclass.functions.numbers import MILLION, to_millionths
from eventclass.operators.relational import top_n_per_key
from eventclass.schema import CLASS_COLUMN

SCORE_BANDS = 10

_PERCENT = 100
_BASIS_POINTS = 10_000
# Two-sided z-score for a 95% confidence interval.
_Z_SCORE_95 = 1.959963984540054


def _is_outcome(actual: int, predicted: int) -> Column:
    return (col(CLASS_COLUMN) == actual) & (col("predicted_class") == predicted)


def _class_count_aggs() -> list[Column]:
    return [F.count("*").alias("row_count"), F.sum(CLASS_COLUMN).alias("fraud_rows")]


def confusion_counts(scored: DataFrame, *keys: str) -> DataFrame:
    """Count ``true_pos``, ``false_pos``, ``false_neg`` and ``true_neg`` per key, with fraud as the positive class."""
    return scored.groupBy(*keys).agg(
        count_if(_is_outcome(1, 1)).alias("true_pos"),
        count_if(_is_outcome(0, 1)).alias("false_pos"),
        count_if(_is_outcome(1, 0)).alias("false_neg"),
        count_if(_is_outcome(0, 0)).alias("true_neg"),
    )


def with_precision_recall_f1(confusion: DataFrame) -> DataFrame:
    """Add precision, recall and F1 to confusion counts. A metric is null if its denominator is 0."""
    true_pos = col("true_pos")
    false_pos = col("false_pos")
    false_neg = col("false_neg")
    return confusion.withColumns(
        {
            "fraud_precision": try_divide(true_pos, true_pos + false_pos),
            "fraud_recall": try_divide(true_pos, true_pos + false_neg),
            "f1": try_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg),
        }
    )


def _aggregate_by_score_level(
    scored: DataFrame, keys: Sequence[str], **sum_exprs: Column
) -> DataFrame:
    """Return ``row_count`` and ``fraud_rows`` per key and score ``level`` (the score in millionths).

    ``flagged``, ``caught`` and each of ``sum_exprs`` are cumulative sums of the rows, the frauds and that expression,
    in descending level order. Rows are pre-aggregated by level before the shuffle, so the window sees at most
    1,000,001 rows per key regardless of table size.
    """
    level_desc_window = Window.partitionBy(*keys).orderBy(desc("level"))
    cumulative_cols = {
        "flagged": "row_count",
        "caught": "fraud_rows",
        **{name: name for name in sum_exprs},
    }
    return (
        scored.groupBy(*keys, to_millionths(col("fraud_score")).alias("level"))
        .agg(
            *_class_count_aggs(),
            *(F.sum(column).alias(name) for name, column in sum_exprs.items()),
        )
        .withColumns(
            {
                name: F.sum(column).over(level_desc_window)
                for name, column in cumulative_cols.items()
            }
        )
    )


def _level_total_aggs() -> list[Column]:
    return [
        F.sum("row_count").alias("row_count"),
        F.sum("fraud_rows").alias("fraud_rows"),
    ]


def ranking_quality(scored: DataFrame, *keys: str) -> DataFrame:
    """Compute ``row_count``, ``fraud_rows``, and the exact ``roc_auc`` and ``average_precision`` per key.

    Scores are compared at six decimal places, and tied pairs count as half. Both metrics are null if a class is absent.
    """
    positives = col("fraud_rows").cast("double")
    negatives = col("row_count") - positives
    total_pairs = nullifzero(F.sum(positives) * F.sum(negatives))
    concordant_pairs = F.sum(negatives * (col("caught") - positives / 2))
    precision_sum = F.sum(positives * col("caught") / col("flagged"))
    return (
        _aggregate_by_score_level(scored, keys)
        .groupBy(*keys)
        .agg(
            *_level_total_aggs(),
            (concordant_pairs / total_pairs).alias("roc_auc"),
            when(total_pairs.isNotNull(), precision_sum / F.sum(positives)).alias(
                "average_precision"
            ),
        )
    )


def _variance_of_mean(value: Column, frequency: Column) -> Column:
    """Return the frequency-weighted sample variance divided by the sample size, or null for fewer than two values."""
    count = F.sum(frequency)
    sum_of_squares = F.sum(frequency * value * value) - try_divide(
        F.pow(F.sum(frequency * value), 2), count
    )
    return try_divide(greatest(sum_of_squares, lit(0.0)), count * (count - 1))


def ranking_interval(scored: DataFrame, *keys: str) -> DataFrame:
    """Compute ``roc_auc``, its ``standard_error`` and its 95% confidence interval per key.

    The standard error follows DeLong, DeLong and Clarke-Pearson (Biometrics, 1988). It depends on how many rows of the
    other class outrank each row, which is constant within a score level, so no pairwise join is needed. It is null
    unless each class has at least two rows.
    """
    positives = col("fraud_rows").cast("double")
    negatives = col("row_count") - positives
    positives_above = col("caught") - positives / 2
    negatives_above = col("flagged") - col("caught") - negatives / 2
    positive_class_variance = try_divide(
        _variance_of_mean(negatives_above, positives), F.pow(F.sum(negatives), 2)
    )
    negative_class_variance = try_divide(
        _variance_of_mean(positives_above, negatives), F.pow(F.sum(positives), 2)
    )
    auc_stats = (
        _aggregate_by_score_level(scored, keys)
        .groupBy(*keys)
        .agg(
            *_level_total_aggs(),
            try_divide(
                F.sum(negatives * positives_above), F.sum(positives) * F.sum(negatives)
            ).alias("roc_auc"),
            sqrt(positive_class_variance + negative_class_variance).alias(
                "standard_error"
            ),
        )
    )
    auc = col("roc_auc")
    margin = _Z_SCORE_95 * col("standard_error")
    return auc_stats.withColumns(
        {
            "auc_low": when(margin.isNotNull(), greatest(auc - margin, lit(0.0))),
            "auc_high": when(margin.isNotNull(), least(auc + margin, lit(1.0))),
        }
    )


def cheapest_threshold(scored: DataFrame, review_cost: float, *keys: str) -> DataFrame:
    """Find the threshold per key that maximizes net savings: caught fraud amount minus ``review_cost`` per flagged row.

    Every distinct score is a candidate. Savings are rounded to cents for comparison, with ties broken by the higher
    threshold. If no threshold has positive savings, nothing is flagged: the threshold is null and all metrics are 0.
    """
    levels = _aggregate_by_score_level(
        scored, keys, caught_amount=col(CLASS_COLUMN) * col("amount")
    )
    savings = levels.withColumn(
        "net_saving", col("caught_amount") - review_cost * col("flagged")
    )
    has_savings = F.round("net_saving", 2) > 0
    metric_aliases = {
        "flagged": "flagged_rows",
        "caught": "caught_frauds",
        "caught_amount": None,
        "net_saving": None,
    }
    return top_n_per_key(
        savings, keys, [F.round("net_saving", 2).desc(), desc("level")], 1
    ).select(
        *keys,
        when(has_savings, col("level") / MILLION).alias("threshold"),
        *(
            when(has_savings, col(column)).otherwise(0).alias(name or column)
            for column, name in metric_aliases.items()
        ),
    )


def capture_within_budgets(
    scored: DataFrame, budgets_bp: Sequence[int], *keys: str
) -> DataFrame:
    """Return the lowest threshold within each review budget (basis points of all rows) and its metrics, per key.

    Rows with equal scores are flagged together or not at all, so the threshold is null if the top score alone
    exceeds the budget. ``lift`` is the fraud rate among flagged rows divided by the overall fraud rate.
    """
    is_within_budget = col("flagged") * _BASIS_POINTS <= col("budget_bp") * col(
        "all_rows"
    )
    per_budget = (
        _aggregate_by_score_level(scored, keys)
        .withColumn("all_rows", F.sum("row_count").over(Window.partitionBy(*keys)))
        .withColumn("budget_bp", explode(lit(list(budgets_bp))))
        .groupBy(*keys, "budget_bp")
        .agg(
            (F.min(when(is_within_budget, col("level"))) / MILLION).alias("threshold"),
            F.sum(when(is_within_budget, col("row_count")).otherwise(0)).alias(
                "flagged_rows"
            ),
            F.sum(when(is_within_budget, col("fraud_rows")).otherwise(0)).alias(
                "caught_frauds"
            ),
            *_level_total_aggs(),
        )
    )
    recall = try_divide("caught_frauds", "fraud_rows")
    lift = try_divide(recall, col("flagged_rows") / col("row_count"))
    return per_budget.withColumns({"fraud_recall": recall, "lift": lift}).drop(
        "row_count", "fraud_rows"
    )


def sweep_thresholds(scored: DataFrame) -> DataFrame:
    """Compute alert metrics at each integer percentage threshold from 0 to 100.

    Each row is counted once, at the highest threshold it meets. Only those aggregates are exploded across thresholds.
    """
    metric_exprs = {
        "flagged_rows": lit(1),
        "caught_frauds": col(CLASS_COLUMN),
        "caught_amount": col(CLASS_COLUMN) * col("amount"),
    }
    score_pct = floor(to_millionths(col("fraud_score")) / (MILLION // _PERCENT)).alias(
        "reached"
    )
    levels = scored.groupBy(score_pct).agg(
        *(F.sum(expr).alias(name) for name, expr in metric_exprs.items())
    )
    is_flagged = col("reached") >= col("threshold_pct")
    flagged_rows, caught_frauds, caught_amount = (
        F.sum(when(is_flagged, col(name)).otherwise(0)) for name in metric_exprs
    )
    return (
        levels.agg(collect_list(struct(*levels.columns)).alias("levels"))
        .select(
            explode(sequence(lit(0), lit(_PERCENT))).alias("threshold_pct"), "levels"
        )
        .select("threshold_pct", inline_outer("levels"))
        .groupBy("threshold_pct")
        .agg(
            flagged_rows.alias("flagged_rows"),
            caught_frauds.alias("caught_frauds"),
            caught_amount.alias("caught_amount"),
            try_divide(caught_frauds, flagged_rows).alias("fraud_precision"),
            try_divide(caught_frauds, F.sum("caught_frauds")).alias("fraud_recall"),
        )
    )


def score_band(score: Column) -> Column:
    """Return the equal-width bin, from 0 to 9, of a score taken at six decimal places."""
    return least(
        floor(to_millionths(score) / (MILLION // SCORE_BANDS)), lit(SCORE_BANDS - 1)
    ).cast("int")


def calibration(scored: DataFrame, *keys: str) -> DataFrame:
    """Compute the mean score and observed fraud rate per key and score band."""
    return scored.groupBy(
        *keys, score_band(col("fraud_score")).alias("score_band")
    ).agg(
        *_class_count_aggs(),
        avg("fraud_score").alias("mean_score"),
        avg(CLASS_COLUMN).alias("fraud_rate"),
    )


def losses(scored: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute true positives, false positives, recall and the amount lost to false negatives per key."""
    totals = scored.groupBy(*keys).agg(
        *_class_count_aggs(),
        count_if(_is_outcome(1, 1)).alias("caught_frauds"),
        count_if(_is_outcome(0, 1)).alias("false_alarms"),
        F.sum(when(_is_outcome(1, 0), col("amount")).otherwise(0.0)).alias(
            "missed_amount"
        ),
    )
    return totals.withColumn("fraud_recall", try_divide("caught_frauds", "fraud_rows"))
