"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source upsampled to 2.3 times its word count contributes two full copies of every document. The remaining 0.3 is a
fixed-size sample: documents are ranked by random odds over inclusion odds, and the lowest values are selected. Sampling
is stratified by document size, so that a fixed document count also gives a nearly fixed word count.

Documents are never shuffled or sorted. Sampling reduces to one cutoff per source and size class, which each document
is compared against map-side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    nanvl,
    regexp_count,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from eventclass.operators.relational import join_lookup
from eventclass.runtime.workspace import materialize, scratch_tables

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_STRATUM_KEY = ["source", "size_class"]
_CLASSES_PER_DOUBLING = 4
# Within each stratum, only the ranking bucket that contains the sample cutoff is sorted.
_RANKING_BUCKETS = 4096
# Store preferences as integer thousandths so that their sums do not depend on the order of addition.
_PREFERENCE_STEPS = 1000
# By default, a document with this many words has half the preference of a very long one.
_FRAGMENT_WORDS = 50


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document in ``docs`` (doc_id, text, source) to include in the mix.

    A budget of ``share`` times the total word count is split according to ``weights`` (source, weight). Each source is
    capped at ``max_copies`` times its size, and any shortfall is redistributed. ``preference`` (0 to 1) raises a
    document's sampling probability relative to others in its source; by default, short fragments are downweighted.

    Returns doc_id, source, size (words), source_size, target (the source's word budget), copies, taken (words) and the
    full input row, nested in the struct ``document`` to avoid column name collisions.

    A null source is treated like any other. Sources without a positive weight contribute nothing, and duplicate weight
    rows are summed. Documents with null text or no words have size 0 and no copies. A null preference is treated as
    the minimum. Rows with the same doc_id all count, but share one random number. Empty input produces empty output.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            f"share must not be negative nor max_copies below 1, got {share} and {max_copies}"
        )
    measured_docs = _measure_documents(docs, preference, seed)
    with scratch_tables(docs.sparkSession, "mixing") as checkpoint:
        doc_stats = checkpoint(measured_docs.drop("document"))
        strata = checkpoint(
            _compute_sample_sizes(doc_stats, weights, share, max_copies)
        )
        sampling_plan = materialize(
            join_lookup(
                strata, _find_rank_cutoffs(doc_stats, strata), _STRATUM_KEY, "left"
            ),
            "mix-design",
        )
    is_sampled = coalesce(_ranking_value() <= col("cutoff"), lit(False))
    copies = when(col("size") > 0, col("whole") + is_sampled.cast("long")).otherwise(0)
    mix = join_lookup(measured_docs, sampling_plan, _STRATUM_KEY, "left").withColumn(
        "copies", copies
    )
    output_words = (col("copies") * col("size")).alias("taken")
    return mix.select(
        "document.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        output_words,
        "document",
    )


def materialize_mix(mix: DataFrame) -> DataFrame:
    """Expand a ``mix_sources`` result into a corpus by repeating each input row ``copies`` times."""
    exploded = mix.select(
        "document", explode(array_repeat(lit(0), col("copies").cast("int")))
    )
    return exploded.select("document.*")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, ordered by name with nulls last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weight = lit([float(weight) for weight in cycle])[source_index % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def _measure_documents(
    docs: DataFrame, preference: Column | None, seed: int
) -> DataFrame:
    size = col("size")
    measured_docs = docs.select(
        struct("*").alias("document"),
        "source",
        coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        ((shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2**52).alias(
            "uniform"
        ),
        (lit(None) if preference is None else preference)
        .cast("double")
        .alias("preference"),
    )
    raw_preference = (
        size / (size + _FRAGMENT_WORDS)
        if preference is None
        else nanvl("preference", lit(0.0))
    )
    scaled_preference = least(
        greatest(raw_preference * _PREFERENCE_STEPS, lit(1.0)),
        lit(_PREFERENCE_STEPS - 1.0),
    )
    return measured_docs.withColumns(
        {
            "preference": scaled_preference.cast("long"),
            "size_class": floor(log2(size + 1) * _CLASSES_PER_DOUBLING),
        }
    )


def _compute_source_targets(
    source_stats: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add each source's target word count by water-filling: its weight times a common level, limited to its cap.

    Assuming that the first k sources to saturate are capped never overestimates the level and is exact for some k, so
    the maximum estimate is used. The unpartitioned windows here process only one narrow row per source.
    """
    source_weights = (
        weights.filter(col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    weight = col("weight")
    cap = col("source_size") * max_copies
    saturation_window = Window.orderBy(cap / weight, "source")
    global_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated_words = F.sum(when(weight.isNotNull(), cap)).over(saturation_window) - cap
    remaining_weight = F.sum(weight).over(
        Window.orderBy((cap / weight).desc(), col("source").desc())
    )
    levels = join_lookup(source_stats, source_weights, ["source"], "left").withColumn(
        "level",
        (share * F.sum("source_size").over(global_window) - allocated_words)
        / remaining_weight,
    )
    target = when(weight.isNull(), 0.0).otherwise(
        least(cap, weight * F.max("level").over(global_window))
    )
    return levels.withColumn("target", target).drop("weight", "level")


def _compute_sample_sizes(
    doc_stats: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Return one row per stratum with its sample size and its source's target and inclusion parameters."""
    strata = doc_stats.groupBy(*_STRATUM_KEY).agg(
        F.count("*").alias("documents"),
        F.sum("size").alias("words"),
        F.sum(col("size") * col("preference")).alias("preferred"),
    )
    source_stats = strata.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        try_divide(F.sum("preferred"), F.sum("words")).alias("mean_preference"),
    )
    rate = try_divide("target", "source_size")
    fraction = rate - floor(rate)
    mean_preference = col("mean_preference")
    # Use the steepest slope that keeps every inclusion probability within [0, 1].
    slope = least(
        fraction / mean_preference,
        (1 - fraction) / (_PREFERENCE_STEPS - mean_preference),
    )
    source_params = _compute_source_targets(
        source_stats, weights, share, max_copies
    ).withColumns({"whole": floor(rate), "fraction": fraction, "slope": slope})
    size_classes = strata.groupBy("source").agg(
        sort_array(
            collect_list(struct("size_class", "documents", "words", "preferred")), False
        ).alias("classes")
    )
    return join_lookup(size_classes, source_params, ["source"]).select(
        *source_params.columns, inline(_round_sample_sizes(col("classes")))
    )


def _round_sample_sizes(size_classes: Column) -> Column:
    """Compute a source's sample size per size class, longest first, carrying the rounding error (in words) forward."""

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        words = greatest(stratum["words"], lit(1))
        target_words = acc["owed"] + stratum["words"] * coalesce(
            _inclusion_probability(stratum["preferred"] / words), lit(0.0)
        )
        mean_size = words / stratum["documents"]
        count = least(
            greatest(F.round(target_words / mean_size).cast("long"), lit(0)),
            stratum["documents"],
        )
        allocation = struct(
            stratum["size_class"].alias("size_class"), count.alias("sample_size")
        )
        return struct(
            (target_words - count * mean_size).alias("owed"),
            array_append(acc["sizes"], allocation).alias("sizes"),
        )

    empty_sizes = array().cast("array<struct<size_class: long, sample_size: long>>")
    return aggregate(
        size_classes,
        struct(lit(0.0).alias("owed"), empty_sizes.alias("sizes")),
        allocate_stratum,
    )["sizes"]


def _inclusion_probability(preference: Column) -> Column:
    """Return the probability of an extra copy. Its size-weighted mean is the fractional part of the sampling rate."""
    return col("fraction") + col("slope") * (preference - col("mean_preference"))


def _ranking_value() -> Column:
    """Return the Pareto ranking value q (random odds over inclusion odds), mapped to [0, 1] as q / (1 + q)."""
    uniform = col("uniform")
    inclusion_prob = _inclusion_probability(col("preference"))
    numerator = uniform * (1 - inclusion_prob)
    return numerator / (numerator + (1 - uniform) * inclusion_prob)


def _find_rank_cutoffs(doc_stats: DataFrame, strata: DataFrame) -> DataFrame:
    """Find the ranking value of each stratum's last sampled document: locate its bucket, then search within it."""
    ranked = join_lookup(
        doc_stats, strata.filter(col("sample_size") > 0), _STRATUM_KEY
    ).withColumn("value", _ranking_value())
    bucketed = ranked.select(
        *_STRATUM_KEY,
        "sample_size",
        "value",
        floor(col("value") * _RANKING_BUCKETS).alias("slice"),
    )
    boundary_buckets = _find_sample_boundary(bucketed, "slice")
    candidates = join_lookup(
        bucketed.drop("sample_size"), boundary_buckets, [*_STRATUM_KEY, "slice"]
    )
    return _find_sample_boundary(candidates, "value").select(
        *_STRATUM_KEY, col("value").alias("cutoff")
    )


def _find_sample_boundary(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value that completes each stratum's sample, and the number of rows needed at that value."""
    counts = df.groupBy(*_STRATUM_KEY, "sample_size", order_col).count()
    preceding_count = F.sum("count").over(
        Window.partitionBy(*_STRATUM_KEY).orderBy(order_col)
    ) - col("count")
    remaining = counts.withColumn("sample_size", col("sample_size") - preceding_count)
    return remaining.filter(col("sample_size").between(1, col("count"))).drop("count")
