"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Two lines within a few edits of each other become equal when characters are deleted from both. Each line therefore emits
its deletion variants as hashed join keys, and the edit distance of matching pairs is verified. A variant records which
deletions represent substitutions, so it only needs to be compared with the earliest line that has the same key.

One variant per character would produce data many times the size of the corpus. With a threshold of one edit, nearly all
variants are pruned losslessly by deleting whole segments first: a segment can contain the edit only if another line is
identical outside it. Lines are first split into halves, then into segments of about the square root of their length.

Word-level near-duplicates are handled in ``word_edits``. A character edit is at most two word edits, so a line that is
allowed that many can skip the character-level comparison.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    levenshtein,
    lit,
    overlay,
    posexplode,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from eventclass.llm.common.documents import document_key
from eventclass.llm.dedup.word_edits import (
    min_words_for_edits,
    index_segments,
    with_segment_keys,
    with_words,
    find_word_near_duplicates,
)
from eventclass.operators.relational import join_lookup, union_all
from eventclass.runtime.workspace import Keep, materialize, scratch_tables

_POSITION_COLUMNS = ["doc", "line_no"]
_LINE_HASH_COLUMNS = ["high", "low"]
# Line lengths are rounded down to a multiple of this before computing segment boundaries.
_LENGTH_STEP = 4


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, max_word_edits: int = 0
) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) every line within ``max_edits`` character edits of an earlier line.

    A line is also removed if word insertions, deletions or substitutions turn it into an earlier line. It is allowed
    one edit per 5 words up to 3 edits, or one per 20 words if that is more, capped at ``max_word_edits``. Words are
    split on ASCII whitespace and compared exactly.

    Lines are split on line feeds and ordered by doc_id (nulls first), then by position. An earlier line counts even if
    it is itself removed. ``max_edits`` above 1 generates about ``length ** max_edits`` variants, so suits short lines.

    Returns every input row with all its columns, the deduplicated text, and a ``removed_lines`` count that overwrites
    any column of that name. Blank lines are always retained, so null and empty texts are unchanged. Rows with the same
    doc_id and text are treated as one document and get the same result; different texts with the same doc_id are
    ordered by hash. Empty input produces empty output.
    """
    if max_edits < 0:
        raise ValueError(f"max_edits must not be negative, got {max_edits}")
    if max_word_edits < 0:
        raise ValueError(f"max_word_edits must not be negative, got {max_word_edits}")
    with scratch_tables(docs.sparkSession, "line-dedup") as keep:
        first_occurrences = keep(
            _find_first_occurrences(docs, max_edits, max_word_edits)
        )
        candidates = first_occurrences.filter(col("line").isNotNull())
        char_candidates = (
            with_words(candidates)
            .filter(_needs_char_comparison(max_edits, max_word_edits))
            .select(candidates.columns)
        )
        duplicates = keep(
            _find_near_duplicates(
                _find_candidate_segments(char_candidates, max_edits, keep), max_edits
            )
        )
        if max_word_edits:
            word_candidates = candidates.select(
                struct(*_POSITION_COLUMNS).alias("place"), "line"
            )
            duplicates = duplicates.unionByName(
                keep(
                    find_word_near_duplicates(
                        word_candidates, max_word_edits, keep
                    ).select("place.*")
                )
            )
        retained_lines = materialize(
            _get_retained_line_numbers(first_occurrences, duplicates), "kept-lines"
        )
    keyed_docs = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    return _rebuild_documents(join_lookup(keyed_docs, retained_lines, ["doc"], "left"))


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _needs_char_comparison(max_edits: int, max_word_edits: int) -> Column:
    """Check whether a line from ``with_words`` could have a character-level match that word-level matching misses."""
    if not max_word_edits or max_word_edits < 2 * max_edits:
        return lit(True)
    return col("size") < min_words_for_edits(2 * max_edits) + max_edits


def _build_segments(width_fn: Callable[[Column], Column]) -> Column:
    """Split ``line`` into segments, each with its prefix and suffix lengths and a hash of both as ``context``.

    Boundaries are computed from the rounded values of both ``length`` and ``length - 1``, so two lines within one
    edit always share the context of the segment that contains the edit.
    """
    line, length = col("line"), col("length")

    def split_line(base_length: Column) -> Column:
        width = greatest(width_fn(base_length).cast("int"), lit(1))

        def build_segment(prefix_len: Column) -> Column:
            suffix_len = greatest(base_length - prefix_len - width, lit(0))
            context = xxhash64(
                base_length,
                prefix_len,
                substring(line, 1, prefix_len),
                substring(line, length - suffix_len + 1, suffix_len),
            )
            return struct(
                context.alias("context"),
                prefix_len.alias("head"),
                suffix_len.alias("tail"),
            )

        return transform(
            sequence(lit(0), greatest(base_length - 1, lit(0)), width), build_segment
        )

    base_lengths = array_distinct(
        array(*(size - size % _LENGTH_STEP for size in (length, length - 1)))
    )
    return flatten(transform(base_lengths, split_line))


def _filter_shared_contexts(segments: DataFrame) -> DataFrame:
    """Keep the segments whose context also occurs in another line."""
    shared_contexts = (
        segments.groupBy("context").count().filter(col("count") > 1).select("context")
    )
    return join_lookup(segments, shared_contexts, ["context"])


def _build_blocking_keys(
    first_occurrences: DataFrame, max_edits: int, max_word_edits: int
) -> DataFrame:
    """Generate a few blocking keys per line, such that any two near-duplicates share at least one."""
    needs_char_comparison = _needs_char_comparison(max_edits, max_word_edits)
    lines = with_words(first_occurrences).withColumn(
        "length", when(needs_char_comparison, F.length("line"))
    )

    def to_empty_word_segment(half: Column) -> Column:
        return struct(
            half["context"].alias("name"), lit(1).alias("start"), lit(0).alias("width")
        )

    halves = transform(
        _build_segments(lambda length: length / 2), to_empty_word_segment
    )
    with_halves = lines.withColumn(
        "halves", when(needs_char_comparison, halves).otherwise(array())
    )
    segments = (
        concat("halves", index_segments(max_word_edits))
        if max_word_edits
        else col("halves")
    )
    return with_segment_keys(with_halves, segments).select(*_LINE_HASH_COLUMNS, "key")


def _find_candidate_hashes(blocking_keys: DataFrame) -> DataFrame:
    """Return the hash of each line that shares a blocking key with another line.

    Keys are numerous and nearly all unique, so map-side aggregation would not help. They are shuffled once, and the
    exchange is read twice: to find the shared keys, and as the streamed side of the join against them.
    """
    partitioned = blocking_keys.repartition("key")
    is_shared = (F.min("high") < F.max("high")) | (F.min("low") < F.max("low"))
    shared_keys = (
        partitioned.groupBy("key").agg(is_shared.alias("is_shared")).filter("is_shared")
    )
    return (
        partitioned.join(shared_keys.hint("shuffle_hash"), "key")
        .select(*_LINE_HASH_COLUMNS)
        .distinct()
    )


def _find_first_occurrences(
    docs: DataFrame, max_edits: int, max_word_edits: int
) -> DataFrame:
    """Return the first position of each distinct non-blank line. ``line`` is set only for near-duplicate candidates."""
    lines = docs.select(document_key().alias("doc"), "text").select(
        "doc", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    hashed = lines.filter(~_is_blank(col("line"))).select(
        xxhash64("line").alias("high"),
        F.hash("line").alias("low"),
        struct(*_POSITION_COLUMNS, "line").alias("occurrence"),
    )
    first_occurrences = (
        hashed.groupBy(*_LINE_HASH_COLUMNS)
        .agg(F.min("occurrence").alias("first"))
        .select(*_LINE_HASH_COLUMNS, "first.*")
    )
    if max_edits <= 1 and (max_edits or max_word_edits):
        candidates = _find_candidate_hashes(
            _build_blocking_keys(first_occurrences, max_edits, max_word_edits)
        ).withColumn("is_suspect", lit(True))
        flagged = first_occurrences.join(candidates, _LINE_HASH_COLUMNS, "left")
    else:
        flagged = first_occurrences.withColumn("is_suspect", lit(max_edits > 1))
    return flagged.select(
        *_POSITION_COLUMNS, when(col("is_suspect"), col("line")).alias("line")
    )


def _get_retained_line_numbers(
    first_occurrences: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return, per document, the line numbers of first occurrences that are not near-duplicates."""
    line_numbers = first_occurrences.select(*_POSITION_COLUMNS).unionByName(
        duplicates.withColumnRenamed("line_no", "near"), allowMissingColumns=True
    )
    return line_numbers.groupBy("doc").agg(
        array_except(collect_list("line_no"), collect_list("near")).alias("kept")
    )


def _find_candidate_segments(
    candidates: DataFrame, max_edits: int, keep: Keep
) -> DataFrame:
    """Return the segments that may contain edits, with their line position, context and text (``stretch``)."""
    if max_edits != 1:
        return candidates.select(
            *_POSITION_COLUMNS, lit(0).alias("context"), col("line").alias("stretch")
        )
    segments = candidates.withColumn("length", F.length("line")).select(
        "*", inline(_build_segments(sqrt))
    )
    segment_text = substring(
        "line", col("head") + 1, col("length") - col("head") - col("tail")
    )
    return keep(
        _filter_shared_contexts(
            keep(
                segments.select(
                    *_POSITION_COLUMNS, "context", segment_text.alias("stretch")
                )
            )
        )
    )


def _generate_deletion_variants(segments: DataFrame, max_edits: int) -> DataFrame:
    """Generate each segment's deletion variants with a join ``key``, ``dropped`` character count and ``spare`` edits.

    Each deletion either represents a substitution, whose position is part of the key, or drops a character missing
    from the other line. Deletions are applied left to right to avoid generating the same combination twice.
    """
    remaining, position = col("rest"), col("at")
    initial_columns = {
        "rest": col("stretch"),
        "at": lit(1),
        "marks": array().cast("array<int>"),
        "dropped": lit(0),
    }
    levels = [segments.withColumns(initial_columns)]
    for _ in range(max_edits):
        deletions = (
            levels[-1]
            .filter(position <= F.length(remaining))
            .withColumn("at", explode(sequence(position, F.length(remaining))))
            .withColumn("rest", overlay(remaining, lit(""), position, 1))
            .withColumn("substitutes", explode(lit([True, False])))
        )
        updated_columns = {
            "marks": when(
                col("substitutes"), array_append("marks", position)
            ).otherwise(col("marks")),
            "dropped": col("dropped") + (~col("substitutes")).cast("int"),
        }
        levels.append(deletions.withColumns(updated_columns).drop("substitutes"))
    return union_all(levels).select(
        xxhash64("context", remaining, "marks").alias("key"),
        "dropped",
        (max_edits - F.size("marks") - col("dropped")).alias("spare"),
        struct(struct(*_POSITION_COLUMNS).alias("place"), "context", "stretch").alias(
            "own"
        ),
    )


def _find_near_duplicates(segments: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of lines within ``max_edits`` of an earlier, different line."""
    variants = _generate_deletion_variants(segments, max_edits)
    earliest = variants.groupBy("key", col("dropped").alias("needed")).agg(
        F.min("own").alias("other")
    )
    candidates = join_lookup(variants, earliest, ["key"]).filter(
        (col("needed") <= col("spare")) & (col("other.place") < col("own.place"))
    )
    verified = candidates.filter(
        (col("own.context") == col("other.context"))
        & (levenshtein("own.stretch", "other.stretch", max_edits) >= 0)
    )
    return verified.select("own.place.*")


def _rebuild_documents(annotated_docs: DataFrame) -> DataFrame:
    lines = col("lines")
    blank_indices = array_compact(
        transform(lines, lambda line, index: when(_is_blank(line), index))
    )
    retained_indices = sort_array(
        concat(blank_indices, coalesce("kept", array().cast("array<int>")))
    )
    split_docs = annotated_docs.withColumn("lines", split("row.text", "\n")).withColumn(
        "staying", retained_indices
    )
    text = array_join(transform("staying", lambda index: lines[index]), "\n")
    removed_count = coalesce(array_size(lines) - array_size("staying"), lit(0))
    row = col("row").withField("text", text).withField("removed_lines", removed_count)
    return split_docs.select(row.alias("row")).select("row.*")
