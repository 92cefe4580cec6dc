"""Find lines within a small word-level edit distance of an earlier line.

Deleting k individual words would generate about ``length ** k`` variants per line, so lines are split into segments
instead: k edits leave at least one of k + 1 segments unchanged, and each segment becomes a join key. Lines that share a
key are joined and their edit distance is verified. There are no false negatives.

Each line is first compared only with the earliest line for each of its keys, which resolves a cluster of
near-duplicates in linear time. Unmatched lines are then compared with the other candidates in growing batches until one
matches. Hot keys, such as those from boilerplate, are first split by the words that distinguish their lines. The cost
remains quadratic only for lines that have nearly the same words as many others but match none. Those comparisons
involve three numbers each, and large groups are salted to spread them across tasks.
"""

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_except,
    array_position,
    array_remove,
    array_repeat,
    bit_count,
    call_function,
    ceil,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from eventclass.llm.common.words import WHITE_SPACE
from eventclass.operators.relational import (
    with_column_no_pushdown,
    join_lookup,
    union_all,
)
from eventclass.runtime.workspace import Keep

# Words required per allowed edit. Without this, all short lines would match each other.
_WORDS_PER_EDIT = 5
# Edits beyond the first few are allowed at a lower rate, to cover lightly reworded long paragraphs.
_BASE_EDITS = 3
_WORDS_PER_EXTRA_EDIT = 20
# Approximate word count above which segment width stops growing with line length.
_LONG_LINE_THRESHOLD = 1000
# Target number of probe lines per key in one task of the salted join.
_BLOCK_LINES = 2000
# A key shared by more than this many lines is treated as a hot key.
_CROWD_LINES = 100
# Approximate number of candidates per key in the first batch, and the growth factor for later batches.
_PORTION_GROWTH = 32


def with_words(lines: DataFrame) -> DataFrame:
    """Tokenize ``line`` into ``words`` and add the word count as ``size``."""
    line = col("line")
    # Splitting on a single character is several times faster than splitting on a regex.
    has_other_whitespace = greatest(
        *(line.contains(char) for char in WHITE_SPACE if char not in " \n")
    )
    tokens = when(has_other_whitespace, split(line, r"\s")).otherwise(split(line, " "))
    return lines.withColumn("words", array_remove(tokens, "")).withColumn(
        "size", F.size("words")
    )


def index_segments(max_edits: int) -> Column:
    """Return the segments to index for a line from ``with_words``.

    The line shares at least one segment key with every line whose edit threshold it falls within.
    """
    return _build_segments(max_edits, edited=True)


def with_segment_keys(lines: DataFrame, segments: Column) -> DataFrame:
    """Explode lines from ``with_words`` by segment (name, start, width), hashing its name and words into ``key``.

    Hashing after the explode uses code generation, whereas Spark would interpret a higher-order array function.
    """
    exploded = lines.select("*", inline(segments))
    return exploded.withColumn(
        "key", xxhash64("name", F.slice("words", "start", "width"))
    )


def find_word_near_duplicates(
    lines: DataFrame, max_edits: int, keep: Keep
) -> DataFrame:
    """Return the ``place`` of each of ``lines`` (distinct place, line) with an earlier line within its threshold."""
    summary_columns = ["place", "size", "parity"]
    with_parity = with_words(lines).withColumn(
        "parity", _parity_signature(col("words"))
    )
    normalized = keep(
        with_parity.select(*summary_columns, concat_ws(" ", "words").alias("spaced"))
    )
    tokenized = normalized.withColumn("words", split("spaced", " "))
    postings = with_segment_keys(tokenized, index_segments(max_edits)).select(
        "key", *summary_columns
    )
    probes = with_segment_keys(
        tokenized, _build_segments(max_edits, edited=False)
    ).select("key", *summary_columns)
    earliest = postings.groupBy("key").agg(
        F.min(struct(*summary_columns)).alias("other")
    )
    initial_pairs = keep(
        join_lookup(probes, earliest, ["key"]).filter(col("other.place") < col("place"))
    )
    matched = keep(_verify_candidate_pairs(initial_pairs, normalized, max_edits))
    unmatched = keep(initial_pairs.drop("other").join(matched, "place", "left_anti"))
    candidates = keep(
        join_lookup(postings, unmatched.select("key").distinct(), ["key"])
    )
    key_stats = candidates.groupBy("key").agg(
        F.count("*").alias("lines"), F.min("place").alias("leader")
    )
    hot_keys = keep(key_stats.filter(col("lines") > _CROWD_LINES).drop("lines"))
    if not hot_keys.isEmpty():
        size = col("size")
        unmatched = keep(
            _split_hot_keys(
                unmatched, hot_keys, normalized, _allowed_edits(size, max_edits)
            )
        )
        # The threshold comes from the probe line, which may be the longer of the two.
        candidates = keep(
            _split_hot_keys(
                candidates,
                hot_keys,
                normalized,
                _allowed_edits(size + max_edits, max_edits),
            )
        )
    candidate_postings = candidates.select(
        "key", struct(*summary_columns).alias("other")
    )
    return union_all(
        [
            matched,
            *_match_in_batches(
                unmatched, candidate_postings, normalized, max_edits, keep
            ),
        ]
    )


def min_words_for_edits(edits: int) -> int:
    """Return the minimum word count for a line to be allowed the given number of edits."""
    return edits * (_WORDS_PER_EDIT if edits <= _BASE_EDITS else _WORDS_PER_EXTRA_EDIT)


def _allowed_edits(size: Column, max_edits: int) -> Column:
    """Return the edit threshold for a line of ``size`` words."""
    return sum(
        (size >= min_words_for_edits(count)).cast("int")
        for count in range(1, max_edits + 1)
    )


def _segment_layouts(max_edits: int) -> list[tuple[int, int, int]]:
    """Return (min words, max words, allowed edits) for each range of line lengths that shares a segment layout."""
    layouts, min_words = [], min_words_for_edits(1)
    while min_words < 2**30:
        edits = sum(
            min_words >= min_words_for_edits(count) for count in range(1, max_edits + 1)
        )
        next_min_words = min_words * 4 // 3
        if edits < max_edits:
            next_min_words = min(next_min_words, min_words_for_edits(edits + 1))
        elif min_words >= _LONG_LINE_THRESHOLD:
            next_min_words = 2**30
        layouts.append((min_words, next_min_words - 1, edits))
        min_words = next_min_words
    return layouts


def _iter_segments(
    size: int, min_words: int, max_words: int, edits: int, *, edited: bool
) -> Iterator[tuple[int, int, int]]:
    """Yield (name, start, width) for a layout's segments in a line. If ``edited``, include shifts caused by edits.

    At least one unchanged segment has no more edits than segments on either side of it. This bounds its shift
    relative to the nearer end of the line, and the edits on its far side must account for the remaining difference
    in ``size``. Negative starts count from the last word.
    """
    margin = edits if edited else 0
    if not min_words - margin <= size <= max_words + margin:
        return
    for index in range(edits + 1):
        offset, next_offset = (
            min_words * boundary // (edits + 1) for boundary in (index, index + 1)
        )
        near_edits = min(index, edits - index, margin)
        far_edits = margin - near_edits
        for shift in range(
            max(-near_edits, size - max_words - far_edits),
            min(near_edits, size - min_words + far_edits) + 1,
        ):
            start = (
                offset + 1 + shift if 2 * index <= edits else offset - min_words - shift
            )
            yield min_words**2 + index, start, next_offset - offset


def _build_segments(max_edits: int, *, edited: bool) -> Column:
    """Look up a line's segments by its ``size``. If ``edited``, include all that a near-duplicate could have."""
    layouts = _segment_layouts(max_edits)
    max_size = layouts[-1][0] + max_edits
    segments_by_size = [
        tuple(
            segment
            for layout in layouts
            for segment in _iter_segments(size, *layout, edited=edited)
        )
        for size in range(max_size + 1)
    ]
    segmentation_ids = {
        segments: index
        for index, segments in enumerate(dict.fromkeys(segments_by_size))
    }
    records = [
        [dict(zip(("name", "start", "width"), segment)) for segment in segments]
        for segments in segmentation_ids
    ]
    # JSON encoding makes each lookup table a single literal in the query plan instead of one expression per number.
    segmentations = from_json(
        lit(json.dumps(records)),
        "array<array<struct<name: bigint, start: int, width: int>>>",
    )
    id_by_size = from_json(
        lit(json.dumps([segmentation_ids[segments] for segments in segments_by_size])),
        "array<int>",
    )
    return segmentations[id_by_size[least("size", lit(max_size))]]


def _parity_signature(words: Column) -> Column:
    """Compute a 64-bit signature in which each word flips one bit, so an edit changes at most two bits."""

    def flip_bit(signature: Column, word: Column) -> Column:
        return signature.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("long"), pmod(F.hash(word), lit(64)))
        )

    return aggregate(words, lit(0).cast("long"), flip_bit)


def _split_hot_keys(
    keyed_lines: DataFrame, hot_keys: DataFrame, normalized: DataFrame, edits: Column
) -> DataFrame:
    """Replace ``hot_keys`` (key, leader) with more selective keys, such that lines within ``edits`` still share one.

    Uses prefix filtering. Each line lists the words missing from the key's earliest line (``leader``), longest first
    as those tend to be rare, followed by an empty-string sentinel. Each of two near-duplicates lists at most ``edits``
    words that the other does not, so their first common word is among the first ``edits + 1`` of both lists. Only
    those words become keys.
    """
    with_leader = join_lookup(keyed_lines, hot_keys, ["key"], "left")
    is_hot_key = col("leader").isNotNull()
    hot_key_lines = (
        with_leader.filter(is_hot_key)
        .drop("key")
        .distinct()
        .join(normalized.select("place", "spaced"), "place")
    )
    leaders = normalized.select(
        col("place").alias("leader"), col("spaced").alias("leader_spaced")
    )
    extra_words = array_append(
        array_except(split("spaced", " "), split("leader_spaced", " ")), ""
    )
    sorted_words = sort_array(
        transform(extra_words, lambda word: struct(length(word), xxhash64(word))),
        asc=False,
    )
    exploded = join_lookup(hot_key_lines, leaders, ["leader"]).withColumn(
        "word", explode(F.slice(sorted_words, 1, edits + 1))
    )
    rekeyed = exploded.withColumn("key", xxhash64("leader", "word"))
    return union_all(
        df.select(keyed_lines.columns)
        for df in (with_leader.filter(~is_hot_key), rekeyed)
    )


def _match_in_batches(
    probes: DataFrame,
    postings: DataFrame,
    normalized: DataFrame,
    max_edits: int,
    keep: Keep,
) -> Iterator[DataFrame]:
    """Probe each key's postings in growing batches, yielding the positions of the lines first matched in each batch.

    One match is enough, so a line with many stops early. A line with none is compared with every posting once.
    """
    counts = postings.groupBy("key").count()
    slot = pmod(xxhash64("other.place"), "count").alias("lot")
    slotted_postings = keep(
        join_lookup(postings, counts, ["key"]).select("key", "other", slot)
    )
    num_slots = slotted_postings.agg(F.max("lot") + 1).first()[0] or 0
    start, end = 0, _PORTION_GROWTH
    while start < num_slots:
        pairs = _meet_in_blocks(
            probes,
            slotted_postings.filter(col("lot").between(start, end - 1)).drop("lot"),
        )
        matched = keep(
            _verify_candidate_pairs(
                pairs.filter(col("other.place") < col("place")), normalized, max_edits
            )
        )
        yield matched
        probes = probes.join(matched, "place", "left_anti")
        start, end = end, end * _PORTION_GROWTH


def _meet_in_blocks(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Run a salted join on ``key``: split a frequent key's probes into blocks and replicate its postings to each."""
    block_counts = probes.groupBy("key").agg(
        ceil(F.count("*") / _BLOCK_LINES).alias("blocks")
    )
    salted = join_lookup(probes, block_counts, ["key"]).withColumn(
        "block", pmod(xxhash64("place"), "blocks")
    )
    replicated = join_lookup(postings, block_counts, ["key"]).withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    return salted.drop("blocks").join(
        replicated.drop("blocks").hint("merge"), ["key", "block"]
    )


def _verify_candidate_pairs(
    pairs: DataFrame, normalized: DataFrame, max_edits: int
) -> DataFrame:
    """Return the positions of lines whose ``other`` line is within their edit threshold.

    Text is joined in only for pairs that pass the length and parity filters.
    """
    threshold = _allowed_edits(col("size"), max_edits)
    size_diff = F.abs(col("size") - col("other.size"))
    hamming_distance = bit_count(col("parity").bitwiseXOR(col("other.parity")))
    # The size difference requires that many insertions or deletions, each of which flips one bit instead of two.
    candidates = pairs.filter(
        (size_diff <= threshold) & (hamming_distance + size_diff <= 2 * threshold)
    )
    distinct_pairs = candidates.select(
        "place", col("other.place").alias("earlier"), threshold.alias("bound")
    ).distinct()
    earlier_lines = normalized.select(
        col("place").alias("earlier"), col("spaced").alias("earlier_spaced")
    )
    with_text = distinct_pairs.join(normalized.select("place", "spaced"), "place").join(
        earlier_lines, "earlier"
    )
    tokenized = with_text.withColumns(
        {"own": split("spaced", " "), "other": split("earlier_spaced", " ")}
    )
    return _filter_by_edit_distance(tokenized).select("place").distinct()


def _filter_by_edit_distance(pairs: DataFrame) -> DataFrame:
    """Keep rows whose ``own`` and ``other`` arrays are at most ``bound`` edits apart. Requires ``bound >= 1``.

    Instead of filling the distance matrix, this tracks the furthest point reachable on each diagonal with each
    additional edit (Ukkonen, Information and Control, 1985), skipping a run of equal words in one step. Arrays that
    differ in few positions only need the main diagonal.
    """
    threshold, size = col("bound"), F.size("own")

    def find_mismatches(words: Column) -> Column:
        return zip_with("own", words, lambda word, other: ~word.eqNullSafe(other))

    def find_diagonal_mismatches(diagonal: Column) -> Column:
        return concat(
            find_mismatches(F.slice("padded", diagonal + 1, size)), lit([True])
        )

    def skip_matches(mismatches: Column, start: Column) -> Column:
        run_length = array_position(F.slice(mismatches, start + 1, size + 1), True) - 1
        return start + greatest(run_length, lit(0)).cast("int")

    def advance_frontier(frontier: Column, _: Column) -> Column:
        def extend_diagonal(mismatches: Column, index: Column) -> Column:
            return skip_matches(
                mismatches,
                greatest(
                    get(frontier, index - 1),
                    frontier[index] + 1,
                    get(frontier, index + 1) + 1,
                ),
            )

        return transform("differs", extend_diagonal)

    padded = pairs.withColumn(
        "padded", concat(array_repeat(lit(None).cast("string"), threshold), "other")
    )
    mismatch_count = F.size(array_remove(find_mismatches(col("other")), False))
    diagonals = when(
        mismatch_count > threshold,
        transform(sequence(lit(0), 2 * threshold), find_diagonal_mismatches),
    )
    with_mismatches = with_column_no_pushdown(padded, "differs", diagonals)
    initial_frontier = transform(
        "differs",
        lambda mismatches, index: when(
            index == threshold, skip_matches(mismatches, lit(0))
        ),
    )
    frontier = aggregate(
        sequence(lit(1), threshold), initial_frontier, advance_frontier
    )
    is_match = col("differs").isNull() | (
        get(frontier, F.size("padded") - size) >= size
    )
    return with_mismatches.filter(is_match).drop("padded", "differs")
