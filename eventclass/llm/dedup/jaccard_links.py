"""Distributed Jaccard similarity self-join that groups candidate sets into tiles without materializing pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from eventclass.llm.common.batches import map_texts
from eventclass.llm.common.shingles import shingle_sets
from eventclass.llm.dedup.jaccard_tiles import (
    LINKS_SCHEMA,
    Similarity,
    compute_centroid,
    find_tile_links,
)
from eventclass.operators.relational import with_column_no_pushdown, join_lookup
from eventclass.runtime.workspace import Keep

# Per-set overhead, in shingles, added when sizing blocks so that the number of sets per block is also bounded.
_SET_OVERHEAD = 250
# Suffix for buckets in which every pair of sets is known to be linked.
_CLIQUE = "clique"


def find_links(
    sets: DataFrame, similarity: Similarity, block_shingles: int, keep: Keep
) -> DataFrame:
    """Find all links among distinct ``sets`` (set_id, n_shingles, copies, text) and return (set_id, root, links).

    A set is connected to each of its roots, and its ``links`` sum to the number of documents it is linked to.
    """
    width = similarity.width
    shingles = map_texts(
        sets.sparkSession,
        lambda texts: to_list_array(shingle_sets(texts, width)),
        "array<long>",
    )
    postings = keep(
        sets.select("set_id", "n_shingles", explode(shingles).alias("shingle"))
    )
    shared_postings = keep(
        _filter_shared_postings(keep(_apply_prefix_filter(postings, similarity)))
    )
    buckets = keep(_assign_buckets(shared_postings))
    cliques = keep(
        _find_cliques(
            keep(_find_oversized_buckets(buckets, block_shingles).join(sets, "set_id")),
            shingles,
            similarity,
        )
    )
    assignments = buckets.join(cliques, "set_id", "left").select(
        "set_id", coalesce("clique", "home").alias("home")
    )
    tiles = _tiles(
        keep(_find_candidate_buckets(shared_postings, assignments)), block_shingles
    ).join(sets.drop("n_shingles"), "set_id")
    tile_links = tiles.groupBy("tile").applyInArrow(
        lambda tile: find_tile_links(tile, similarity), LINKS_SCHEMA
    )
    return tile_links.unionByName(_count_clique_links(cliques))


def to_list_array(sets: list[np.ndarray]) -> pa.Array:
    """Convert sets of hashes to an Arrow array of int64 lists."""
    return pa.array([hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64()))


def max_missing_shingles(similarity: Similarity) -> Column:
    """Return how many of a set's ``n_shingles`` can be missing from a matching set."""
    numerator, denominator = similarity.threshold.as_integer_ratio()
    return expr(f"n_shingles * {denominator - numerator} div {denominator}")


def _total_set_size() -> Column:
    return F.sum(col("n_shingles") + _SET_OVERHEAD)


def _filter_shared_postings(postings: DataFrame) -> DataFrame:
    list_lengths = postings.groupBy("shingle").agg(count("*").alias("list_length"))
    return join_lookup(
        postings, list_lengths.filter(col("list_length") > 1), ["shingle"]
    )


def _apply_prefix_filter(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep each set's ``max_missing_shingles + 1`` rarest shingles. Linked sets always share one of these.

    Shingles unique to a set count towards its prefix, but are dropped because they cannot produce candidates.
    """
    frequency_window = Window.partitionBy("set_id").orderBy(
        desc("list_length"), desc("shingle")
    )
    ranked = _filter_shared_postings(postings).withColumn(
        "rank", row_number().over(frequency_window)
    )
    return ranked.filter(
        col("rank") >= col("n_shingles") - max_missing_shingles(similarity)
    ).select(postings.columns)


def _assign_buckets(shared_postings: DataFrame) -> DataFrame:
    """Assign each set a bucket (``home``) so that near-duplicates are grouped together.

    The bucket identifies the longest prefix posting list of any set that shares a prefix shingle with this one.
    """
    longest_list = F.max(struct("list_length", "shingle")).over(
        Window.partitionBy("set_id")
    )
    bucket_choices = (
        shared_postings.withColumn("choice", longest_list)
        .groupBy("shingle")
        .agg(F.max("choice").alias("choice"))
    )
    bucket = F.max("choice")["shingle"].cast("string").alias("home")
    return (
        join_lookup(shared_postings, bucket_choices, ["shingle"])
        .groupBy("set_id", "n_shingles")
        .agg(bucket)
    )


def _find_oversized_buckets(buckets: DataFrame, block_shingles: int) -> DataFrame:
    """Return the sets in buckets larger than one block.

    ``votes`` flags a hash-based sample of about one block per bucket, used to compute the centroid.
    """
    block_counts = buckets.groupBy("home").agg(
        ceil(_total_set_size() / block_shingles).alias("blocks")
    )
    is_sampled = (pmod(xxhash64("set_id"), col("blocks")) == 0).alias("votes")
    return join_lookup(
        buckets, block_counts.filter(col("blocks") > 1), ["home"]
    ).select("set_id", "home", is_sampled)


def _find_cliques(
    oversized_buckets: DataFrame, shingles: Column, similarity: Similarity
) -> DataFrame:
    """Return the sets within half the maximum Jaccard distance of their bucket's centroid.

    By the triangle inequality, any two such sets in a bucket are linked, regardless of how the centroid is chosen.
    """
    samples = oversized_buckets.filter("votes").select("home", "text").groupBy("home")
    centroids = samples.applyInArrow(
        lambda block: compute_centroid(block, similarity),
        "home string, centre array<long>",
    )
    overlap = array_size(array_intersect(shingles, "centre"))
    with_overlap = with_column_no_pushdown(
        join_lookup(oversized_buckets, centroids, ["home"]), "overlap", overlap
    )
    numerator, denominator = similarity.threshold.as_integer_ratio()
    union_size = col("n_shingles") + array_size("centre") - col("overlap")
    members = with_overlap.filter(
        2 * denominator * (union_size - col("overlap"))
        <= (denominator - numerator) * union_size
    )
    return members.select(
        "set_id", "copies", concat("home", lit(_CLIQUE)).alias("clique")
    )


def _count_clique_links(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("clique").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("documents")
    )
    return join_lookup(cliques, totals, ["clique"]).selectExpr(
        "set_id", "root", "documents - copies AS links"
    )


def _find_candidate_buckets(
    shared_postings: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Pair each set with every bucket (``other``) it shares a prefix shingle with, including its own unless a clique."""
    bucketed_postings = shared_postings.join(buckets, "set_id")
    shingle_buckets = bucketed_postings.select(
        "shingle", col("home").alias("other")
    ).distinct()
    candidates = join_lookup(bucketed_postings, shingle_buckets, ["shingle"]).select(
        "set_id", "n_shingles", "home", "other"
    )
    return candidates.filter(
        (col("home") != col("other")) | ~col("home").endswith(_CLIQUE)
    ).distinct()


def _tiles(meetings: DataFrame, block_shingles: int) -> DataFrame:
    """Split both sides of each bucket pair into blocks and pair those into tiles. Two sets share at most one tile."""
    num_blocks = least(ceil(_total_set_size() / block_shingles), count("*"))
    block_counts = meetings.groupBy("home", "other").agg(num_blocks.alias("blocks"))
    other_counts = block_counts.select(
        col("other").alias("home"),
        col("home").alias("other"),
        col("blocks").alias("far"),
    )
    with_counts = join_lookup(
        meetings, block_counts.join(other_counts, ["home", "other"]), ["home", "other"]
    )
    replicated = with_counts.withColumn(
        "far_block", explode(sequence(lit(0), col("far") - 1))
    )
    own_block = concat_ws(":", "home", pmod(xxhash64("set_id"), col("blocks")))
    other_block = concat_ws(":", "other", "far_block")
    tile = concat_ws(
        " ", least(own_block, other_block), greatest(own_block, other_block)
    )
    # A block may be empty, so an explicit flag is needed to distinguish self-join tiles from two-block tiles.
    return replicated.select(
        "set_id",
        tile.alias("tile"),
        (own_block != other_block).alias("has_guests"),
        (own_block > other_block).alias("is_guest"),
    )
