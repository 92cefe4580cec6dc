"""Exact Jaccard similarity self-join on word shingles, with matching documents clustered into connected components.

1. Deduplicate identical shingle sets, and prune sets with too many unshared shingles to match any other set.
2. Apply prefix filtering: two sets can match only if they share one of their rarest shingles (shortest posting lists).
3. Group candidates into tiles of bounded size. Near-duplicates are shuffled as blocks rather than pairs, and those
   close to the centre of a large cluster are linked without pairwise comparison.
4. Run the T-occurrence search in each tile and emit a spanning forest of its links, then compute connected components.

Shingles are compared by 64-bit hash and whole sets by 128-bit hash. There are no other approximations and no caps.
"""

import functools
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from eventclass.llm.common.batches import SMALL_BATCHES, map_texts
from eventclass.llm.common.documents import document_key
from eventclass.llm.common.shingles import shingle_sets
from eventclass.llm.dedup.components import connected_components
from eventclass.llm.dedup.jaccard_links import (
    max_missing_shingles,
    to_list_array,
    find_links,
)
from eventclass.llm.dedup.jaccard_tiles import Similarity
from eventclass.operators.relational import max_row_per_key, join_lookup
from eventclass.runtime.session import default_settings
from eventclass.runtime.workspace import Keep, materialize, scratch_tables

_PROFILE_SCHEMA = (
    "struct<n_shingles: long, fingerprint: binary, witnesses: array<long>>"
)


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Link ``docs`` (doc_id, text) whose ``width``-word shingle sets have Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than ``width`` words forms one shingle.
    Each task holds two blocks of about ``block_shingles`` shingles at a time; block size does not affect the result.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id in its connected component)
    and n_links (the number of other rows it matches, including exact duplicates). Null texts and texts with no words
    never match. Duplicate rows match each other. Rows with a null doc_id are included, but component_id is null only
    if every ID in the component is null. Other columns are ignored, and empty input produces empty output.
    """
    clustered = _cluster_documents(docs, width, threshold, block_shingles)
    return clustered.select(
        "doc.doc_id",
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Keep the row with the smallest doc_id in each ``jaccard_join`` component, preserving all columns."""
    linked = _cluster_documents(docs, width, threshold, block_shingles).filter(
        col("n_links") > 0
    )
    leader_flags = linked.select(
        "doc", (col("doc") == col("leader")).alias("leads")
    ).distinct()
    flagged_docs = join_lookup(
        docs.select(document_key().alias("doc"), struct("*").alias("row")),
        leader_flags,
        ["doc"],
        "left",
    )
    leaders = max_row_per_key(flagged_docs.filter(col("leads")), ["doc"], ["row"])
    return (
        flagged_docs.filter(col("leads").isNull()).unionByName(leaders).select("row.*")
    )


def _cluster_documents(
    docs: DataFrame, width: int, threshold: float, block_shingles: int
) -> DataFrame:
    """Return each row's key (``doc``), n_shingles, n_links and the key of its component's representative (``leader``)."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"width must be positive and threshold above 0 and at most 1, got {width} and {threshold}"
        )
    similarity = Similarity(width, Fraction(threshold).limit_denominator(10**6))
    spark = docs.sparkSession
    with default_settings(spark, SMALL_BATCHES), scratch_tables(
        spark, "jaccard-join"
    ) as checkpoint:
        profile = map_texts(
            spark,
            functools.partial(_profile_texts, similarity=similarity),
            _PROFILE_SCHEMA,
        )
        profiled = docs.select(
            document_key().alias("doc"), profile.alias("profile")
        ).select("doc", "profile.*")
        profiles = checkpoint(
            profiled.withColumn("set_id", monotonically_increasing_id())
        )
        sets = checkpoint(_deduplicate_sets(profiles))
        candidates = checkpoint(
            _join_texts(
                sets.join(
                    _find_isolated_sets(profiles, similarity), "set_id", "left_anti"
                ),
                docs,
            )
        )
        link_results = checkpoint(
            find_links(candidates, similarity, block_shingles, checkpoint)
        )
        clustered = join_lookup(
            profiles,
            _cluster_sets(sets, link_results, checkpoint),
            ["fingerprint"],
            "left",
        ).select(
            "doc",
            "n_shingles",
            coalesce("n_links", lit(0)).alias("n_links"),
            coalesce("leader", "doc").alias("leader"),
        )
        return materialize(clustered, "jaccard-groups")


def _profile_texts(texts: pa.Array, similarity: Similarity) -> pa.Array:
    """Return each text's shingle count, set fingerprint and ``witnesses`` (its shingles below a fixed hash cutoff).

    The sampled fraction is twice the fraction of shingles a match may lack, which is enough to prune most sets.
    """
    sets = shingle_sets(texts, similarity.width)
    hash_cutoff = np.uint64(min(int(2 * (1 - similarity.threshold) * 2**64), 2**64 - 1))
    fields = {
        "n_shingles": pa.array([len(shingles) for shingles in sets], pa.int64()),
        "fingerprint": pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        ),
        "witnesses": to_list_array(
            [shingles[: shingles.searchsorted(hash_cutoff)] for shingles in sets]
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set: fingerprint, n_shingles, copies, and its first row's key and set_id."""
    sort_key = struct(isnull("doc.doc_id").alias("unnamed"), "doc")
    grouped = profiles.filter(col("n_shingles") > 0).groupBy(
        "fingerprint", "n_shingles"
    )
    deduplicated = grouped.agg(
        count("*").alias("copies"),
        F.min(struct(sort_key.alias("first"), "set_id")).alias("row"),
    )
    return deduplicated.select("fingerprint", "n_shingles", "copies", "row.*")


def _find_isolated_sets(profiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the IDs of sets with too many unshared shingles to reach the similarity threshold with any other row."""
    postings = profiles.select("set_id", explode("witnesses").alias("shingle"))
    doc_frequencies = postings.groupBy("shingle").agg(
        F.min("set_id").alias("set_id"), count("*").alias("rows")
    )
    unshared_counts = doc_frequencies.filter(col("rows") == 1).groupBy("set_id").count()
    set_stats = unshared_counts.join(profiles.select("set_id", "n_shingles"), "set_id")
    return set_stats.filter(col("count") > max_missing_shingles(similarity)).select(
        "set_id"
    )


def _join_texts(sets: DataFrame, docs: DataFrame) -> DataFrame:
    representatives = sets.select("first.doc", "set_id", "n_shingles", "copies")
    return (
        join_lookup(
            docs.select(document_key().alias("doc"), "text"), representatives, ["doc"]
        )
        .drop("doc")
        .distinct()
    )


def _cluster_sets(
    sets: DataFrame, link_results: DataFrame, checkpoint: Keep
) -> DataFrame:
    """Return the per-row link count and component representative (``leader``) for each fingerprint that has links."""
    edges = link_results.filter(col("root") < col("set_id")).selectExpr(
        "set_id AS node", "root AS parent"
    )
    roots = connected_components(edges, checkpoint).selectExpr(
        "node AS set_id", "parent AS root"
    )
    link_counts = link_results.groupBy("set_id").agg(F.sum("links").alias("links"))
    clustered = (
        sets.join(roots, "set_id", "left")
        .join(link_counts, "set_id", "left")
        .select(
            "fingerprint",
            "first",
            coalesce("root", "set_id").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    linked = checkpoint(clustered.filter(col("n_links") > 0))
    leaders = linked.groupBy("root").agg(F.min("first")["doc"].alias("leader"))
    return join_lookup(linked, leaders, ["root"]).select(
        "fingerprint", "n_links", "leader"
    )
