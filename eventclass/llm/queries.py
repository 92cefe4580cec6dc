"""Queries that run the corpus operators with production settings over the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, length, transform, when

from eventclass.llm.dedup.jaccard import jaccard_join
from eventclass.llm.dedup.lines import dedup_lines
from eventclass.llm.filtering.quality import fit_quality, score_quality
from eventclass.llm.filtering.toxicity import (
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from eventclass.llm.html.extraction import extract_main_text, fit_block_classifier
from eventclass.llm.mixing import assign_cyclic_weights, mix_sources
from eventclass.llm.packing.sequences import tokenize_and_split, pack_pieces
from eventclass.llm.search.approximation_file import exact_top_k
from eventclass.llm.search.prefix_forest import approximate_neighbours
from eventclass.sources.tables import read_with_inferred_schema

SOURCE_WEIGHTS = (1, 2, 3)
LINE_WORD_EDITS = 3


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with cyclic source weights (1, 2, 3, 1, ...)."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    mix = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents, removing lines within one character edit or a few word edits of an earlier line."""
    return dedup_lines(
        read_with_inferred_schema(spark, data_dir, "documents"),
        max_word_edits=LINE_WORD_EDITS,
    ).withColumn("n_chars", length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, linking at Jaccard >= 0.9 on three-word shingles."""
    return jaccard_join(
        read_with_inferred_schema(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def is_held_out() -> Column:
    """Return a predicate selecting the 20% of doc_ids held out for model evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on labelled documents, excluding the holdout set."""
    labels = read_with_inferred_schema(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_with_inferred_schema(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans."""
    scored = score_toxicity(
        read_with_inferred_schema(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "spans"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's text quality using a model trained without labels."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    return score_quality(docs, fit_quality(docs)).select("doc_id", "score", "keep")


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return the sequence and offset of each document piece, with its token ids replaced by a checksum."""
    return pack_pieces(
        tokenize_and_split(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing layout of all documents in 2,048-token sequences."""
    return packing_layout(read_with_inferred_schema(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_with_inferred_schema(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_classifier(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_with_inferred_schema(spark, data_dir, "embeddings")
    return approximate_neighbours(vectors.filter(col("vec_id") % 20 == 0), vectors, 20)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise vectors to steps of 1/1024 and find the exact top 10 inner products for each id divisible by 100."""

    def to_fixed_point(component: Column) -> Column:
        scaled = component.cast("double") * 1024
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    vectors = read_with_inferred_schema(spark, data_dir, "embeddings").withColumn(
        "embedding", transform("embedding", to_fixed_point)
    )
    return exact_top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, 10)
