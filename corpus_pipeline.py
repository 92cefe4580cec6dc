"""Five-stage pipeline from raw documents to packed sequence pieces, materializing a table after each stage.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory, and returns the next stage's input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from eventclass.llm.common.batches import SMALL_BATCHES
from eventclass.llm.dedup.jaccard import drop_near_duplicates
from eventclass.llm.dedup.lines import dedup_lines
from eventclass.llm.filtering.toxicity import drop_toxic
from eventclass.llm.mixing import assign_cyclic_weights, mix_sources, materialize_mix
from eventclass.llm.packing.sequences import tokenize_and_split, pack_pieces
from eventclass.llm.queries import SOURCE_WEIGHTS, train_toxicity_model
from eventclass.runtime.session import default_settings
from eventclass.runtime.workspace import materialize
from eventclass.sources.tables import read_with_inferred_schema

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Drop lightly edited lines too: removing only identical lines would stop a near duplicate from matching its original.
NEAR_DUPLICATE_WORD_EDITS = 8


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Null and empty texts are kept."""
    # Other stages run their Python code eagerly. This one is lazy, so its batch-size defaults must stay on the session.
    for key, value in SMALL_BATCHES.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return drop_toxic(
        docs.select(DOCUMENT_COLUMNS), train_toxicity_model(spark, sf_dir)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines within one character edit or a few word edits of an earlier line, and documents this leaves blank."""
    has_removed_lines = col("removed_lines") > 0
    deduplicated_df = dedup_lines(
        docs.select(DOCUMENT_COLUMNS), max_word_edits=NEAR_DUPLICATE_WORD_EDITS
    )
    filtered_df = deduplicated_df.filter(~has_removed_lines | col("text").rlike(r"\S"))
    n_chars = when(has_removed_lines, length("text")).otherwise(col("n_chars"))
    return filtered_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (Jaccard 0.8 on 5-word shingles), plus any without words."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), width=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Each appears up to three times, with its original doc_id.

    A null source is treated as a separate source, and documents without words are excluded.
    """
    return materialize_mix(
        mix_sources(
            docs.select(DOCUMENT_COLUMNS), assign_cyclic_weights(docs, SOURCE_WEIGHTS)
        )
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the pieces into sequences. Null text is treated as empty.

    Pieces keep their token ``ids``, so the result can be passed directly to ``assemble_sequences``.
    """
    return pack_pieces(tokenize_and_split(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Extra columns are dropped; empty input gives an empty result."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    with default_settings(spark, SMALL_BATCHES):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
