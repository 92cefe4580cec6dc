"""Pack documents into token sequences, splitting only those that exceed the sequence capacity."""

import os

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from eventclass.llm.common.batches import SMALL_BATCHES, map_texts
from eventclass.llm.packing.linear_grouping import Placement, plan_packing
from eventclass.llm.packing.tokenizing import ID_TYPE, encoder_for
from eventclass.operators.relational import broadcast_if_small, create_local_df
from eventclass.runtime.session import default_settings
from eventclass.runtime.workspace import materialize

CAPACITY = 2048
_TOKENIZER_FILE = "byte_bpe_50k.json"
# Larger batches have a higher share of duplicate words, which are encoded only once.
_ENCODED_BYTES = 2**22
_MAX_BROADCAST_PLACEMENTS = 1_000_000


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text), append ``eos_token_id``, and split documents that exceed ``capacity``.

    Returns doc_id, piece (0-based), start (token offset in the document), length and ``ids`` (little-endian uint32).
    Only a document's first piece may be shorter than the capacity. Null text is treated as empty and yields only the
    EOS token. Every row is processed, even with a null or duplicate doc_id; other columns are ignored.

    ``tokenizer_path`` must be readable by the executors. It defaults to the 50k vocabulary in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE)
    eos_bytes = eos_token_id.to_bytes(ID_TYPE.itemsize, "little")
    piece_bytes = capacity * ID_TYPE.itemsize

    def split_ids(ids: bytes) -> list[bytes]:
        return [
            ids[max(0, end - piece_bytes) : end]
            for end in reversed(range(len(ids), 0, -piece_bytes))
        ]

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(
            [split_ids(ids + eos_bytes) for ids in encoder_for(path).encode(texts)],
            pa.list_(pa.binary()),
        )

    pieces = map_texts(
        docs.sparkSession, encode, "array<binary>", slice_bytes=_ENCODED_BYTES
    )
    # Use an outer explode: with a plain one, Catalyst infers a non-empty filter that tokenises every row again.
    return (
        docs.select("doc_id", pieces.alias("pieces"))
        .withColumn("head", expr(f"length(pieces[0]) div {ID_TYPE.itemsize}"))
        .selectExpr("doc_id", "head", "posexplode_outer(pieces) AS (piece, ids)")
        .selectExpr(
            "doc_id",
            "piece",
            f"greatest(head + (piece - 1L) * {capacity}, 0L) AS start",
            f"length(ids) div {ID_TYPE.itemsize} AS length",
            "ids",
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    *,
    groups: int = 512,
    small_share: float = 0.25,
) -> DataFrame:
    """Pack rows contiguously by ``length``, adding a 0-based ``sequence_id`` and an ``offset`` within that sequence.

    Only the length histogram is collected to the driver; see ``plan_packing`` for the two tuning parameters. Pieces are
    matched to placements by their rank within each length. Ranks are computed per input partition to avoid skew on
    common lengths. Partitioning only affects how pieces of equal length are ordered among their slots.

    Existing ``sequence_id`` and ``offset`` columns are overwritten; all others are preserved. Duplicate rows are placed
    separately, and empty input gives empty output. Raises ``ValueError`` if a length is null or not between 1 and
    ``capacity``.
    """
    spark = pieces.sparkSession
    keyed = pieces.select(
        struct("*").alias("row"), "length", spark_partition_id().alias("split")
    )
    with default_settings(spark, SMALL_BATCHES):
        materialized = materialize(keyed, "pieces", compression="zstd")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = create_local_df(
        spark, plan_packing(histogram, capacity, groups, small_share), schema
    )
    relative_rank = col("rank") - col("first_rank")
    placed = _rank_within_length(materialized).join(
        broadcast_if_small(plan, _MAX_BROADCAST_PLACEMENTS), "length"
    )
    placed = placed.withColumn("place", relative_rank).filter(
        relative_rank.between(0, col("pieces") - 1)
    )
    row = (
        col("row")
        .withField("sequence_id", expr("first_sequence + place div per_sequence"))
        .withField("offset", expr("first_offset + place % per_sequence * length"))
    )
    return placed.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: sequence_id, concatenated ``ids``, doc_ids and lengths."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .withColumn("ids", concatenated_ids)
        .selectExpr(
            "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.length AS lengths"
        )
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a 0-based ``rank`` among pieces of the same length."""
    keys = ["length", "split"]
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("split")
    ) - col("count")
    offsets = pieces.groupBy(*keys).count().select(*keys, rank_offset.alias("before"))
    local_rank = (
        row_number().over(Window.partitionBy(*keys).orderBy(xxhash64("row"))) - 1
    )
    return (
        pieces.withColumn("within", local_rank)
        .join(offsets, keys)
        .withColumn("rank", expr("before + within"))
    )
