"""Sharded vector search: run every query block against every shard and merge the results."""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from eventclass.operators.relational import top_n_per_key
from eventclass.runtime.shipping import ship_package
from eventclass.runtime.workspace import materialize


class Vectors(NamedTuple):
    """A batch of vectors stored as matrix rows, sorted by ascending id."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> "Vectors":
        """Build from a non-empty Arrow table (vec_id, embedding) of vectors with the same dimension."""
        table = table.sort_by("vec_id")
        values = pc.list_flatten(table["embedding"]).to_numpy()
        return cls(
            table["vec_id"].to_numpy(),
            values.reshape(len(table), len(values) // len(table)),
        )

    def best(
        self, query: np.ndarray, indices: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` of ``indices`` by inner product and their scores, breaking ties by ascending id."""
        # Unlike a matrix product, einsum sums every row in the same order, so identical vectors get identical scores.
        scores = np.einsum("ij,j->i", self.matrix.take(indices, axis=0), query)
        if len(indices) > k:
            is_candidate = scores >= np.partition(scores, -k)[-k]
            indices = indices[is_candidate]
            scores = scores[is_candidate]
        order = np.lexsort((indices, -scores))[:k]
        return indices[order], scores[order]


# Takes a query block and a shard. Yields, in query order, the matching row indices and one array per extra column.
type TileSearch = Callable[[Vectors, Vectors], Iterable[tuple[np.ndarray, ...]]]


def get_valid_vectors(df: DataFrame, element_type: str, condition: str) -> DataFrame:
    """Materialize the vectors (vec_id, embedding) whose squared norm, ``squares``, satisfies the SQL ``condition``.

    Rows with a null id, vector or component are dropped. Duplicate ids keep the lexicographically smallest vector.
    """
    squared_norm = aggregate(
        col("embedding").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    with_norms = df.select(
        col("vec_id").cast("long"), "embedding", squared_norm.alias("squares")
    )
    valid = (
        with_norms.filter(f"vec_id IS NOT NULL AND {condition}")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("v"))
    )
    return materialize(valid, "vectors").select(
        "vec_id", col("v").cast(f"array<{element_type}>").alias("embedding")
    )


@dataclass(frozen=True)
class Grid:
    """Target vector and query counts per task. Both are hash-partitioned by id, so duplicate vectors cause no skew."""

    shard_rows: int = 16_384
    block_queries: int = 65_536

    def search(
        self,
        queries: DataFrame,
        vectors: DataFrame,
        search_fn: TileSearch,
        **columns: str,
    ) -> DataFrame:
        """Run ``search_fn`` on each shard and return query_id, vec_id and the extra ``columns`` (given as name=type).

        Queries are only compared with vectors of the same dimension.
        """
        ship_package(vectors.sparkSession)
        num_buckets = {
            "shard": max(1, math.ceil(vectors.count() / self.shard_rows)),
            "block": max(1, math.ceil(queries.count() / self.block_queries)),
        }

        def group_by_tile(df: DataFrame, hash_col: str, fanout_col: str):
            bucket = pmod(xxhash64("vec_id"), num_buckets[hash_col])
            bucketed = df.withColumns(
                {"dimensions": size("embedding"), hash_col: bucket}
            )
            replicated = bucketed.withColumn(
                fanout_col,
                explode(
                    sequence(lit(0).cast("long"), lit(num_buckets[fanout_col] - 1))
                ),
            )
            return replicated.groupBy("dimensions", "shard", "block")

        def search_tile(query_table: pa.Table, shard_table: pa.Table) -> pa.Table:
            if not len(query_table) or not len(shard_table):
                return pa.table({})
            block = Vectors.from_table(query_table)
            shard = Vectors.from_table(shard_table)
            indices, *values = zip(*search_fn(block, shard), strict=True)
            pairs = [
                np.repeat(block.ids, [len(matches) for matches in indices]),
                shard.ids[np.concatenate(indices)],
            ]
            return pa.table(
                [*pairs, *map(np.concatenate, values)], ["query_id", "vec_id", *columns]
            )

        schema = ", ".join(
            ["query_id long", "vec_id long", *map(" ".join, columns.items())]
        )
        tiles = group_by_tile(queries.toDF(*queries.columns), "block", "shard").cogroup(
            group_by_tile(vectors, "shard", "block")
        )
        return tiles.applyInArrow(search_tile, schema)


def top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per query by score with a 1-based ``rank``, breaking ties by ascending vec_id."""
    ranked = top_n_per_key(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", *candidates.columns[1:])
