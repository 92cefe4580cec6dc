"""Approximate nearest-neighbour search with an LSH Forest (Bawa, Condie and Ganesan, 2005).

Each tree is a sorted array of the vectors' random-hyperplane hashes. A query descends each tree to its longest matching
prefix, then ascends all trees synchronously, one bit at a time, until the subtrees hold enough entries to meet the
candidate budget. The budget is tuned against brute-force search, so recall holds regardless of the data distribution.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from eventclass.llm.common.batches import concatenated_ranges
from eventclass.llm.search.grid import Grid, Vectors, top_k_per_query, get_valid_vectors

log = logging.getLogger(__name__)

HASH_BITS = 32
_QUERIES_PER_BATCH = 1024


class PrefixForest:
    """An LSH index for maximum inner product search over matrix rows, which must be non-zero."""

    def __init__(self, matrix: np.ndarray, trees: int, seed: int):
        self._planes = np.random.default_rng(seed).standard_normal(
            (trees, matrix.shape[1] + 1, HASH_BITS), np.float32
        )
        # Add a dimension that gives every row unit norm, so the largest inner product has the smallest angle.
        norms = np.linalg.norm(matrix, axis=1)
        augmented = np.column_stack(
            [matrix / norms.max(), np.sqrt(1 - (norms / norms.max()) ** 2)]
        )
        self._strings = self._hash(augmented)
        order = np.argsort(self._strings, axis=1)
        self._sorted = np.take_along_axis(self._strings, order, axis=1).ravel()
        self._rows = order.ravel()

    def _hash(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one row of hashes per tree, prefixed with the tree index so all trees can share one sorted array."""
        unit_vectors = unit_vectors.astype(np.float32)
        hashes = [
            np.packbits(unit_vectors @ planes > 0, axis=1).view(">u4")[:, 0]
            for planes in self._planes
        ]
        return np.array(hashes, np.int64) + (
            np.arange(len(hashes))[:, None] << HASH_BITS
        )

    def hash_queries(self, queries: np.ndarray) -> np.ndarray:
        """Return the query hashes, one column per query."""
        return self._hash(
            np.pad(
                queries / np.linalg.norm(queries, axis=1, keepdims=True),
                [(0, 0), (0, 1)],
            )
        )

    def _subtrees(
        self, hashes: np.ndarray, depth: int | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of the range that shares its first ``depth`` bits with each hash."""
        width = 1 << (HASH_BITS - depth)
        starts = np.searchsorted(self._sorted, hashes & -width)
        return starts, np.searchsorted(self._sorted, (hashes & -width) + width) - starts

    def candidates(self, hashes: np.ndarray, budget: int) -> Iterator[np.ndarray]:
        """Yield each query's candidate row indices at the greatest depth where its subtrees hold ``budget`` entries."""
        insertion_points = np.searchsorted(self._sorted, hashes)
        adjacent_xors = (
            self._sorted.take(insertion_points + offset, mode="clip") ^ hashes
            for offset in (-1, 0)
        )
        max_depths = _common_prefix_length(np.minimum(*adjacent_xors))
        starts = np.zeros_like(insertion_points)
        sizes = np.zeros_like(insertion_points)
        for depth in range(max_depths.max(), -1, -1):
            should_expand = (max_depths >= depth) & (sizes.sum(axis=0) < budget)
            starts[should_expand], sizes[should_expand] = self._subtrees(
                hashes[should_expand], depth
            )
        for query_starts, query_sizes in zip(starts.T, sizes.T, strict=True):
            is_candidate = np.zeros(self._strings.shape[1], bool)
            is_candidate[self._rows[concatenated_ranges(query_starts, query_sizes)]] = (
                True
            )
            yield np.flatnonzero(is_candidate)

    def budgets_to_find(self, hashes: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the minimum budget at which each given row becomes a candidate for a single query's ``hashes``."""
        depths = _common_prefix_length(
            (self._strings[:, indices] ^ hashes[:, None]).min(axis=0)
        )
        _, child_sizes = self._subtrees(
            hashes[:, None], np.minimum(depths + 1, HASH_BITS)
        )
        return np.where(depths < HASH_BITS, child_sizes.sum(axis=0), 0) + 1


def _common_prefix_length(hash_xor: np.ndarray) -> np.ndarray:
    return HASH_BITS - np.frexp(hash_xor)[1].astype(np.int64)


def approximate_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    recall: float = 0.97,
    tuning_queries: int = 200,
    trees: int = 128,
    seed: int = 0,
    grid: Grid = Grid(),
) -> DataFrame:
    """Find the approximate top ``k`` vectors by inner product for each query.

    Both inputs need vec_id and embedding; other columns are ignored. Every vector is indexed. Up to ``tuning_queries``
    queries are sampled by hash and searched by brute force to get ground truth. All queries then use the candidate
    budget needed to reach the target ``recall`` on that sample.

    Returns query_id, rank (1-based), vec_id and the exact double-precision score, with ties broken by ascending vec_id.
    Self-matches are excluded. If at most ``k`` other vectors have the query's dimension, all are returned. Rows are
    dropped if the id is null, the vector is null or zero, or a component is null or non-finite. Duplicate ids keep the
    lexicographically smallest vector. Empty input gives empty output.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError(
            f"k must be positive and recall above 0 and at most 1, got {k} and {recall}"
        )
    valid_condition = "squares > 0 AND squares < double('inf')"
    queries, vectors = (
        get_valid_vectors(df, "double", valid_condition) for df in (queries, vectors)
    )

    def search_brute_force(
        block: Vectors, shard: Vectors
    ) -> Iterator[tuple[np.ndarray, ...]]:
        forest = PrefixForest(shard.matrix, trees, seed)
        for query_id, query, hashes in zip(
            *block, forest.hash_queries(block.matrix).T, strict=True
        ):
            indices, scores = shard.best(
                query, np.flatnonzero(shard.ids != query_id), k
            )
            yield indices, scores, forest.budgets_to_find(hashes, indices)

    sample = queries.orderBy(xxhash64("vec_id")).limit(tuning_queries)
    ground_truth = top_k_per_query(
        grid.search(sample, vectors, search_brute_force, score="double", budget="long"),
        k,
    )
    min_budgets = sorted(
        budget for (budget,) in ground_truth.select("budget").collect()
    ) or [0]
    # Each row has one entry per tree, so the lower bound guarantees k candidates besides the query itself.
    budget = max(min_budgets[math.ceil(recall * len(min_budgets)) - 1], trees * (k + 1))
    log.info(
        "%d entries a shard give a recall of %.3f on the sample",
        budget,
        np.mean(np.array(min_budgets) <= budget),
    )

    def search_shard(
        block: Vectors, shard: Vectors
    ) -> Iterator[tuple[np.ndarray, ...]]:
        forest = PrefixForest(shard.matrix, trees, seed)
        for start in range(0, len(block.ids), _QUERIES_PER_BATCH):
            ids, matrix = (array[start : start + _QUERIES_PER_BATCH] for array in block)
            candidates = forest.candidates(forest.hash_queries(matrix), budget)
            for query_id, query, indices in zip(ids, matrix, candidates, strict=True):
                yield shard.best(query, indices[shard.ids[indices] != query_id], k)

    return top_k_per_query(
        grid.search(queries, vectors, search_shard, score="double"), k
    )
