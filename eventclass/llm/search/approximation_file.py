"""Exact top-k search with vector-approximation files (Weber, Schek and Blott, 1998).

Each vector is quantised to a grid cell using a few bits per dimension. Scanning the cells gives lower and upper bounds
on every score. Candidates are then scored exactly, highest upper bound first, until none can reach the k-th best score.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from eventclass.llm.search.grid import Grid, Vectors, top_k_per_query, get_valid_vectors

# Limits the number of score bounds held in memory at once.
_BOUNDS_PER_BATCH = 2**20


class ApproximationFile:
    """Matrix rows quantised to grid cells, with ``2 ** bits`` roughly equal-frequency bins per dimension."""

    def __init__(self, matrix: np.ndarray, bits: int):
        values = matrix.astype(np.float64)
        edges = np.sort(values, axis=0)[
            np.linspace(0, len(values) - 1, 2**bits + 1).round().astype(int)
        ]
        self._cells = np.empty(matrix.shape, np.uint8)
        for dimension, column in enumerate(values.T):
            self._cells[:, dimension] = np.searchsorted(edges[1:-1, dimension], column)
        self._centres = (edges[:-1] + edges[1:]) / 2
        # Pad the cells by more than the worst-case floating-point error of an inner product.
        tolerance = (
            4
            * (matrix.shape[1] + 2)
            * np.finfo(np.float64).eps
            * (np.abs(edges[:-1]) + np.abs(edges[1:]))
        )
        self._radii = np.diff(edges, axis=0) / 2 + tolerance

    def bounds(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, yield lower and upper bounds on its inner product with every row."""
        centres, radii = (
            np.take_along_axis(table, self._cells, axis=0)
            for table in (self._centres, self._radii)
        )
        batch_size = max(1, _BOUNDS_PER_BATCH // len(centres))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(np.float64)
            for estimate, max_error in zip(
                batch @ centres.T, np.abs(batch) @ radii.T, strict=True
            ):
                yield estimate - max_error, estimate + max_error


def refine_candidates(
    shard: Vectors,
    query: np.ndarray,
    indices: np.ndarray,
    bounds: tuple[np.ndarray, np.ndarray],
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` of the given row indices and their exact scores, using ``bounds`` to prune candidates."""
    lower, upper = bounds
    if len(indices) > k:
        indices = indices[upper[indices] >= np.partition(lower[indices], -k)[-k]]
    candidates = indices[np.argsort(-upper[indices])]
    top_indices, scores = shard.best(query, candidates[:k], k)
    num_scored = k
    # A row whose upper bound equals the k-th score can still win the tie-break.
    while num_scored < len(candidates) and upper[candidates[num_scored]] >= scores[-1]:
        top_indices, scores = shard.best(
            query, np.append(top_indices, candidates[num_scored : 2 * num_scored]), k
        )
        num_scored *= 2
    return top_indices, scores


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    bits: int = 6,
    grid: Grid = Grid(),
) -> DataFrame:
    """Find the exact top ``k`` vectors by inner product for each query.

    Both inputs need vec_id and embedding; other columns are ignored. Scores are exact 64-bit integers if both inputs
    have integer embeddings, and doubles otherwise. ``bits`` (1 to 8) and ``grid`` do not affect the result.

    Returns query_id, rank (1-based), vec_id and score, with ties broken by ascending vec_id. Self-matches are excluded.
    If at most ``k`` other vectors have the query's dimension, all are returned. Zero vectors are included. Rows are
    dropped if the id or vector is null, a component is null or non-finite, or the squared norm overflows the score
    type. Duplicate ids keep the lexicographically smallest vector. Empty input gives empty output.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError(
            f"k must be positive and bits between 1 and 8, got {k} and {bits}"
        )
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    )
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    score_type, overflow_limit = (
        ("long", "9.2e18") if is_integral else ("double", "double('inf')")
    )
    queries, vectors = (
        get_valid_vectors(df, score_type, f"squares < {overflow_limit}")
        for df in (queries, vectors)
    )

    def search_shard(
        block: Vectors, shard: Vectors
    ) -> Iterator[tuple[np.ndarray, ...]]:
        approximations = ApproximationFile(shard.matrix, bits)
        for query_id, query, bounds in zip(
            *block, approximations.bounds(block.matrix), strict=True
        ):
            yield refine_candidates(
                shard, query, np.flatnonzero(shard.ids != query_id), bounds, k
            )

    return top_k_per_query(
        grid.search(queries, vectors, search_shard, score=score_type), k
    )
