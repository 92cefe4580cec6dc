import math

import numpy as np
import pytest

from eventclass.llm.queries import nearest_neighbours, top_inner_products
from eventclass.llm.search.approximation_file import ApproximationFile, exact_top_k
from eventclass.llm.search.grid import Grid
from eventclass.llm.search.prefix_forest import PrefixForest, approximate_neighbours
from eventclass.operators.relational import create_local_df
from eventclass.sources.tables import read_with_inferred_schema, table_uri
from tests.llm.support import with_conflicting_columns


def table(spark, rows, element_type="double"):
    return create_local_df(spark, rows, f"vec_id long, embedding array<{element_type}>")


def brute_force_knn(matrix, step, k):
    neighbours = []
    for query_id in range(0, len(matrix), step):
        scores = (matrix * matrix[query_id]).sum(axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return neighbours


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_bounds_contain_exact_scores_and_prune_most_vectors():
    matrix = np.random.default_rng(0).standard_normal((3000, 32))
    for query, (lower, upper) in zip(
        matrix[:20], ApproximationFile(matrix, 6).bounds(matrix[:20]), strict=True
    ):
        assert (lower <= matrix @ query).all() and (matrix @ query <= upper).all()
        assert np.count_nonzero(upper >= np.sort(matrix @ query)[-10]) < 150


@pytest.mark.parametrize(("spread", "bits"), [(2, 1), (1000, 6), (2**29, 8)])
def test_exact_search_matches_brute_force_with_ties(spark, spread, bits):
    matrix = np.random.default_rng(bits).integers(-spread, spread, (600, 8))
    matrix[200:400] = matrix[0]
    vectors_df = table(spark, enumerate(matrix.tolist()), "long")
    neighbours_df = exact_top_k(
        vectors_df.filter("vec_id % 7 = 0"),
        vectors_df,
        10,
        bits=bits,
        grid=Grid(150, 30),
    )
    assert sorted(neighbours_df.collect()) == brute_force_knn(matrix, 7, 10)


def test_prefix_forest_required_budgets_match_candidate_sets():
    matrix = np.random.default_rng(0).standard_normal((500, 16))
    forest = PrefixForest(matrix, trees=8, seed=0)
    hashes = forest.hash_queries(matrix[:10])
    for budget in (1, 50, 400, 10**6):
        for query_hashes, candidates in zip(
            hashes.T, forest.candidates(hashes, budget), strict=True
        ):
            assert list(candidates) == list(
                np.flatnonzero(
                    forest.budgets_to_find(query_hashes, np.arange(500)) <= budget
                )
            )


@pytest.mark.parametrize("norm_spread", [0, 1])
def test_approximate_search_meets_recall_target(spark, norm_spread):
    rng = np.random.default_rng(norm_spread)
    matrix = rng.standard_normal((8000, 48)) * rng.lognormal(0, norm_spread, (8000, 1))
    vectors_df = table(spark, enumerate(matrix.tolist()))
    actual = approximate_neighbours(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        20,
        trees=32,
        grid=Grid(4000, 200),
    )
    actual = actual.collect()
    assert (
        len(actual) == 400 * 20
        and recall(actual, brute_force_knn(matrix, 20, 20)) >= 0.94
    )
    assert [row.score for row in actual] == pytest.approx(
        [matrix[row.query_id] @ matrix[row.vec_id] for row in actual]
    )


def test_search_queries_agree_with_brute_force(spark, history_dir):
    rows = (
        read_with_inferred_schema(spark, history_dir, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    matrix = np.array([row.embedding for row in rows])
    assert (
        recall(
            nearest_neighbours(spark, history_dir).collect(),
            brute_force_knn(matrix, 20, 20),
        )
        >= 0.9
    )
    fixed_point = np.floor(1024 * matrix).astype(np.int64)
    assert sorted(top_inner_products(spark, history_dir).collect()) == brute_force_knn(
        fixed_point, 100, 10
    )


def test_handles_edge_case_vectors_and_conflicting_columns(spark, tmp_path):
    rows = [
        (0, [1, 0]),
        (1, [0, 0]),
        (2, [-1, 0]),
        (3, [1, 1]),
        (3, [1, 1]),
        (4, [1, 1]),
        (4, [9, 9]),
        (None, [1, 0]),
    ]
    rows += [
        (100, None),
        (200, [1, None]),
        (300, [math.nan, 1]),
        (400, [math.inf, 1]),
        (500, [1, 1, 1]),
        (600, []),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, rows, "float"), "score", "rank", "shard", "squares", "query_id"
    )
    vectors_df.write.parquet(table_uri(str(tmp_path), "embeddings"))
    assert sorted(nearest_neighbours(spark, str(tmp_path)).collect()) == [
        (0, 1, 3, 1),
        (0, 2, 4, 1),
        (0, 3, 2, -1),
    ]
    expected = [(0, 1, 3, 2**20), (0, 2, 4, 2**20), (0, 3, 1, 0), (0, 4, 2, -(2**20))]
    assert sorted(top_inner_products(spark, str(tmp_path)).collect()) == expected


@pytest.mark.parametrize("search", [exact_top_k, approximate_neighbours])
def test_empty_input_returns_no_neighbours(spark, search):
    assert search(table(spark, []), table(spark, []), 3).collect() == []
    assert search(table(spark, [(1, [1])]), table(spark, []), 3).collect() == []
