import itertools
import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from eventclass.errors import ModelNotFound, ModelTooLarge
from eventclass.model.catalog import MODELS_PER_TASK, ModelCatalog
from eventclass.model.explanation import describe_models
from eventclass.model.nodes import collect_nodes
from eventclass.model.scoring import score_with_models, with_predictions
from eventclass.operators.relational import create_local_df
from tests.support.brute_force import (
    mean_leaf_probability,
    get_decision_path,
    class_probability,
)
from tests.support.builders import (
    append_parquet_file,
    make_forest,
    make_leaf,
    make_model_row,
    random_tree,
    make_stump,
    table,
    make_feature_vector,
)
from tests.support.comparison import assert_rows

TREES = [random_tree(random.Random(depth), depth) for depth in range(11)]


def _random_features(count):
    return np.random.default_rng(0).choice(np.arange(-8, 9) / 4, (count, 30))


@pytest.mark.parametrize("count", [0, 1, 63, 64, 65, 4096, 4200])
def test_scores_match_reference_tree_traversal(count):
    features = _random_features(count)
    assert make_forest(TREES).fraud_scores(features) == pytest.approx(
        [mean_leaf_probability(TREES, row) for row in features]
    )


@pytest.mark.parametrize("depth", [16, 20, 70])
def test_deep_tree_has_correct_scores_and_max_depth(spark, depth):
    splits = [
        (1, level / 4, 2 * level + 1, 2 * level + 2, 1.0, 1.0) for level in range(depth)
    ]
    skewed_tree = [
        *(
            node
            for level, split in enumerate(splits)
            for node in (split, make_leaf(1.0, level))
        ),
        make_leaf(0.0, 1.0),
    ]
    features = np.array(
        [make_feature_vector(v1=level / 4) for level in range(depth + 2)]
    )
    trees = [skewed_tree, *TREES]
    assert make_forest(trees).fraud_scores(features) == pytest.approx(
        [mean_leaf_probability(trees, row) for row in features]
    )
    models_df = table(spark, "saved_models", [make_model_row(1, 0)])
    trees_df = table(spark, "forest_trees", [(1, 0, skewed_tree)])
    assert describe_models(models_df, trees_df).first().max_depth == depth


def test_scoring_applies_scaler_and_label_order():
    features = _random_features(200)
    scaled = (features - 0.5) / 2
    scaled[:, 3] = 0
    forest = make_forest(
        TREES, (1, 0), make_feature_vector(0.5), make_feature_vector(2.0, v3=0.0)
    )
    assert forest.fraud_scores(features) == pytest.approx(
        [mean_leaf_probability(TREES, row, label=0) for row in scaled]
    )


def test_contributions_are_attributed_to_split_features():
    features = _random_features(20)
    expected = np.zeros(features.shape)
    for (row_index, row), tree in itertools.product(enumerate(features), TREES):
        for node, child in itertools.pairwise(get_decision_path(tree, row)):
            expected[row_index, node[0]] += (
                class_probability(child) - class_probability(node)
            ) / len(TREES)
    forest = make_forest(TREES)
    assert forest.contributions(features) == pytest.approx(expected)
    assert forest.base_score + expected.sum(axis=1) == pytest.approx(
        forest.fraud_scores(features)
    )


def test_scores_by_size_uses_first_n_trees():
    features = _random_features(50)
    sizes = [1, 4, 100]
    expected = [
        [mean_leaf_probability(TREES[:size], row) for size in sizes] for row in features
    ]
    assert make_forest(TREES).scores_by_size(features, sizes) == pytest.approx(
        np.array(expected)
    )


@pytest.mark.parametrize(
    ("trees", "class_order", "answer"),
    [
        ([make_stump()], (0, 1), (1.0, 1, 0.8)),
        ([make_stump()], (1, 0), (1.0, 0, 0.2)),
        (
            [[make_leaf(1, 9)], [make_leaf(7, 3)], [make_leaf(7, 3)]],
            (0, 1),
            (0.0, 0, 0.5),
        ),
        (
            [[make_leaf(1, 9)], [make_leaf(7, 3)], [make_leaf(7, 3)]],
            (1, 0),
            (0.0, 1, 0.5),
        ),
    ],
)
def test_labels_map_to_classes_and_ties_resolve_to_label_0(
    spark, trees, class_order, answer
):
    df = create_local_df(
        spark,
        [(1, None), (2, make_feature_vector(amount=500.0)), (3, None)],
        "id int, features array<double>",
    )
    predictions_df = with_predictions(
        df.coalesce(1), make_forest(trees, class_order), col("features")
    ).drop("features")
    assert_rows(
        predictions_df, [(1, None, None, None), (2, *answer), (3, None, None, None)]
    )


def test_wrong_feature_count_raises(spark):
    df = create_local_df(spark, [([1.0] * 15,)] * 2, "features array<double>").coalesce(
        1
    )
    with pytest.raises(PythonException, match="takes 30 features"):
        with_predictions(df, make_forest([make_stump()]), col("features")).collect()


def test_model_exceeding_max_nodes_raises(spark):
    with pytest.raises(ModelTooLarge):
        collect_nodes(spark.range(11), max_nodes=10)


def test_latest_raises_on_empty_catalog(spark, tmp_path):
    with pytest.raises(ModelNotFound):
        ModelCatalog(spark, append_parquet_file(tmp_path, "saved_models", [])).latest()


def test_scores_all_models_when_count_exceeds_per_task_limit(spark, tmp_path):
    model_ids = range(MODELS_PER_TASK + 2)
    append_parquet_file(
        tmp_path,
        "saved_models",
        [make_model_row(model_id, 0) for model_id in model_ids],
    )
    catalog = ModelCatalog(
        spark,
        append_parquet_file(
            tmp_path,
            "forest_trees",
            [(i, 0, [make_leaf(100.0 - i, i)]) for i in model_ids],
        ),
    )
    scored_df = score_with_models(
        table(spark, "card_txns", [(1, 1, *make_feature_vector(), 0)]),
        catalog.in_groups(),
    )
    assert_rows(
        scored_df.select("model_id", "fraud_score"),
        [(model_id, model_id / 100) for model_id in model_ids],
    )
    assert catalog.latest().version == model_ids[-1]


def test_model_group_is_summarised_before_next_is_fetched(spark):
    events = []

    def iter_model_groups():
        for _ in range(2):
            events.append("fetched")
            yield [make_forest([make_stump()])]

    def summarise(scored_df):
        events.append("summarised")
        return scored_df.groupBy().count()

    txns_df = table(spark, "card_txns", [(1, 1, *make_feature_vector(), 0)] * 3)
    assert_rows(
        score_with_models(txns_df, iter_model_groups(), summarise), [(3,), (3,)]
    )
    assert events == ["fetched", "summarised"] * 2
    assert (
        score_with_models(txns_df, []).select("model_id", "fraud_score").collect() == []
    )
