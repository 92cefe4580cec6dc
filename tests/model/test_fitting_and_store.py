import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql.functions import col, desc, udf, when
from eventclass.model.catalog import ModelCatalog
from eventclass.model.fitting import fit_model
from eventclass.model.saved_pipeline import (
    to_forest,
    export_to_catalog,
    forests_by_depth,
)
from eventclass.operators.weighting import count_classes, with_weights
from eventclass.schema import CLASS_COLUMN
from eventclass.settings import TrainingSettings
from tests.support.builders import (
    SMALL_FOREST,
    make_labelled_rows,
    table,
    make_transaction_rows,
)

HOLDOUT_FEATURES = np.array(make_labelled_rows(200, seed=9, fraud_rate=0.5))[:, :-1]


@pytest.fixture(scope="module")
def rows(spark):
    """Return weighted transactions with fraud as the majority class, so label 0 maps to class 1."""
    return with_weights(
        table(spark, "card_txns", make_transaction_rows(400, fraud_rate=0.7))
    )


@pytest.fixture(scope="module")
def model(rows):
    return fit_model(rows, count_classes(rows), SMALL_FOREST)


def test_fit_is_independent_of_row_order_and_partitioning(spark, rows, model):
    refitted = fit_model(
        rows.orderBy(desc("txn_id")).repartition(7), count_classes(rows), SMALL_FOREST
    )
    expected, actual = (
        to_forest(spark, fitted).fraud_scores(HOLDOUT_FEATURES)
        for fitted in (model, refitted)
    )
    assert actual == pytest.approx(expected)


def test_fit_assembles_each_row_once(spark, rows, model, monkeypatch):
    assembled_count = spark.sparkContext.accumulator(0)
    original_transform = VectorAssembler.transform

    @udf(VectorUDT())
    def count_vector(vector):
        assembled_count.add(1)
        return vector

    def transform_and_count(assembler, df):
        return original_transform(assembler, df).withColumn(
            "raw_features", count_vector("raw_features")
        )

    monkeypatch.setattr(VectorAssembler, "transform", transform_and_count)
    refitted = fit_model(rows, count_classes(rows), SMALL_FOREST)
    assert assembled_count.value == rows.count()
    assert np.array_equal(
        to_forest(spark, refitted).fraud_scores(HOLDOUT_FEATURES),
        to_forest(spark, model).fraud_scores(HOLDOUT_FEATURES),
    )


def test_truncated_forests_match_shallower_fits(spark, rows):
    noisy_class = when(col("txn_id") % 7 == 0, 1 - col(CLASS_COLUMN)).otherwise(
        col(CLASS_COLUMN)
    )
    noisy_df = with_weights(rows.withColumn(CLASS_COLUMN, noisy_class))
    depths = (2, 5, 10)
    models = [
        fit_model(
            noisy_df,
            count_classes(noisy_df),
            TrainingSettings(trees=8, max_depth=depth),
        )
        for depth in depths
    ]
    for truncated, model in zip(
        forests_by_depth(spark, models[-1], depths), models, strict=True
    ):
        fitted = to_forest(spark, model)
        assert (truncated.depth, truncated.node_count) == (
            fitted.depth,
            fitted.node_count,
        )
        assert np.array_equal(
            truncated.fraud_scores(HOLDOUT_FEATURES),
            fitted.fraud_scores(HOLDOUT_FEATURES),
        )


def test_catalog_export_preserves_scores(spark, tmp_path, model):
    export_to_catalog(spark, model, 5, str(tmp_path))
    exported = ModelCatalog(spark, str(tmp_path)).latest()
    assert (exported.version, exported.class_order, exported.tree_count) == (
        5,
        (1, 0),
        SMALL_FOREST.trees,
    )
    assert np.array_equal(
        exported.fraud_scores(HOLDOUT_FEATURES),
        to_forest(spark, model).fraud_scores(HOLDOUT_FEATURES),
    )


@pytest.mark.parametrize(
    "setting",
    [
        {"trees": 0},
        {"max_depth": 31},
        {"max_bins": 1},
        {"test_fraction": 1},
        {"weight_scope": "test"},
    ],
)
def test_invalid_settings_raise_on_construction(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        TrainingSettings(**setting)
