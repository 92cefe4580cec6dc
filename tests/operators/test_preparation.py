import collections

import pytest
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import lit

from eventclass.errors import MissingClassError, NoRowsError
from eventclass.operators.relational import create_local_df
from eventclass.operators.scaling import fit_scaler
from eventclass.operators.weighting import ClassCounts, with_labels, with_weights
from eventclass.schema import CLASS_COLUMN, FEATURES
from tests.support.builders import table, make_transaction_rows
from tests.support.comparison import assert_rows


def _make_classes_df(spark, values):
    return create_local_df(spark, [(value,) for value in values], f"{CLASS_COLUMN} int")


def test_null_and_unknown_classes_get_class_1_weight(spark):
    weighted_df = with_weights(_make_classes_df(spark, [0, 0, 0, 1, None, 7]))
    assert_rows(weighted_df, [(0, 2.0)] * 3 + [(1, 6.0), (None, 6.0), (7, 6.0)])


@pytest.mark.parametrize(
    ("classes", "error"),
    [([], NoRowsError), ([0, 0, 2], MissingClassError), ([1, None], MissingClassError)],
)
def test_weighting_requires_both_classes(spark, classes, error):
    with pytest.raises(error):
        with_weights(_make_classes_df(spark, classes))


def test_majority_class_comes_first_and_ties_resolve_to_class_0():
    assert [ClassCounts(2, fraud_count).class_order for fraud_count in (1, 2, 3)] == [
        (0, 1),
        (0, 1),
        (1, 0),
    ]


@pytest.mark.parametrize("max_broadcast_classes", [100, 2])
def test_labels_match_string_indexer(spark, max_broadcast_classes):
    df = _make_classes_df(spark, [1] * 5 + [0] * 3 + [2, 10, -1, 12345, 12344, None])
    indexer = StringIndexer(
        inputCol=CLASS_COLUMN, outputCol="label", handleInvalid="skip"
    )
    assert_rows(with_labels(df, max_broadcast_classes), indexer.fit(df).transform(df))


def test_scaling_matches_standard_scaler(spark):
    txns_df = table(spark, "card_txns", make_transaction_rows(50)).withColumn(
        "v7", lit(0.25)
    )
    assembled_df = VectorAssembler(inputCols=list(FEATURES), outputCol="raw").transform(
        txns_df
    )
    scaled_df = (
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True)
        .fit(assembled_df)
        .transform(assembled_df)
    )
    assert_rows(
        txns_df.select("txn_id", fit_scaler(txns_df)),
        scaled_df.select("txn_id", vector_to_array("scaled")),
    )
