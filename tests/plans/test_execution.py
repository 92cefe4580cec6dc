"""Check scans and shuffles in physical plans, since run times on small inputs would not expose regressions."""

import pytest

from eventclass.model.scoring import with_predictions
from eventclass.plans import ingestion, preparation
from eventclass.sources.tables import read_table
from tests.support.builders import make_forest, make_stump
from tests.support.comparison import get_physical_plan


@pytest.mark.parametrize(
    "plan",
    [
        preparation.class_weights,
        preparation.split_train_test,
        preparation.assemble_features,
        preparation.standardize_features,
        preparation.label_index,
    ],
)
def test_row_wise_transformations_do_not_shuffle(spark, sample_dir, plan):
    assert ") Exchange" not in get_physical_plan(plan(spark, sample_dir))


def test_scoring_uses_single_arrow_udf_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        with_predictions(
            read_table(spark, sample_dir, "card_txns"), make_forest([make_stump()])
        )
    )
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan


def test_class_weights_prunes_feature_columns(spark, sample_dir):
    plan = get_physical_plan(preparation.class_weights(spark, sample_dir))
    assert "ReadSchema: struct<txn_id:bigint,txn_class:int>" in plan


def test_header_check_pushes_down_first_line_filter(spark, sample_dir):
    assert "EqualTo(line_no,1)" in get_physical_plan(
        ingestion.csv_header_check(spark, sample_dir)
    )
