import pytest

from eventclass.llm import queries, queries_sql
from eventclass.llm.__main__ import main
from tests.support.comparison import assert_matches_sql, assert_rows, get_physical_plan


@pytest.mark.parametrize("name", ["near_duplicate_groups", "top_inner_products"])
def test_query_matches_reference_sql(spark, history_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, history_dir),
        getattr(queries_sql, name.upper()),
        history_dir,
    )


@pytest.mark.parametrize(
    "query", [queries.toxicity_scores, queries.quality_scores, queries.page_texts]
)
def test_fitted_model_is_applied_once_without_shuffle(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert (
        plan.count(") ArrowEvalPython") == 1
        and plan.count("apply(") == 1
        and "Exchange" not in plan
    )


def test_cli_writes_query_result(spark, sample_dir, tmp_path):
    main(["mix", f"--data={sample_dir}", f"--output={tmp_path / 'mix'}"])
    assert_rows(
        spark.read.parquet(str(tmp_path / "mix")), queries.source_mix(spark, sample_dir)
    )
