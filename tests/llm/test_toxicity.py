import itertools
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from eventclass.llm.filtering.chain_crf import ChainTagger, forward_backward
from eventclass.llm.filtering.toxicity import drop_toxic, fit_toxicity, score_toxicity
from eventclass.llm.queries import is_held_out, toxicity_scores
from eventclass.operators.relational import create_local_df
from eventclass.sources.tables import read_with_inferred_schema, table_uri
from tests.llm.support import make_documents_df, random_words, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic toxic words that share a stem.
TOXIC_WORDS = ["zorgle", "zorgish", "zorgoid", "zorgful", "zorgy"]


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(300):
        words = random_words(rng, rng.randint(5, 80))
        for _ in range(3 if doc_id % 5 == 0 else 0):
            words.insert(rng.randint(0, len(words)), rng.choice(TOXIC_WORDS))
        rows.append((doc_id, " ".join(words)))
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(301)),
        (None, 1),
        (1, None),
        (0, 1),
        (0, 0),
    ]
    return fit_toxicity(
        make_documents_df(spark, [*rows, (300, None), (None, "x")]),
        create_local_df(spark, labels, LABEL_SCHEMA),
    )


@pytest.mark.parametrize("length", range(1, 10))
def test_forward_backward_matches_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(0, 3, length)
    coupling = rng.normal(0, 3)
    has_previous = np.append(False, rng.random(length - 1) < 0.8)
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=length)))
    pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1] * has_previous[1:]).sum(
        axis=1
    )
    weights = np.exp(tag_sequences @ scores + coupling * pair_counts)
    marginals, expected_pairs, log_partition = forward_backward(
        scores, has_previous, coupling
    )
    assert marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert (expected_pairs, log_partition) == pytest.approx(
        (weights @ pair_counts / weights.sum(), np.log(weights.sum()))
    )


def test_crf_learns_context_dependent_toxicity():
    features = np.array([[0, 1, 2, 0, 2, 0] * 200])
    has_previous = np.arange(1200) > 0
    tags = np.array([0, 1, 1, 0, 0, 0] * 200, bool)
    assert (
        (
            ChainTagger.fit(features, has_previous, tags).marginals(
                features, has_previous
            )
            > 0.5
        )
        == tags
    ).all()


def test_spans_use_code_point_offsets_and_detect_unseen_word_forms(spark, model):
    text = "😀 İ bace, ZORGLE zorgy! Dila fogu zorgastic"
    (row,) = score_toxicity(make_documents_df(spark, [(1, text)]), model).collect()
    assert row.predicted == 1
    assert [text[span.start : span.end] for span in row.spans] == [
        "ZORGLE zorgy",
        "zorgastic",
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    long_text = " ".join(random_words(random.Random(1), 200_000))
    rows = [
        (1, None),
        (2, ""),
        (None, "?!"),
        (3, "zorgy zorgle"),
        (3, "zorgy zorgle"),
        (4, long_text),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (5, long_text + " zorgy ba" * 4000)]),
        "score",
        "spans",
        "row",
    )
    scored_rows = (
        score_toxicity(docs_df, model).select("doc_id", "predicted", "score").collect()
    )
    assert sorted(row.doc_id for row in scored_rows if row.predicted) == [3, 3, 5]
    assert {row.score for row in scored_rows if row.doc_id in (1, 2, None)} == {0}
    non_toxic_rows = drop_toxic(docs_df, model).select("doc_id", "score").collect()
    assert set(non_toxic_rows) == {(doc_id, "own score") for doc_id in (1, 2, 4, None)}


def test_model_fitted_on_empty_data_flags_nothing(spark):
    model = fit_toxicity(
        make_documents_df(spark, []), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
    assert (
        drop_toxic(
            make_documents_df(spark, [(1, "a"), (2, "a b " * 50_000)]), model
        ).count()
        == 2
    )


def test_toxicity_scores_are_accurate_on_holdout_without_label_leakage(
    spark, history_dir, tmp_path
):
    labels_df = read_with_inferred_schema(spark, history_dir, "labels")
    scores_df = toxicity_scores(spark, history_dir)
    labelled_rows = scores_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in labelled_rows
    )
    holdout_rows = [row for row in labelled_rows if row.held_out]
    assert np.mean([row.predicted == row.toxic for row in holdout_rows]) >= 0.95

    flipped_df = labels_df.withColumn(
        "toxic", when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_df.write.parquet(table_uri(str(tmp_path), "labels"))
    read_with_inferred_schema(spark, history_dir, "documents").write.parquet(
        table_uri(str(tmp_path), "documents")
    )
    assert sorted(toxicity_scores(spark, str(tmp_path)).collect()) == sorted(
        scores_df.collect()
    )
