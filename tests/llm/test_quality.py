import random

import numpy as np
import pytest

from eventclass.llm.filtering.label_model import ABSTAIN, BAD, GOOD, LabelModel
from eventclass.llm.filtering.quality import fit_quality, score_quality
from eventclass.llm.queries import quality_scores
from eventclass.sources.tables import read_with_inferred_schema
from tests.llm.support import (
    make_documents_df,
    random_words,
    random_text,
    with_conflicting_columns,
)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    coverages = np.array([0.5, 0.9, 1, 0.8, 1])
    is_good = rng.random((50_000, 1)) < 0.7
    weak_labels = np.where(is_good == (rng.random((50_000, 5)) < accuracies), GOOD, BAD)
    votes = np.where(rng.random((50_000, 5)) < coverages, weak_labels, ABSTAIN)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good[:, 0])
        > np.mean(majority_vote == is_good[:, 0]) + 0.03
    )


def test_flags_low_quality_text_and_handles_edge_case_rows(spark):
    rng = random.Random(0)
    good_texts = [random_text(rng, rng.randint(3, 20)) for _ in range(200)] + [
        random_text(rng, 20_000)
    ]
    # Synthetic low-quality text: navigation menus, repeated words and all caps.
    bad_texts = [" | ".join(random_words(rng, 40)) for _ in range(20)]
    bad_texts += [
        "".join(f"{word} " * 12 for word in random_words(rng, 9)) for _ in range(20)
    ]
    bad_texts += [random_text(rng, 5).upper() for _ in range(20)] + [None, "", " \n"]
    rows = (
        [(1, text) for text in good_texts]
        + [(None, text) for text in bad_texts]
        + [(1, good_texts[0])]
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "keep", "votes", "draw", "row"
    )
    scored_df = score_quality(docs, fit_quality(docs))
    assert scored_df.columns == docs.columns
    assert set(scored_df.groupBy("doc_id", "keep").count().collect()) == {
        (1, True, 202),
        (None, False, 63),
    }


def test_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert score_quality(docs, fit_quality(docs)).collect() == []


def test_query_agrees_with_held_out_labels(spark, history_dir):
    scored_rows = (
        quality_scores(spark, history_dir)
        .join(read_with_inferred_schema(spark, history_dir, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.keep for row in scored_rows if row.quality == 1]) >= 0.98
    assert np.mean([row.keep for row in scored_rows if row.quality == 0]) <= 0.05
