"""Weakly supervised document quality classifier.

Heuristics vote on every document. A label model weights them by their agreement across the whole corpus, and its
posteriors train a linear scorer on hashed words and word shapes, which also covers cases where the heuristics abstain.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventclass.llm.common.batches import map_texts, iter_text_slices
from eventclass.llm.common.learning import log_loss, minimise, sample_texts, sigmoid
from eventclass.llm.common.words import combine_hashes
from eventclass.llm.filtering.heuristics import HEURISTICS, Heuristic, Tokens
from eventclass.llm.filtering.label_model import LabelModel

_NUM_HASH_BUCKETS = 2**18
# Every vote pattern is counted, and n heuristics have 3**n possible patterns.
_MAX_HEURISTICS = 12
_RIDGE = 0.002


@dataclass(frozen=True)
class QualityModel:
    """Estimated heuristic accuracies and scorer weights (one per hash bucket, followed by the intercept)."""

    accuracies: dict[str, float]
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality, based on the mean weight of its tokens' features."""
        tokens = Tokens(texts)
        mean_weight = tokens.totals(
            self.weights.take(_extract_features(tokens)).sum(axis=0)
        ) / np.maximum(tokens.counts, 1)
        return pa.array(sigmoid(mean_weight + self.weights[-1]) * (tokens.counts > 0))


def fit_quality(
    docs: DataFrame,
    heuristics: Sequence[Heuristic] = HEURISTICS,
    *,
    sample_rows: int = 20_000,
    sample_bytes: int = 12_000_000,
) -> QualityModel:
    """Fit a quality model using only the ``text`` column of ``docs``.

    The label model uses the votes on all rows, including duplicates, with null texts treated as empty. The scorer is
    fitted on a hash-based sample of distinct, untruncated texts, limited by ``sample_rows`` and ``sample_bytes``.
    Empty input produces a neutral model.
    """
    if not 1 <= len(heuristics) <= _MAX_HEURISTICS:
        raise ValueError(
            f"Give 1 to {_MAX_HEURISTICS} heuristics, got {len(heuristics)}"
        )
    shape = (3,) * len(heuristics)

    def encode_vote_patterns(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.ravel_multi_index(_compute_votes(Tokens(texts), heuristics).T, shape)
        )

    counts_df = (
        docs.select(
            map_texts(docs.sparkSession, encode_vote_patterns, "long").alias("votes")
        )
        .groupBy("votes")
        .count()
    )
    pattern_counts = counts_df.toArrow().sort_by("votes")
    votes = np.column_stack(np.unravel_index(pattern_counts["votes"].to_numpy(), shape))
    label_model = LabelModel.fit(votes, pattern_counts["count"].to_numpy())
    sample = sample_texts(docs.select("text"), "text", sample_rows, sample_bytes)[
        "text"
    ].combine_chunks()
    accuracies = {
        rule.name: float(accuracy)
        for rule, accuracy in zip(heuristics, label_model.accuracies(), strict=True)
    }
    return QualityModel(accuracies, _fit_scorer(sample, heuristics, label_model))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``keep`` (score >= 0.5), computed from each row's full ``text``.

    Null and blank texts score 0. Existing columns with these names are overwritten; all others are preserved.
    Duplicate rows are each scored, and empty input produces empty output.
    """
    score = map_texts(docs.sparkSession, model.score, "double")
    return docs.withColumns({"score": score, "keep": score >= 0.5})


def _compute_votes(tokens: Tokens, heuristics: Sequence[Heuristic]) -> np.ndarray:
    return np.column_stack([heuristic.vote(tokens) for heuristic in heuristics])


def _extract_features(tokens: Tokens) -> np.ndarray:
    """Return the hash buckets of each token's word, shape and shape bigram (previous and current token)."""
    attributes = [
        tokens.first,
        tokens.last,
        tokens.repeats,
        tokens.shouts,
        np.digitize(tokens.lengths, [2, 5, 20]),
    ]
    shapes = sum(
        attribute.astype(np.uint64) << np.uint64(4 * i)
        for i, attribute in enumerate(attributes)
    )
    feature_groups = [
        tokens.ids,
        shapes,
        combine_hashes(tokens.previous(shapes), shapes),
    ]
    hashes = np.array(
        [
            combine_hashes(values, group_id)
            for group_id, values in enumerate(feature_groups)
        ]
    )
    return (hashes & np.uint64(_NUM_HASH_BUCKETS - 1)).view(np.int64)


def _fit_scorer(
    texts: pa.Array, heuristics: Sequence[Heuristic], label_model: LabelModel
) -> np.ndarray:
    """Fit a logistic regression on feature frequencies, with the label model's posteriors as soft targets."""
    batches = []
    for tokens in map(Tokens, iter_text_slices(texts)):
        flat_indices, counts = np.unique(
            tokens.owners * _NUM_HASH_BUCKETS + _extract_features(tokens),
            return_counts=True,
        )
        rows, buckets = np.divmod(flat_indices, _NUM_HASH_BUCKETS)
        batches.append(
            (
                rows,
                buckets,
                counts / tokens.counts[rows],
                label_model.posterior(_compute_votes(tokens, heuristics)),
            )
        )

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        total_loss, gradient = 0.0, np.zeros(len(weights))
        for rows, buckets, freqs, targets in batches:
            loss, errors = log_loss(
                np.bincount(rows, weights[buckets] * freqs, len(targets)) + weights[-1],
                targets,
            )
            total_loss += loss
            gradient[:-1] += np.bincount(
                buckets, errors[rows] * freqs, _NUM_HASH_BUCKETS
            )
            gradient[-1] += errors.sum()
        return total_loss, gradient

    return minimise(
        compute_loss_and_gradient, np.zeros(_NUM_HASH_BUCKETS + 1), _RIDGE
    ).astype(np.float32)
