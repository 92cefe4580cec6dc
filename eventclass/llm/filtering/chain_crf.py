"""A linear-chain conditional random field (CRF) that tags each word as inside or outside a span.

With two tags, the transition matrix reduces to one parameter: the ``coupling`` added to a tag sequence's score for each
pair of adjacent words that are both inside. The rest of the matrix is equivalent to a bias on the emission scores.
"""

import functools
from dataclasses import dataclass

import numpy as np

from eventclass.llm.common.learning import minimise

FEATURE_SLOTS = 2**22
# Probabilities saturate in double precision beyond these log-odds, and larger values could overflow.
_MAX_LOG_ODDS = 40.0


def _scan_mobius_maps(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Apply the maps x -> (a x + b) / (c x + 1) in order, starting from 1, and return the value after each.

    These maps are closed under composition, so a recursive pairwise prefix scan replaces the per-element loop.
    """
    values = np.ones(len(a) + 1)
    if len(a) > 1:
        (a1, b1, c1), (a2, b2, c2) = [x[:-1:2] for x in (a, b, c)], [
            x[1::2] for x in (a, b, c)
        ]
        scale = 1 / (c2 * b1 + 1)
        values[2::2] = _scan_mobius_maps(
            (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
        )
    previous = values[:-1:2]
    values[1::2] = (a[::2] * previous + b[::2]) / (c[::2] * previous + 1)
    return values[1:]


def _forward_pass(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the odds that each word is inside a span, given that word and the preceding ones.

    ``transitions`` holds the pairwise potential between each word and the previous one.
    """
    return _scan_mobius_maps(odds * transitions, odds, np.ones(len(odds)))


def forward_backward(
    scores: np.ndarray, has_previous: np.ndarray, coupling: float
) -> tuple[np.ndarray, float, float]:
    """Run exact inference over concatenated sequences; ``has_previous`` is false at the first word of each.

    Returns each word's marginal probability of being inside a span, the expected number of adjacent pairs that are
    both inside, and the log partition function.
    """
    odds = np.exp(scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transitions = np.where(
        has_previous, np.exp(np.clip(coupling, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)), 1.0
    )
    forward = _forward_pass(odds, transitions)
    backward = _forward_pass(odds[::-1], np.roll(transitions, -1)[::-1])[::-1]
    marginal_odds = forward * backward / odds
    pair_weights = forward[:-1] * transitions[1:] * backward[1:]
    pair_marginals = pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights)
    return (
        marginal_odds / (1 + marginal_odds),
        float(pair_marginals[has_previous[1:]].sum()),
        float(np.log1p(forward).sum()),
    )


@dataclass(frozen=True)
class ChainTagger:
    """A fitted CRF. A word's emission score is ``bias`` plus the ``weights`` of its active feature ``slots``."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        has_previous: np.ndarray,
        tags: np.ndarray,
        ridge: float = 0.1,
    ) -> "ChainTagger":
        """Maximise the likelihood of boolean ``tags``. ``features`` has one row of slots per feature type.

        Only features seen on a positively tagged word get a weight; the bias accounts for all others.
        """
        slots = np.unique(features[:, tags])
        feature_types, word_indices = np.nonzero(np.isin(features, slots))
        weight_indices = np.searchsorted(slots, features[feature_types, word_indices])
        observed_pairs = np.count_nonzero(tags[1:] & tags[:-1] & has_previous[1:])

        def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            bias, coupling = parameters[-2:]
            scores = (
                np.bincount(word_indices, parameters[weight_indices], len(tags)) + bias
            )
            marginals, expected_pairs, log_partition = forward_backward(
                scores, has_previous, coupling
            )
            errors = marginals - tags
            weight_gradient = np.bincount(
                weight_indices, errors[word_indices], len(slots)
            )
            loss = (
                log_partition
                - scores[tags].clip(max=_MAX_LOG_ODDS).sum()
                - min(coupling, _MAX_LOG_ODDS) * observed_pairs
            )
            return loss, np.append(
                weight_gradient, [errors.sum(), expected_pairs - observed_pairs]
            )

        prior_log_odds = np.log((tags.sum() + 1e-9) / ((~tags).sum() + 1))
        fitted = minimise(
            loss_and_gradient,
            np.append(np.zeros(len(slots)), [prior_log_odds, 0]),
            ridge,
            iterations=50,
        )
        return cls(slots, fitted[:-2].astype(np.float32), *fitted[-2:])

    def __reduce__(self):
        """Exclude the cached dense weight table when pickling."""
        return ChainTagger, (self.slots, self.weights, self.bias, self.coupling)

    @functools.cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros(FEATURE_SLOTS, np.float32)
        table[self.slots] = self.weights
        return table

    def marginals(self, features: np.ndarray, has_previous: np.ndarray) -> np.ndarray:
        """Return each word's marginal probability of being inside a span."""
        scores = self._table.take(features).sum(axis=0, dtype=np.float64) + self.bias
        return forward_backward(scores, has_previous, self.coupling)[0]
