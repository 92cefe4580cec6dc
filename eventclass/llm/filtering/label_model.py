"""Estimate the reliability of multiple labellers from their agreement alone (Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np

from eventclass.llm.common.learning import sigmoid

BAD, ABSTAIN, GOOD = 0, 1, 2
# Vote pseudo-counts per labeller on bad and good documents. Assuming better-than-chance votes prevents label switching.
_PRIOR_VOTES = np.array([[3.0, 1.0, 1.0], [1.0, 1.0, 3.0]])
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and the per-labeller confusion matrices, ``rates[labeller, class, vote]``."""

    good_share: float
    rates: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by expectation-maximisation over the distinct rows of ``votes``, weighted by document ``counts``."""
        one_hot_votes = np.eye(3)[votes]
        posterior = ((votes == GOOD).sum(axis=1) + 0.5) / (
            (votes != ABSTAIN).sum(axis=1) + 1
        )
        for _ in range(_MAX_ITERATIONS):
            class_counts = np.array([1 - posterior, posterior]) * counts
            vote_counts = (
                np.einsum("cp,plv->lcv", class_counts, one_hot_votes) + _PRIOR_VOTES
            )
            model = cls(
                (class_counts[1].sum() + 1) / (counts.sum() + 2),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            posterior, previous_posterior = model.posterior(votes), posterior
            if np.allclose(posterior, previous_posterior, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the document is good for each row of votes."""
        log_likelihood_ratios = np.log(self.rates[:, 1] / self.rates[:, 0])
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + log_likelihood_ratios[np.arange(len(log_likelihood_ratios)), votes].sum(
                axis=1
            )
        )

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.rates * np.array([1 - self.good_share, self.good_share])[:, None]
        return (joint[:, 0, BAD] + joint[:, 1, GOOD]) / joint[:, :, [BAD, GOOD]].sum(
            axis=(1, 2)
        )
