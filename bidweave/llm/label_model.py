"""Estimate labeller accuracy from agreement between labellers, without ground truth (Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np

from bidweave.llm.signals import ABSTAIN, BAD, GOOD

# Priors, with a pseudo-count of PRIOR_WEIGHT documents. Each labeller targets one kind of low-quality
# content, so it has low recall on bad documents overall, but rarely flags a good document.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ON_GOOD = 0.99
PRIOR_ON_BAD = 0.4
PRIOR_WEIGHT = 20
MAX_STEPS = 200
TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each labeller's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by expectation-maximisation on the distinct rows of ``votes``, weighted by ``counts``."""

        def estimate_rate(
            successes: np.ndarray, trials: np.ndarray, prior: float
        ) -> np.ndarray:
            return (successes + PRIOR_WEIGHT * prior) / (trials + PRIOR_WEIGHT)

        n_labellers = votes.shape[1]
        voted = votes != ABSTAIN
        model = cls(
            PRIOR_GOOD_SHARE,
            np.full(n_labellers, PRIOR_ON_GOOD),
            np.full(n_labellers, PRIOR_ON_BAD),
        )
        posterior = model.posterior(votes)
        for _ in range(MAX_STEPS):
            good_counts = counts * posterior
            bad_counts = counts * (1 - posterior)
            model = cls(
                float(estimate_rate(good_counts.sum(), counts.sum(), PRIOR_GOOD_SHARE)),
                estimate_rate(
                    good_counts @ (votes == GOOD), good_counts @ voted, PRIOR_ON_GOOD
                ),
                estimate_rate(
                    bad_counts @ (votes == BAD), bad_counts @ voted, PRIOR_ON_BAD
                ),
            )
            previous_posterior = posterior
            posterior = model.posterior(votes)
            if np.allclose(previous_posterior, posterior, rtol=0, atol=TOLERANCE):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good for each row of votes. Abstentions are ignored."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == BAD) @ bad_weights
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2
