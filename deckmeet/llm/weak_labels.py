"""Estimate the accuracy of heuristic labeling functions without ground truth (after Dawid and Skene, 1979).

Text has several failure modes, and each heuristic detects only some. With a single class of bad text, the most common
mode would define that class, and other bad text would pass because that mode's heuristics vote it good. The model is
therefore a mixture of *latent classes*, as many as the votes support. A class is bad if multiple labeling functions
vote ``BAD`` on it.
"""

from typing import NamedTuple

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# BAD and GOOD pseudocounts for every class, so a labeling function that always abstains does not count as voting BAD.
PRIOR_OBJECTIONS, PRIOR_APPROVALS = 0.01, 0.1

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-5


class LabelModel(NamedTuple):
    """Mixture model over the votes of labeling functions.

    ``shares`` holds the class priors, and ``objections`` the per-class probability that each labeling function votes
    ``BAD`` when it does not abstain. The first class is a catch-all for patterns unseen in the corpus. It has the
    weight of one row, and all its vote probabilities are 0.5.
    """

    shares: np.ndarray
    objections: np.ndarray

    @property
    def is_good(self) -> np.ndarray:
        """Mask of classes where fewer than two labeling functions vote ``BAD`` at least half the time.

        If there is only one labeling function, it decides alone.
        """
        return (self.objections >= 0.5).sum(axis=1) < min(2, self.objections.shape[1])

    @property
    def good_share(self) -> float:
        return self.shares[self.is_good].sum()

    @property
    def accuracy_on_good(self) -> np.ndarray:
        return 1 - self._mean_objections(self.is_good)

    @property
    def accuracy_on_bad(self) -> np.ndarray:
        return self._mean_objections(~self.is_good)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of good text for each row of votes."""
        return self.explain(votes)[0][:, self.is_good].sum(axis=1)

    def explain(self, votes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class posteriors and the log-likelihood for each row of votes."""
        log_prob_bad = (votes == BAD) @ np.log(self.objections.T)
        log_prob_good = (votes == GOOD) @ np.log1p(-self.objections.T)
        log_joint = np.log(self.shares) + log_prob_bad + log_prob_good
        log_likelihood = np.logaddexp.reduce(log_joint, axis=1)
        return np.exp(log_joint - log_likelihood[:, None]), log_likelihood

    def _mean_objections(self, class_mask: np.ndarray) -> np.ndarray:
        return (
            self.shares[class_mask]
            @ self.objections[class_mask]
            / self.shares[class_mask].sum()
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit a label model to the distinct rows of ``votes``, weighted by ``counts``.

    Starting from one class, each step tries a new class per labeling function, seeded from the rows it votes ``BAD``.
    The best candidate is kept if its log-likelihood gain exceeds the Bayesian information criterion (BIC) penalty.
    """

    def log_likelihood(model: LabelModel) -> float:
        return counts @ model.explain(votes)[1]

    num_labelers = votes.shape[1]
    bic_penalty = (num_labelers + 1) / 2 * np.log(counts.sum() + 1)
    model = run_em(votes, counts, np.ones((len(votes), 1)))
    for _ in range(num_labelers):
        responsibilities = model.explain(votes)[0][:, 1:]
        seeds = (
            0.9 * voted_bad[:, None]
            for voted_bad in (votes == BAD).T
            if voted_bad.any()
        )
        candidates = (
            run_em(votes, counts, np.hstack([responsibilities * (1 - seed), seed]))
            for seed in seeds
        )
        best_model = max(candidates, key=log_likelihood, default=model)
        if log_likelihood(best_model) - log_likelihood(model) <= bic_penalty:
            break
        model = best_model
    return model


def run_em(
    votes: np.ndarray, counts: np.ndarray, responsibilities: np.ndarray
) -> LabelModel:
    """Run expectation-maximization from each row's initial ``responsibilities`` for the classes to be learned."""
    for _ in range(_MAX_ITERATIONS):
        soft_counts = (responsibilities * counts[:, None]).T
        bad_counts = soft_counts @ (votes == BAD) + PRIOR_OBJECTIONS
        good_counts = soft_counts @ (votes == GOOD) + PRIOR_APPROVALS
        class_sizes = np.r_[0, soft_counts.sum(axis=1)] + 1
        catch_all_probs = np.full(votes.shape[1], 0.5)
        model = LabelModel(
            class_sizes / class_sizes.sum(),
            np.vstack([catch_all_probs, bad_counts / (bad_counts + good_counts)]),
        )
        previous = responsibilities
        responsibilities = model.explain(votes)[0][:, 1:]
        if np.abs(responsibilities - previous).max(initial=0) < _TOLERANCE:
            break
    return model


def sigmoid(logit: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logit))
