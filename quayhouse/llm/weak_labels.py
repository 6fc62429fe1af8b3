"""Weak supervision: learn from labeling function votes (Ratner et al., "Data Programming", 2016).

Both models are fitted on distinct vote and feature patterns with their counts. The size of that table depends only
on the number of labeling functions and features, not on the size of the corpus.
"""

import numpy as np

# Prior accuracy of a labeling function, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 20.0

# Clip accuracies so that a labeling function is always better than chance but never perfect.
RELIABILITY_RANGE = (0.55, 0.99)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row of votes (1 = positive, -1 = negative, 0 = abstain)."""
    return _logistic(votes @ np.log(reliabilities / (1 - reliabilities)))


def fit_reliabilities(
    votes: np.ndarray, counts: np.ndarray, max_iterations: int = 2000
) -> np.ndarray:
    """Estimate each labeling function's accuracy, excluding abstentions, by expectation-maximization.

    Assumes independent errors and balanced classes. A single vote then carries no information about accuracy, so
    all evidence comes from agreement and only rows with at least two votes are used.
    """
    has_overlap = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_overlap]
    counts = counts[has_overlap]
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(max_iterations):
        posteriors = compute_posteriors(votes, reliabilities)[:, None]
        correct_votes = (
            counts @ ((votes > 0) * posteriors + (votes < 0) * (1 - posteriors))
            + PRIOR_RELIABILITY * PRIOR_VOTES
        )
        total_votes = counts @ (votes != 0) + PRIOR_VOTES
        previous = reliabilities
        reliabilities = np.clip(correct_votes / total_votes, *RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max(initial=0) < 1e-9:
            break
    return reliabilities


def fit_classifier(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression coefficients to soft `targets`, with L2 regularization towards `prior`.

    Each step minimizes a quadratic upper bound of the loss (Böhning and Lindsay, 1988), so it cannot overshoot.
    """
    inv_hessian_bound = np.linalg.inv(
        (features.T * weights) @ features / 4 + np.eye(len(prior))
    )
    coefficients = prior
    for _ in range(5000):
        gradient = (
            (weights * (_logistic(features @ coefficients) - targets)) @ features
            + coefficients
            - prior
        )
        coefficients = coefficients - inv_hessian_bound @ gradient
        if np.abs(inv_hessian_bound @ gradient).max() < 1e-8:
            break
    return coefficients
