"""A generative label model for noisy, correlated labeling functions (LFs) and a latent binary label.

Given the class, each LF fires with its own probability, which may also depend on one other LF. Dependencies
are the strong edges in the maximum spanning tree of the LF correlations, so redundant LFs are not counted
twice. The model is fitted by expectation-maximisation on a histogram of vote patterns, whose size depends on
the number of LFs rather than on the corpus size.
"""

from dataclasses import dataclass, replace

import numpy as np

ITERATIONS = 50

# Weaker correlations are attributed to the class, which would otherwise be confounded with the dependencies.
MIN_CORRELATION = 0.5


@dataclass(frozen=True, eq=False)
class LabelModel:
    """Fitted label model. `joint[y, i, j, a, b]` is the probability that LFs i and j vote a and b given class y.

    `parents` holds the index of the LF that each LF depends on; an independent LF is its own parent.
    """

    class_shares: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @property
    def firing_rates(self) -> np.ndarray:
        """The probability that each LF fires, given class 0 and given class 1."""
        return np.einsum("yiib->yi", self.joint[:, :, :, 1])

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability of class 1 given that it fires."""
        weighted_rates = self.class_shares[:, None] * self.firing_rates
        return weighted_rates[1] / weighted_rates.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs, conditioned on the class."""
        rates = self.firing_rates
        covariance = np.tensordot(
            self.class_shares,
            self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None],
            1,
        )
        std = np.sqrt(self.class_shares @ (rates * (1 - rates)))
        return covariance / np.outer(std, std)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        votes = votes.astype(int)
        lf_ids = np.arange(len(self.parents))
        marginal = np.where(
            votes, self.firing_rates[:, None], 1 - self.firing_rates[:, None]
        )
        conditional = self.joint / self.joint.sum(axis=3, keepdims=True)
        given_parent = conditional[
            :, lf_ids, self.parents, votes, votes[:, self.parents]
        ]
        likelihood = self.class_shares[:, None] * np.where(
            self.parents == lf_ids, marginal, given_parent
        ).prod(axis=2)
        return likelihood[1] / likelihood.sum(axis=0)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to the vote patterns in `votes`, weighted by their `counts`.

    `labels` holds each pattern's class, or NaN if it is unlabelled. All patterns may be unlabelled: EM is
    initialised by assuming that each LF that fires halves the probability of class 0.
    """
    is_labelled = ~np.isnan(labels)
    one_hot_votes = np.eye(2)[votes.astype(int)]
    posterior = np.where(is_labelled, labels, 1 - 0.5 ** votes.sum(axis=1))
    pseudo_counts = _prior_pseudo_votes(votes, counts)
    for _ in range(ITERATIONS):
        weights = np.stack([1 - posterior, posterior]) * counts
        class_totals = weights.sum(axis=1) + 1
        joint = (
            np.einsum(
                "yp,pia,pjb->yijab",
                weights,
                one_hot_votes,
                one_hot_votes,
                optimize=True,
            )
            + pseudo_counts
        )
        joint /= class_totals[:, None, None, None, None]
        model = LabelModel(
            class_totals / class_totals.sum(), joint, np.arange(votes.shape[1])
        )
        model = replace(
            model, parents=_find_dependency_parents(abs(model.correlations))
        )
        posterior = np.where(is_labelled, labels, model.posterior(votes))
    return model


def _prior_pseudo_votes(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the prior as one pseudo-observation per class.

    Class 0 gets a document with no votes, and class 1 the mean of the documents on which any LF fired.
    """
    mean_votes = counts @ votes / max(counts @ votes.any(axis=1), 1)
    rates = np.stack([np.zeros_like(mean_votes), mean_votes]).clip(0.01, 0.99)
    vote_probs = np.stack([1 - rates, rates], axis=2)
    return np.einsum("yia,yjb->yijab", vote_probs, vote_probs)


def _find_dependency_parents(edge_weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree, or itself if that edge is below `MIN_CORRELATION`."""
    parents = np.arange(len(edge_weights))
    in_tree = parents == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = (
            parent if cut_weights.max() >= MIN_CORRELATION else child
        ), True
    return parents
