"""A generative label model for weak supervision: voters (labeling functions) conditioned on a latent binary label.

Voters that use the same evidence make correlated errors, so treating them as independent would be overconfident
when they agree. Each voter therefore depends on the label and on at most one other voter. The dependencies form a
forest of the strongest conditional correlations (Chow and Liu, 1968), and expectation-maximization fits the forest
and its probability tables jointly. The input is a count per vote pattern, so its size does not grow with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 100

# Allowing weaker dependencies would let the model explain the votes without using the label.
_MIN_CORRELATION = 0.1

# Prior probability that a voter fires when its vote would be incorrect and correct, respectively. The prior is
# weighted as a pseudocount of a few documents per class.
_PRIOR_RATES = np.array([0.02, 0.3])
_PRIOR_DOCUMENTS = 2.0


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. Each voter either fires, voting for its fixed label (its polarity), or abstains.

    Attributes:
        balance: Prior probability of each label.
        parents: Index of each voter's parent in the dependency forest, or its own index if it has none.
        tables: Conditional probability tables, indexed by label, voter, parent state and voter state.
        accuracies: Probability that each voter is correct when it fires.
        correlations: Pairwise mutual information between voters given the label, normalized by its upper bound.
    """

    balance: np.ndarray
    parents: np.ndarray
    tables: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        polarities: np.ndarray,
    ) -> LabelModel:
        """Fit the model to vote patterns using expectation-maximization.

        Args:
            votes: One row per pattern, with 1 for each voter that fired and 0 for each that abstained.
            counts: Number of documents with each pattern.
            labels: Ground-truth label for each row, or NaN. Labelled documents are optional. They are upweighted to
                match the total weight of the unlabelled ones, which keeps the latent label aligned with them.
            polarities: The label that each voter votes for.
        """
        is_known = ~np.isnan(labels)
        weights = counts * np.where(
            is_known,
            max(1, counts[~is_known].sum() / max(1, counts[is_known].sum())),
            1,
        )
        soft_labels = votes @ (2 * polarities - 1) > 0
        for _ in range(_ITERATIONS):
            soft_labels = np.where(is_known, labels, soft_labels)
            model = cls._most_likely(
                votes, np.stack([1 - soft_labels, soft_labels]) * weights, polarities
            )
            soft_labels = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        likelihoods = self.tables[
            :, np.arange(len(self.parents)), votes[:, self.parents], votes
        ]
        log_joint_neg, log_joint_pos = np.log(self.balance)[:, None] + np.log(
            likelihoods
        ).sum(axis=2)
        return sigmoid(log_joint_pos - log_joint_neg)

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, expected_counts: np.ndarray, polarities: np.ndarray
    ) -> LabelModel:
        voters = np.arange(len(polarities))
        states = np.stack([1 - votes, votes], axis=2)
        rates = _PRIOR_RATES[np.stack([1 - polarities, polarities])]
        prior = np.stack([1 - rates, rates], axis=2)
        class_totals = expected_counts.sum(axis=1) + _PRIOR_DOCUMENTS
        marginal_counts = (
            np.einsum("yn,nia->yia", expected_counts, states) + _PRIOR_DOCUMENTS * prior
        )
        joint_counts = np.einsum(
            "yn,nia,njb->yijab", expected_counts, states, states, optimize=True
        )
        joint_counts += _PRIOR_DOCUMENTS * np.einsum("yia,yjb->yijab", prior, prior)

        independent_counts = np.einsum(
            "yia,yjb,y->yijab", marginal_counts, marginal_counts, 1 / class_totals
        )
        marginal_probs = marginal_counts / class_totals[:, None, None]
        entropies = -(marginal_counts * np.log(marginal_probs)).sum(axis=(0, 2))
        mutual_info = (joint_counts * np.log(joint_counts / independent_counts)).sum(
            axis=(0, 3, 4)
        )
        correlations = mutual_info / np.minimum.outer(entropies, entropies)
        parents = _max_spanning_forest(correlations)
        tables = joint_counts[:, parents, voters] / marginal_counts[:, parents, :, None]
        tables[:, parents == voters] = marginal_probs[:, parents == voters, None]
        accuracies = marginal_counts[polarities, voters, 1] / marginal_counts[
            :, :, 1
        ].sum(axis=0)
        return cls(
            class_totals / class_totals.sum(), parents, tables, accuracies, correlations
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _max_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree (Prim's algorithm), pruning edges below the threshold."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child] = parent if weights[parent, child] >= _MIN_CORRELATION else child
        in_tree[child] = True
    return parents
