"""A generative model of many weak labellers that vote on the same rows.

Each labeller votes for class 1, for class 0, or abstains. Rows with equal votes are alike to the
model, so it is fitted on the counts of vote patterns: one small table, whatever the input's size.
"""

from __future__ import annotations

import numpy as np

AGAINST, ABSTAIN, FOR = 0, 1, 2


def _mutual_information(joint: np.ndarray) -> float:
    joint = joint / joint.sum()
    apart = joint.sum(1, keepdims=True) * joint.sum(0, keepdims=True)
    return float((joint * np.log(np.maximum(joint, 1e-12) / np.maximum(apart, 1e-12))).sum())


class LabelModel:
    """Accuracies and correlations of labellers, estimated by expectation-maximisation.

    Given the class, a labeller's vote depends on the vote of one other labeller, its parent: the
    tree of strongest conditional correlations. ``correlated=False`` makes all votes independent.
    The prior counts say that a labeller is right more often than not, which also fixes which class
    is which. Without any row, every posterior is the prior of class 1.
    """

    def __init__(self, correlated: bool = True, prior: float = 0.1, strength: float = 0.02, steps: int = 60):
        self.correlated, self.prior, self.strength, self.steps = correlated, prior, strength, steps

    def _tables(self, one_hot: np.ndarray, mass: np.ndarray) -> None:
        """Vote tables [class, labeller, parent's vote, vote] from the rows' weight in each class."""
        m = one_hot.shape[1]
        self.parent = np.full(m, -1)
        joint = np.einsum("pc,pia,pjb->cijab", mass, one_hot, one_hot, optimize=True)
        if self.correlated and m > 1:
            smooth = joint + 1e-6 * mass.sum()
            gain = np.array([[sum(mass[:, c].sum() * _mutual_information(smooth[c, i, j]) for c in (0, 1))
                              for j in range(m)] for i in range(m)])
            inside, outside = [0], set(range(1, m))
            while outside:
                i, j = max(((i, j) for i in inside for j in outside), key=lambda x: gain[x])
                self.parent[j] = i
                inside.append(j)
                outside.remove(j)
        total = mass.sum() * self.strength + 1e-9
        expected = total * np.array([[0.30, 0.65, 0.05], [0.05, 0.65, 0.30]])
        alone = np.einsum("pc,pia->cia", mass, one_hot) + expected[:, None]
        alone /= alone.sum(-1, keepdims=True)
        self.table = np.repeat(alone[:, :, None, :], 3, axis=2)
        for i, p in enumerate(self.parent):
            if p >= 0:
                counts = joint[:, p, i] + total * alone[:, i][:, None, :]
                self.table[:, i] = counts / counts.sum(-1, keepdims=True)
        self.share = (mass.sum(0) + total * np.array([1 - self.prior, self.prior])) / (mass.sum() + total)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of votes."""
        score = np.tile(np.log(self.share), (len(votes), 1))
        for i, p in enumerate(self.parent):
            given = votes[:, p] if p >= 0 else np.zeros(len(votes), int)
            score += np.log(self.table[:, i, given, votes[:, i]]).T
        return 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -50, 50)))

    def fit(self, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit on distinct vote patterns and how many rows have each."""
        votes = np.asarray(votes, int)
        one_hot = np.eye(3)[votes]
        balance = (votes == FOR).sum(1) - 0.5 * (votes == AGAINST).sum(1)
        belief = np.where(balance > 0, 0.9, np.where(balance < 0, 0.05, self.prior))
        for _ in range(self.steps):
            self._tables(one_hot, np.stack([1 - belief, belief], axis=1) * np.asarray(counts, float)[:, None])
            new = self.posterior(votes)
            if np.abs(new - belief).max(initial=0) < 1e-6:
                break
            belief = new
        return self

    def accuracies(self) -> np.ndarray:
        """Share of each labeller's votes that are right, abstentions aside, by the model's estimate."""
        alone = self.table.mean(axis=2) * self.share[:, None, None]
        right = alone[1, :, FOR] + alone[0, :, AGAINST]
        return right / np.maximum(right + alone[0, :, FOR] + alone[1, :, AGAINST], 1e-12)
