"""A tree-structured conditional random field (CRF), with exact marginals by sum-product message passing.

Each node takes one of a few states. Unary potentials come from node features, and each parent-child edge has a
pairwise potential over the two states. All trees in a batch are processed together, level by level.
"""

from dataclasses import dataclass

import numpy as np

from fleetlake.llm.arrays import sizes_to_offsets
from fleetlake.llm.descent import Adam


class ForestTopology:
    """The structure of a forest: each node's parent index (-1 for roots) and the non-root nodes grouped by depth."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray) -> None:
        self.parents = parents
        self.levels = np.split(
            np.argsort(depths, kind="stable"),
            sizes_to_offsets(np.bincount(depths))[1:-1],
        )[1:]

    def gathered(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        totals = values.astype(float)
        for nodes in reversed(self.levels):
            np.add.at(totals, self.parents[nodes], totals[nodes])
        return totals

    def inherited(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        totals = values.astype(float)
        for nodes in self.levels:
            totals[nodes] += totals[self.parents[nodes]]
        return totals


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True, initial=-np.inf))
    return weights / weights.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class TreeModel:
    """CRF log potentials: unary ``by_feature[feature, state]`` and pairwise ``by_edge[parent_state, child_state]``."""

    by_feature: np.ndarray
    by_edge: np.ndarray

    def marginals(
        self, forest: ForestTopology, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal state probabilities and the expected edge count for each pair of states.

        ``features`` has one row per feature type, holding each node's feature id.
        """
        edge_potentials = np.exp(self.by_edge)

        # Upward pass: compute each node's belief given only its subtree, and its message to the parent.
        subtree_logits = sum(self.by_feature[ids] for ids in features)
        messages = np.ones_like(subtree_logits)
        for nodes in reversed(forest.levels):
            messages[nodes] = _softmax(subtree_logits[nodes]) @ edge_potentials.T
            np.add.at(subtree_logits, forest.parents[nodes], np.log(messages[nodes]))

        # Downward pass: divide the child's message out of the parent's marginal to get the cavity distribution.
        beliefs = _softmax(subtree_logits)
        expected_pairs = np.zeros_like(edge_potentials)
        for nodes in forest.levels:
            cavity = beliefs[forest.parents[nodes]] / messages[nodes]
            expected_pairs += edge_potentials * (cavity.T @ beliefs[nodes])
            beliefs[nodes] *= cavity @ edge_potentials
        return beliefs, expected_pairs

    @classmethod
    def fit(
        cls,
        forest: ForestTopology,
        features: np.ndarray,
        states: np.ndarray,
        shape: tuple[int, int],
        steps: int = 100,
    ) -> "TreeModel":
        """Maximise the likelihood of the nodes' ``states`` under a unit Gaussian prior on all potentials.

        ``shape`` is ``(n_features, n_states)``.
        """
        model = cls(np.zeros(shape), np.zeros((shape[1], shape[1])))
        children = np.flatnonzero(forest.parents >= 0)
        observed_pairs = np.zeros_like(model.by_edge)
        np.add.at(
            observed_pairs, (states[forest.parents[children]], states[children]), 1
        )
        optimizer = Adam(rate=0.25)
        for lr_scale in np.linspace(1, 0, steps, endpoint=False):
            errors, expected_pairs = model.marginals(forest, features)
            errors[np.arange(len(states)), states] -= 1
            unary_grad = [
                sum(np.bincount(ids, error, shape[0]) for ids in features)
                for error in errors.T.copy()
            ]
            grad = np.vstack(
                [
                    np.transpose(unary_grad) + model.by_feature,
                    expected_pairs - observed_pairs + model.by_edge,
                ]
            )
            update = lr_scale * optimizer.step(grad)
            model = cls(
                model.by_feature - update[: shape[0]],
                model.by_edge - update[shape[0] :],
            )
        return model
