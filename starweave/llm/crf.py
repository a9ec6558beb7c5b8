"""A linear-chain conditional random field (CRF), vectorized over batches of sequences.

Tokens are packed in time-major order: the first token of every sequence, then the second, and so
on, with the longest sequences first. Each step of a recursion is then one operation on a slice,
with no padding. State 0 is also the implicit start state of every sequence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from starweave.llm.batches import sizes_to_bounds, find_run_indices, concat_ranges

_FORBIDDEN_TRANSITION_SCORE = -1e4


class SequenceBatch(NamedTuple):
    """A batch of concatenated sequences.

    Attributes:
        features: feature ids, with one row per feature template and one column per token.
        sizes: the number of tokens in each sequence.
    """

    features: np.ndarray
    sizes: np.ndarray

    def by_time(self) -> tuple[np.ndarray, list[slice]]:
        """Return the token indices in time-major order, and the slice of them for each time step."""
        longest_first = np.argsort(-self.sizes, kind="stable")
        step_sizes = np.cumsum(np.bincount(self.sizes, minlength=1)[:0:-1])[::-1]
        sequence_ids = longest_first[
            concat_ranges(np.zeros_like(step_sizes), step_sizes)
        ]
        order = sizes_to_bounds(self.sizes)[sequence_ids] + np.repeat(
            np.arange(len(step_sizes)), step_sizes
        )
        return order, [
            slice(*bounds) for bounds in pairwise(sizes_to_bounds(step_sizes).tolist())
        ]


@dataclass
class LinearChainCRF:
    """A CRF with emission weights per feature and state, and transition weights per state pair."""

    emissions: np.ndarray
    transitions: np.ndarray

    def __post_init__(self):
        # For each feature, the maximum emission margin of any other state over state 0.
        self._leads = (
            self.emissions[:, 1:].max(axis=1, initial=-np.inf) - self.emissions[:, 0]
        )
        self._largest_emission = max(self.emissions.max(), -self.emissions.min())

    def viterbi(self, batch: SequenceBatch) -> np.ndarray:
        """Return each token's state on the most probable path through its sequence.

        Decoding is skipped for sequences whose best path provably stays in state 0.
        """
        candidates = self._contested(batch)
        sizes = batch.sizes[candidates]
        order, steps = batch._replace(sizes=sizes).by_time()
        order = concat_ranges(sizes_to_bounds(batch.sizes)[candidates], sizes)[order]
        trellis = np.ascontiguousarray(self.scores(batch.features, order).T)
        for first_step in steps[:1]:
            trellis[:, first_step] += self.transitions[0, :, None]
        for prev_step, step in pairwise(steps):
            prev_scores = trellis[
                :, None, prev_step.start : prev_step.start + step.stop - step.start
            ]
            trellis[:, step] += (prev_scores + self.transitions[:, :, None]).max(axis=0)

        states = np.zeros(batch.sizes.sum(), np.int64)
        next_states = order[:0]
        for step in reversed(steps):
            trellis[:, step.start : step.start + len(next_states)] += self.transitions[
                :, next_states
            ]
            states[order[step]] = next_states = trellis[:, step].argmax(axis=0)
        return states

    def scores(
        self, features: np.ndarray, tokens: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return emission scores summed over features, with a row per token and a column per state."""
        scores = self.emissions.take(features[0, tokens], axis=0)
        for template in features[1:]:
            scores += self.emissions.take(template[tokens], axis=0)
        return scores

    def expectations(self, batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token state marginals and expected transition counts by forward-backward."""
        order, steps = batch.by_time()
        scores = self.scores(batch.features)[order].astype(np.float64)
        node_potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        edge_potentials = np.exp(self.transitions, dtype=np.float64)
        prev_forward = np.zeros_like(node_potentials)
        forward = np.empty_like(node_potentials)
        prev_forward[steps[0], 0] = 1
        for step, next_step in pairwise([*steps, slice(0, 0)]):
            forward[step] = prev_forward[step] @ edge_potentials * node_potentials[step]
            totals = forward[step].sum(axis=1, keepdims=True)
            forward[step] /= totals
            node_potentials[step] /= totals
            prev_forward[next_step] = forward[step][: next_step.stop - next_step.start]
        backward = np.ones_like(node_potentials)
        for next_step, step in pairwise(reversed(steps)):
            backward[step][: next_step.stop - next_step.start] = (
                backward[next_step] * node_potentials[next_step]
            ) @ edge_potentials.T
        marginals = np.empty_like(node_potentials)
        marginals[order] = forward * backward
        return marginals, edge_potentials * (
            prev_forward.T @ (backward * node_potentials)
        )

    def _contested(self, batch: SequenceBatch) -> np.ndarray:
        """Return the indices of sequences where another path may tie or beat staying in state 0.

        At each token outside state 0, another path gains at most its state's emission margin plus
        ``max_gain``. It therefore needs at least one token where that sum is non-negative.
        """
        gains = self.transitions - self.transitions[0, 0]
        entry_gain, continue_gain = (
            part.max(initial=-np.inf) for part in (gains[0, 1:], gains[1:, 1:])
        )
        max_gain = max(entry_gain + gains[:, 0].max(), continue_gain)
        # Also include sequences where rounding error in the Viterbi sums could change the result.
        n_templates = len(batch.features)
        max_length = batch.sizes.max(initial=0)
        max_step_score = (
            n_templates * self._largest_emission
            + abs(self.transitions[0, 0])
            + gains.max()
        )
        tolerance = (
            4
            * np.finfo(self.emissions.dtype).eps
            * (max_length + n_templates)
            * max_step_score
        )
        threshold = -max_gain - tolerance

        # Summed feature margins bound a token's margin, and need one value per feature, not a row.
        tokens = np.flatnonzero(sum(map(self._leads.take, batch.features)) >= threshold)
        scores = self.scores(batch.features, tokens)
        tokens = tokens[(scores[:, 1:] - scores[:, :1] >= threshold).any(axis=1)]
        return np.unique(find_run_indices(tokens, sizes_to_bounds(batch.sizes)))


def fit_crf(
    examples: Sequence[tuple[SequenceBatch, np.ndarray]],
    n_features: int,
    allowed: np.ndarray,
    epochs: int,
    learning_rate: float = 0.3,
    l2_penalty: float = 1e-3,
) -> LinearChainCRF:
    """Fit a CRF to labelled batches by L2-regularized maximum likelihood, using AdaGrad.

    ``allowed[a, b]`` indicates whether the transition from state ``a`` to state ``b`` is valid.
    """
    emissions = np.zeros((n_features, len(allowed)), np.float32)
    model = LinearChainCRF(
        emissions, np.where(allowed, 0, _FORBIDDEN_TRANSITION_SCORE).astype(np.float32)
    )
    emission_sq_grads = np.ones_like(emissions)
    transition_sq_grads = np.ones(allowed.shape)
    for batch, labels in [*examples] * epochs:
        errors, transition_grad = model.expectations(batch)
        errors[np.arange(len(labels)), labels] -= 1
        prev_labels = np.roll(labels, 1)
        prev_labels[sizes_to_bounds(batch.sizes)[:-1]] = 0
        np.subtract.at(transition_grad, (prev_labels, labels), 1)
        transition_sq_grads += transition_grad**2
        model.transitions -= (
            learning_rate * transition_grad / np.sqrt(transition_sq_grads)
        )

        feature_ids, inverse = np.unique(batch.features.ravel(), return_inverse=True)
        error_sums = [
            np.bincount(inverse, np.tile(column, len(batch.features)))
            for column in errors.T
        ]
        emission_grad = (
            np.column_stack(error_sums) + l2_penalty * emissions[feature_ids]
        )
        emission_sq_grads[feature_ids] += emission_grad**2
        emissions[feature_ids] -= (
            learning_rate * emission_grad / np.sqrt(emission_sq_grads[feature_ids])
        )
    # Pruning bounds are computed at construction, so build a new model from the final weights.
    return LinearChainCRF(emissions, model.transitions)
