"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a token sequence into segments. Label 0 marks single tokens outside any entity, and the other labels
are entity types. A labelling's score is the sum of its entity-level feature weights and label transition weights, so
boundaries and types are predicted jointly.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

OUTSIDE = 0

# Candidate entities ending at one token: their start positions, and one row of feature indices per candidate.
Candidates = tuple[np.ndarray, np.ndarray]
# Start token, end token (exclusive), and label.
Entity = tuple[int, int, int]


@dataclass(frozen=True)
class SemiCrf:
    """A semi-CRF with ``weights`` of shape (features, entity types) and ``transitions`` of shape (labels, labels)."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def blank(cls, n_features: int, n_types: int) -> "SemiCrf":
        return cls(
            np.zeros((n_features, n_types), np.float32),
            np.zeros((n_types + 1, n_types + 1), np.float32),
        )

    def decode(self, n_tokens: int, lattice: Iterable[Candidates]) -> list[Entity]:
        """Return the entities of the highest-scoring labelling, using Viterbi decoding over the candidate lattice."""
        n_labels = len(self.transitions)
        # entry_scores[i, y] is the best score of the first i tokens, given that label y comes next.
        entry_scores = np.tile(
            self.transitions[OUTSIDE].astype(float), (n_tokens + 1, 1)
        )
        prev_labels, best_starts = np.zeros((2, n_tokens + 1, n_labels), np.int32)
        best_starts[:, OUTSIDE], end_scores = np.arange(-1, n_tokens), np.empty(
            n_labels
        )
        for end, (starts, features) in enumerate(lattice, 1):
            end_scores[OUTSIDE] = entry_scores[end - 1, OUTSIDE]
            if not len(starts):
                entry_scores[end] += end_scores[OUTSIDE]
                continue
            scores = entry_scores[starts, 1:] + self.weights.take(features, axis=0).sum(
                axis=1
            )
            end_scores[1:], best_starts[end, 1:] = (
                scores.max(axis=0),
                starts[scores.argmax(axis=0)],
            )
            path_scores = end_scores[:, None] + self.transitions
            entry_scores[end], prev_labels[end] = path_scores.max(
                axis=0
            ), path_scores.argmax(axis=0)

        entities, end, label = [], n_tokens, OUTSIDE
        while end:
            label = int(prev_labels[end, label])
            start = int(best_starts[end, label])
            if label != OUTSIDE:
                entities.append((start, end, label))
            end = start
        return entities[::-1]

    def expectations(
        self, lattice: Sequence[Candidates]
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Compute (candidate, type) marginals and expected transition counts with the forward-backward algorithm."""
        entry_scores = np.tile(
            self.transitions[OUTSIDE].astype(float), (len(lattice) + 1, 1)
        )
        end_scores = np.full_like(entry_scores, -np.inf)
        scores = []
        for end, (starts, features) in enumerate(lattice, 1):
            scores.append(entry_scores[starts, 1:] + self.weights[features].sum(axis=1))
            end_scores[end, OUTSIDE], end_scores[end, 1:] = entry_scores[
                end - 1, OUTSIDE
            ], np.logaddexp.reduce(scores[-1])
            entry_scores[end] = np.logaddexp.reduce(
                end_scores[end, :, None] + self.transitions
            )

        marginals = []
        transition_counts = np.zeros(self.transitions.shape)
        entry_probs = np.zeros_like(entry_scores)
        entry_probs[-1, OUTSIDE] = 1
        for end in range(len(lattice), 0, -1):
            edge_probs = (
                np.exp(end_scores[end, :, None] + self.transitions - entry_scores[end])
                * entry_probs[end]
            )
            end_probs = edge_probs.sum(axis=1)
            marginals.append(
                np.exp(scores[end - 1] - end_scores[end, 1:]) * end_probs[1:]
            )
            transition_counts += edge_probs
            entry_probs[end - 1, OUTSIDE] += end_probs[OUTSIDE]
            entry_probs[lattice[end - 1][0], 1:] += marginals[-1]
        return marginals[::-1], transition_counts

    def learn(
        self,
        lattice: Sequence[Candidates],
        entities: Sequence[Entity],
        learning_rate: float,
    ) -> None:
        """Take one gradient step on the log likelihood of the gold ``entities``, which must be in the lattice."""
        errors, transition_grad = self.expectations(lattice)
        labels, prev_end = [OUTSIDE], 0
        for start, end, label in sorted(entities):
            errors[end - 1][lattice[end - 1][0] == start, label - 1] -= 1
            labels = [*labels, *[OUTSIDE] * (start - prev_end), label]
            prev_end = end
        for transition in pairwise(
            [*labels, *[OUTSIDE] * (len(lattice) - prev_end + 1)]
        ):
            transition_grad[transition] -= 1

        errors = np.concatenate(errors)
        features = np.concatenate([features for _, features in lattice])
        update_mask = np.abs(errors).max(axis=1) > 1e-4
        np.subtract.at(
            self.weights,
            features[update_mask],
            learning_rate * errors[update_mask, None, :],
        )
        # Keep the OUTSIDE -> OUTSIDE weight at 0. As a per-token reward it would only penalise long entities.
        transition_grad[OUTSIDE, OUTSIDE] = 0
        np.subtract(
            self.transitions, learning_rate * transition_grad, out=self.transitions
        )
