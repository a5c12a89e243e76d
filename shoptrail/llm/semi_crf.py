"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A token sequence is split into segments. Label 0 marks a single token outside any entity; every other label
marks an entity, which must be one of the caller's candidate segments. A segmentation's score is the sum of each
entity's span-level feature weights, plus a transition weight for each pair of adjacent labels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

Segment = tuple[int, int, int]


class Candidate(NamedTuple):
    """A candidate segment covering the half-open token range ``[start, end)``, with its active feature names."""

    start: int
    end: int
    features: Sequence[str]


class Example(NamedTuple):
    """A training sequence of ``length`` tokens, its candidates, and its gold entities as ``start, end, label``."""

    length: int
    candidates: Sequence[Candidate]
    entities: Sequence[Segment]


@dataclass(frozen=True)
class SemiMarkovCrf:
    """A CRF whose ``weights`` have one row per feature and one column per entity label. Unknown features use row 0."""

    rows: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def feature_rows(self, candidate: Candidate) -> list[int]:
        """Return the row indices into ``weights`` for a candidate's features."""
        return [self.rows.get(name, 0) for name in candidate.features]

    def decode(self, length: int, candidates: Iterable[Candidate]) -> list[Segment]:
        """Return the entities of the best segmentation using Viterbi decoding. Candidates must be sorted by end."""
        n_labels = len(self.transitions)
        # Per position and label: the best score on entering a segment there, and a backpointer to the previous label.
        entry_scores = np.empty((length + 1, n_labels))
        backpointers = np.zeros((length + 1, n_labels), int)
        starts = np.zeros((length + 1, n_labels), int)
        entry_scores[0] = self.transitions[0]
        candidate_iter = iter(candidates)
        candidate = next(candidate_iter, None)
        for end in range(1, length + 1):
            end_scores = np.full(n_labels, -np.inf)
            end_scores[0], starts[end, 0] = entry_scores[end - 1, 0], end - 1
            while candidate and candidate.end == end:
                scores = entry_scores[candidate.start, 1:] + self.weights[
                    self.feature_rows(candidate)
                ].sum(0)
                is_better = scores > end_scores[1:]
                end_scores[1:][is_better], starts[end, 1:][is_better] = (
                    scores[is_better],
                    candidate.start,
                )
                candidate = next(candidate_iter, None)
            next_scores = end_scores[:, None] + self.transitions
            entry_scores[end], backpointers[end] = next_scores.max(
                0
            ), next_scores.argmax(0)

        entities, end, label = [], length, 0
        while end:
            label = int(backpointers[end, label])
            start = int(starts[end, label])
            if label:
                entities.append((start, end, label))
            end = start
        return entities[::-1]


def compute_expected_counts(
    length: int, spans: np.ndarray, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each (candidate, entity label) pair and the expected transition counts.

    Uses the forward-backward algorithm. The sequence is padded with the outside label at both ends.
    """
    n_labels = len(transitions)
    segment_scores = np.full((length + 1, length + 1, n_labels), -np.inf)
    segment_scores[np.arange(length), np.arange(1, length + 1), 0] = 0
    segment_scores[spans[:, 0], spans[:, 1], 1:] = scores
    logsumexp = np.logaddexp.reduce

    alpha_end, alpha_start, beta_start, beta_end = np.full(
        (4, length + 1, n_labels), -np.inf
    )
    alpha_end[0, 0] = beta_start[length, 0] = 0
    for position in range(length + 1):
        if position:
            alpha_end[position] = logsumexp(
                alpha_start[:position] + segment_scores[:position, position]
            )
        alpha_start[position] = logsumexp(alpha_end[position, :, None] + transitions)
    for position in range(length, -1, -1):
        if position < length:
            beta_start[position] = logsumexp(
                segment_scores[position, position + 1 :] + beta_end[position + 1 :]
            )
        beta_end[position] = logsumexp(transitions + beta_start[position], axis=1)

    log_z = alpha_start[length, 0]
    marginals = np.exp(
        alpha_start[spans[:, 0], 1:] + scores + beta_end[spans[:, 1], 1:] - log_z
    )
    return marginals, np.exp(
        alpha_end[:, :, None] + transitions + beta_start[:, None, :] - log_z
    ).sum(0)


def _compute_observed_counts(
    example: Example, n_labels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gold label indicators and transition counts, in the same format as ``compute_expected_counts``."""
    gold_labels = {(start, end): label for start, end, label in example.entities}
    indicators = np.eye(n_labels)[
        [gold_labels.get(candidate[:2], 0) for candidate in example.candidates], 1:
    ]
    path, position = [0], 0
    for start, end, label in sorted(example.entities):
        path += [0] * (start - position) + [label]
        position = end
    path += [0] * (example.length - position + 1)
    transition_counts = np.zeros((n_labels, n_labels))
    np.add.at(transition_counts, (path[:-1], path[1:]), 1)
    return indicators, transition_counts


def fit_crf(
    examples: Sequence[Example], n_entity_labels: int, epochs: int = 2, lr: float = 0.5
) -> SemiMarkovCrf:
    """Maximize the conditional likelihood with AdaGrad. Every candidate must have the same number of features."""
    examples = [example for example in examples if example.candidates]
    feature_counts = Counter(
        name
        for example in examples
        for name in {n for c in example.candidates for n in c.features}
    )
    rows = {
        name: row
        for row, name in enumerate(
            sorted(name for name, count in feature_counts.items() if count > 1), 1
        )
    }
    model = SemiMarkovCrf(
        rows,
        np.zeros((len(rows) + 1, n_entity_labels)),
        np.zeros((n_entity_labels + 1,) * 2),
    )
    weight_sq_grads = np.full_like(model.weights, 0.1)
    transition_sq_grads = np.full_like(model.transitions, 0.1)

    for example in examples * epochs:
        spans = np.array([candidate[:2] for candidate in example.candidates])
        features = np.array(
            [model.feature_rows(candidate) for candidate in example.candidates]
        )
        marginals, expected_counts = compute_expected_counts(
            example.length, spans, model.weights[features].sum(1), model.transitions
        )
        indicators, observed_counts = _compute_observed_counts(
            example, n_entity_labels + 1
        )

        active_rows, inverse = np.unique(features, return_inverse=True)
        grads = np.zeros((len(active_rows), n_entity_labels))
        np.add.at(
            grads, inverse.reshape(features.shape), (indicators - marginals)[:, None, :]
        )
        grads[active_rows == 0] = 0
        weight_sq_grads[active_rows] += grads**2
        model.weights[active_rows] += lr * grads / np.sqrt(weight_sq_grads[active_rows])
        transition_sq_grads += (observed_counts - expected_counts) ** 2
        model.transitions[:] += (
            lr * (observed_counts - expected_counts) / np.sqrt(transition_sq_grads)
        )
    return model
