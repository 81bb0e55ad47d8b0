"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

The model labels segments of up to MAX_SEGMENT_LENGTH tokens rather than single tokens, which allows
segment-level features. Boundaries and labels are decoded jointly by dynamic programming.
Label 0 marks single tokens outside any entity, and is also used to pad batched sequences.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

MAX_SEGMENT_LENGTH = 15
FEATURE_COUNT = 1 << 17

_LOG_ZERO = np.float32(-1e4)
_LEARNING_RATE = 0.25

# (sequence index, start token, exclusive end token, label)
Segment = tuple[int, int, int, int]


@dataclass(frozen=True)
class Lattice:
    """Features of all candidate segments. Feature arrays have leading axes (sequence, token)."""

    lengths: np.ndarray  # tokens per sequence; at least one padding token follows
    first: np.ndarray  # features of any segment starting at the token
    last: np.ndarray  # features of any segment ending at the token
    inside: np.ndarray  # features of any segment containing the token
    whole: np.ndarray  # segment-level features, by last token and segment length


@dataclass(frozen=True)
class SemiCrf:
    weights: np.ndarray  # indexed by (feature, entity label)
    transitions: np.ndarray  # indexed by (label, next label)

    @classmethod
    def fit(
        cls, batches: Iterable[tuple[Lattice, list[Segment]]], num_entity_kinds: int
    ) -> Self:
        """Maximise the likelihood of the labelled entities, taking one Adagrad step per batch."""
        model = cls(
            np.zeros((FEATURE_COUNT, num_entity_kinds), np.float32),
            np.zeros((num_entity_kinds + 1, num_entity_kinds + 1), np.float32),
        )
        parameters = (model.weights, model.transitions)
        grad_sq_sums = [np.full_like(param, 0.25) for param in parameters]
        for lattice, entities in batches:
            for param, grad_sq_sum, grad in zip(
                parameters, grad_sq_sums, model.slopes(lattice, entities)
            ):
                grad_sq_sum += grad**2
                param -= _LEARNING_RATE * grad / np.sqrt(grad_sq_sum)
        return model

    def scores(self, lattice: Lattice) -> np.ndarray:
        """Return candidate segment scores, indexed by (sequence, last token, length - 1, label)."""
        first, last, inside, whole = (
            sum(
                self.weights.take(feature, axis=0)
                for feature in np.moveaxis(features, -1, 0)
            )
            for features in (lattice.first, lattice.last, lattice.inside, lattice.whole)
        )
        starts = segment_starts(first.shape[1])
        prefix_sums = inside.cumsum(axis=1)
        entity_scores = (
            whole
            + (last + prefix_sums)[:, :, None]
            + (first + inside - prefix_sums)[:, starts.clip(0)]
        )
        is_padding = np.arange(len(starts)) >= lattice.lengths[:, None]
        entity_scores[is_padding[:, :, None] | (starts < 0)] = _LOG_ZERO
        outside_scores = np.full((*entity_scores.shape[:-1], 1), _LOG_ZERO)
        outside_scores[:, :, 0] = 0
        return np.concatenate([outside_scores, entity_scores], axis=-1)

    def decode(self, lattice: Lattice) -> list[Segment]:
        """Return the entities in each sequence's best segmentation, using Viterbi decoding."""
        scores = self.scores(lattice)
        alpha_end, alpha_start = self._forward(scores, np.max)
        entities = []
        for seq_idx, length in enumerate(lattice.lengths.tolist()):
            stop, label = length, 0
            while stop:
                label = int(
                    (alpha_end[seq_idx, stop] + self.transitions[:, label]).argmax()
                )
                start = stop - 1
                if label:
                    path_scores = _score_segments_ending_at(
                        scores[seq_idx, None], alpha_start[seq_idx, None], start
                    )
                    start -= int(path_scores[0, :, label].argmax())
                    entities.append((seq_idx, start, stop, label))
                stop = start
        return sorted(entities)

    def slopes(
        self, lattice: Lattice, entities: list[Segment]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the negative log-likelihood gradients: expected minus observed feature counts."""
        score_grad, transition_grad = self._expectations(self.scores(lattice))
        labels = np.zeros(score_grad.shape[:2], int)
        is_start = np.ones(score_grad.shape[:2], bool)
        for seq_idx, start, stop, label in entities:
            score_grad[seq_idx, stop - 1, stop - start - 1, label] -= 1
            labels[seq_idx, start:stop], is_start[seq_idx, start + 1 : stop] = (
                label,
                False,
            )
        np.subtract.at(
            transition_grad, (np.roll(labels, 1, axis=1)[is_start], labels[is_start]), 1
        )

        score_grad = score_grad[..., 1:]
        last_grad = score_grad.sum(axis=2)
        first_grad = score_grad[:, :, 0].copy()
        for offset in range(1, min(MAX_SEGMENT_LENGTH, score_grad.shape[1])):
            first_grad[:, :-offset] += score_grad[:, offset:, offset]
        inside_grad = (first_grad - last_grad).cumsum(axis=1) + last_grad
        weight_grad = np.zeros_like(self.weights)
        for features, grad in (
            (lattice.first, first_grad),
            (lattice.last, last_grad),
            (lattice.inside, inside_grad),
            (lattice.whole, score_grad),
        ):
            *indices, label = np.nonzero(np.abs(grad) > 1e-4)
            np.add.at(
                weight_grad,
                (features[*indices], label[:, None]),
                grad[*indices, label][:, None],
            )
        return weight_grad, transition_grad

    def _forward(self, scores: np.ndarray, reduce_fn) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-label forward scores for ending and starting a segment before each token."""
        batch_size, num_tokens, _, num_labels = scores.shape
        alpha_end = np.full((batch_size, num_tokens + 1, num_labels), _LOG_ZERO)
        alpha_end[:, 0, 0] = 0
        alpha_start = np.empty((batch_size, num_tokens, num_labels), np.float32)
        for t in range(num_tokens):
            alpha_start[:, t] = reduce_fn(
                alpha_end[:, t, :, None] + self.transitions, axis=1
            )
            alpha_end[:, t + 1] = reduce_fn(
                _score_segments_ending_at(scores, alpha_start, t), axis=1
            )
        return alpha_end, alpha_start

    def _expectations(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute segment marginals and expected transition counts with a forward-backward pass."""
        alpha_end, alpha_start = self._forward(scores, _log_sum_exp)
        marginals = np.zeros_like(scores)
        transition_counts = np.zeros_like(self.transitions)
        start_probs = np.zeros_like(alpha_start)
        end_probs = np.zeros_like(alpha_end[:, 0])
        end_probs[:, 0] = 1
        for t in reversed(range(scores.shape[1])):
            path_scores = _score_segments_ending_at(scores, alpha_start, t)
            segment_probs = end_probs[:, None] * np.exp(
                path_scores - alpha_end[:, t + 1, None]
            )
            marginals[:, t, : segment_probs.shape[1]] = segment_probs
            start_probs[:, t + 1 - segment_probs.shape[1] : t + 1] += segment_probs[
                :, ::-1
            ]
            edge_marginals = (
                alpha_end[:, t, :, None] + self.transitions - alpha_start[:, t, None]
            )
            edge_marginals = start_probs[:, t, None] * np.exp(edge_marginals)
            end_probs = edge_marginals.sum(axis=2)
            transition_counts += edge_marginals.sum(axis=0)
        return marginals, transition_counts


def segment_starts(num_tokens: int) -> np.ndarray:
    """Return segment start indices by (last token, length - 1); negative if out of bounds."""
    return np.arange(num_tokens)[:, None] - np.arange(MAX_SEGMENT_LENGTH)


def _score_segments_ending_at(
    scores: np.ndarray, alpha_start: np.ndarray, token_idx: int
) -> np.ndarray:
    prefix_scores = alpha_start[:, token_idx::-1][:, :MAX_SEGMENT_LENGTH]
    return prefix_scores + scores[:, token_idx, : prefix_scores.shape[1]]


def _log_sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - max_values).sum(axis=axis)) + max_values.squeeze(axis)
