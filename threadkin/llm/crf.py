"""A linear-chain conditional random field (Lafferty, McCallum and Pereira 2001) on batches of sequences.

Sequences are sorted by length and packed in time-major order, so each Viterbi or forward-backward
time step is one NumPy operation over all active sequences, without padding.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np

from threadkin.llm.batches import lengths_to_offsets, concat_ranges

# A token's label depends on the features of the tokens at these relative offsets.
CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)

_OUTSIDE_LABEL = "outside"


class Sequences:
    """Packed token sequences of the given ``lengths``. Token ``i`` has the features ``type_features[types[i]]``."""

    def __init__(
        self,
        types: np.ndarray,
        lengths: np.ndarray,
        type_features: Sequence[Sequence[str]],
    ):
        self.type_features = [*type_features, [_OUTSIDE_LABEL]]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
        longest_first = np.argsort(-lengths, kind="stable")
        sequence_ids = longest_first[
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ]
        # The original token index at each packed position, and the slice of positions for each time step.
        self.tokens = lengths_to_offsets(lengths)[sequence_ids] + np.repeat(
            np.arange(len(batch_sizes)), batch_sizes
        )
        self.steps = [
            slice(start, end)
            for start, end in pairwise(lengths_to_offsets(batch_sizes).tolist())
        ]

        pad_width = max(map(abs, CONTEXT_OFFSETS))
        positions = self.tokens + pad_width * (sequence_ids + 1)
        padded = np.full(
            len(types) + pad_width * (len(lengths) + 1), len(type_features)
        )
        padded[positions] = types[self.tokens]
        self.neighbors = [padded[positions + offset] for offset in CONTEXT_OFFSETS]

    def indicators(self, features: dict[str, int]) -> np.ndarray:
        """Build the binary indicator matrix of shape (token types, features)."""
        matrix = np.zeros((len(self.type_features), len(features)), np.float32)
        for row, names in enumerate(self.type_features):
            matrix[row, [features[name] for name in names if name in features]] = 1
        return matrix

    def scores(self, type_scores: np.ndarray) -> np.ndarray:
        """Compute (position, label) emission scores from ``type_scores`` indexed by (context offset, type, label)."""
        total = np.zeros((len(self.tokens), type_scores.shape[2]), type_scores.dtype)
        for scores, neighbors in zip(type_scores, self.neighbors, strict=True):
            total += scores.take(neighbors, axis=0)
        return total


@dataclass(frozen=True)
class Crf:
    """A trained CRF model.

    ``emission`` is indexed by (context offset, feature, label). The last row of ``transition`` holds the start scores.
    """

    labels: list[str]
    features: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray

    def viterbi(self, sequences: Sequences) -> np.ndarray:
        """Return each token's label index on the highest-scoring path through its sequence."""
        trellis = np.ascontiguousarray(
            sequences.scores(sequences.indicators(self.features) @ self.emission).T
        )
        transitions = self.transition[:-1]
        steps = sequences.steps
        for first_step in steps[:1]:
            trellis[:, first_step] += self.transition[-1][:, None]
        for prev_step, step in pairwise(steps):
            trellis[:, step] += (
                trellis[:, None, _active_sequence_slice(prev_step, step)]
                + transitions[:, :, None]
            ).max(axis=0)

        labels = np.empty(len(sequences.tokens), np.intp)
        next_labels = np.zeros(0, np.intp)
        for step in reversed(steps):
            scores = trellis[:, step]
            scores[:, : len(next_labels)] += transitions[:, next_labels]
            next_labels = labels[sequences.tokens[step]] = scores.argmax(axis=0)
        return labels


def train(
    sequences: Sequences,
    gold_labels: Sequence[str],
    epochs: int = 80,
    lr: float = 0.2,
    l2: float = 0.05,
) -> Crf:
    """Maximize the L2-regularized conditional likelihood of ``gold_labels`` with Adam, starting from zero weights."""
    labels, label_ids = np.unique(np.array(gold_labels), return_inverse=True)
    features = {
        name: idx
        for idx, name in enumerate(sorted(set(chain(*sequences.type_features))))
    }
    indicators = sequences.indicators(features)
    targets = np.eye(len(labels))[label_ids[sequences.tokens]]
    weights = [
        np.zeros((len(CONTEXT_OFFSETS), len(features), len(labels))),
        np.zeros((len(labels) + 1, len(labels))),
    ]
    first_moments = [np.zeros_like(w) for w in weights]
    second_moments = [np.zeros_like(w) for w in weights]
    for epoch in range(1, epochs + 1):
        gradients = loss_gradients(sequences, indicators, targets, *weights)
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            gradient += l2 * weight
            m += 0.2 * (gradient - m)
            v += 0.1 * (gradient**2 - v)
            update = m / (1 - 0.8**epoch) / (np.sqrt(v / (1 - 0.9**epoch)) + 1e-8)
            weight -= lr * (1 - (epoch - 1) / epochs) * update
    return Crf(
        labels.tolist(), features, *[weight.astype(np.float32) for weight in weights]
    )


def loss_gradients(
    sequences: Sequences,
    indicators: np.ndarray,
    targets: np.ndarray,
    emission: np.ndarray,
    transition: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the emission and transition gradients as expected minus observed feature counts.

    Uses the forward-backward algorithm, with each time step scaled to sum to one.
    """
    scores = sequences.scores(indicators @ emission)
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_trans = np.exp(transition)
    steps = sequences.steps
    forward = np.empty_like(potentials)
    backward = np.ones_like(potentials)
    for prev_step, step in pairwise([None, *steps]):
        forward_msg = (
            forward[_active_sequence_slice(prev_step, step)] @ exp_trans[:-1]
            if prev_step
            else exp_trans[-1]
        )
        potentials[step] /= (forward_msg * potentials[step]).sum(axis=1, keepdims=True)
        forward[step] = forward_msg * potentials[step]

    trans_grad = np.zeros_like(transition)
    for step, prev_step in pairwise(reversed(steps)):
        prev_active = _active_sequence_slice(prev_step, step)
        backward_msg = potentials[step] * backward[step]
        backward[prev_active] = backward_msg @ exp_trans[:-1].T
        trans_grad[:-1] += (
            exp_trans[:-1] * (forward[prev_active].T @ backward_msg)
            - targets[prev_active].T @ targets[step]
        )
    residuals = forward * backward - targets
    trans_grad[-1] = residuals[steps[0]].sum(axis=0)
    label_grads = np.ascontiguousarray(residuals.T)
    type_grads = np.array(
        [
            [np.bincount(types, grad, len(indicators)) for grad in label_grads]
            for types in sequences.neighbors
        ]
    )
    return (type_grads @ indicators).transpose(0, 2, 1), trans_grad


def _active_sequence_slice(prev_step: slice, step: slice) -> slice:
    """Return the positions in ``prev_step`` of the sequences that are still active at ``step``."""
    return slice(prev_step.start, prev_step.start + step.stop - step.start)
