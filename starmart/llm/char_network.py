"""A character-level CNN in NumPy that distinguishes real secrets from false positives.

The candidate and its context use separate character embeddings. These pass through one convolution with ReLU,
global max and mean pooling, and a linear layer. Platt scaling converts the resulting logit to a probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import lengths_to_offsets

# Vocabulary: ASCII plus one out-of-vocabulary token, a second copy of both for candidate characters, and padding.
ALPHABET_SIZE = 129
PADDING = 2 * ALPHABET_SIZE
EMBEDDING, KERNEL, FILTERS = 10, 5, 32
FRAME = 256
FRAMES_PER_STEP = 256
EXAMPLES_PER_STEP = 64
# Small datasets train for extra epochs so that the weights get about this many steps to converge.
MIN_STEPS = 500


class Snippet(NamedTuple):
    """A candidate secret and its surrounding context."""

    before: str
    candidate: str
    after: str

    def symbols(self) -> np.ndarray:
        char_ids = np.minimum(
            np.frombuffer("".join(self).encode("utf-32-le"), "<u4"), ALPHABET_SIZE - 1
        ).astype(np.int16)
        char_ids[
            len(self.before) : len(self.before) + len(self.candidate)
        ] += ALPHABET_SIZE
        padding = np.full(KERNEL // 2 + 1, PADDING, np.int16)
        return np.concatenate([padding, char_ids, padding])


class Example(NamedTuple):
    snippet: Snippet
    is_secret: bool


class Network:
    def __init__(self, rng: np.random.Generator):
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.weights = {
            "embedding": init_weights(0.5, PADDING + 1, EMBEDDING),
            "kernel": init_weights(
                (KERNEL * EMBEDDING) ** -0.5, KERNEL * EMBEDDING, FILTERS
            ),
            "kernel_bias": init_weights(0, FILTERS),
            "output": init_weights(0.1, 2 * FILTERS),
            "output_bias": init_weights(0, 1),
        }

    def logits(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return one logit per snippet. Long snippets are split into frames and pooled across them, not truncated."""
        max_pooled, sums = np.zeros((2, len(snippets), FILTERS))
        counts = np.zeros(len(snippets))
        frames = (
            (snippet_idx, char_ids[start : start + FRAME + KERNEL - 1])
            for snippet_idx, char_ids in enumerate(map(Snippet.symbols, snippets))
            for start in range(0, len(char_ids) - KERNEL + 1, FRAME)
        )
        for batch in batched(frames, FRAMES_PER_STEP):
            snippet_indices, sequences = map(list, zip(*batch))
            _, _, activations, offsets = self._convolve(sequences)
            np.maximum.at(
                max_pooled,
                snippet_indices,
                np.maximum.reduceat(activations, offsets[:-1]),
            )
            np.add.at(sums, snippet_indices, np.add.reduceat(activations, offsets[:-1]))
            np.add.at(counts, snippet_indices, np.diff(offsets))
        return (
            np.hstack([max_pooled, sums / counts[:, None]]) @ self.weights["output"]
            + self.weights["output_bias"]
        )

    def gradients(
        self, sequences: Sequence[np.ndarray], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each entry in `weights`."""
        windows, inputs, activations, offsets = self._convolve(sequences)
        starts, counts = offsets[:-1], np.diff(offsets)
        inv_counts = (1 / counts[:, None]).astype(activations.dtype)
        max_pooled = np.maximum.reduceat(activations, starts)
        features = np.hstack(
            [max_pooled, np.add.reduceat(activations, starts) * inv_counts]
        )
        grad_logits = (
            sigmoid(features @ self.weights["output"] + self.weights["output_bias"])
            - labels
        ) / len(labels)

        grad_max, grad_mean = np.hsplit(
            np.outer(grad_logits, self.weights["output"]), 2
        )
        grad_conv = (activations == max_pooled.repeat(counts, 0)) * grad_max.repeat(
            counts, 0
        )
        grad_conv = (grad_conv + (grad_mean * inv_counts).repeat(counts, 0)) * (
            activations > 0
        )
        grad_inputs = (grad_conv @ self.weights["kernel"].T).reshape(-1, EMBEDDING)
        return {
            "embedding": np.column_stack(
                [
                    np.bincount(windows.ravel(), column, PADDING + 1)
                    for column in grad_inputs.T
                ]
            ),
            "kernel": inputs.T @ grad_conv,
            "kernel_bias": grad_conv.sum(axis=0),
            "output": grad_logits @ features,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def learn(
        self,
        examples: Sequence[Example],
        epochs: int,
        rng: np.random.Generator,
        learning_rate: float = 0.02,
    ) -> None:
        """Train with Adam on shuffled mini-batches, decaying the learning rate linearly to zero."""
        sequences = [example.snippet.symbols() for example in examples]
        labels = np.array([example.is_secret for example in examples], np.float32)
        epochs = max(epochs, MIN_STEPS * EXAMPLES_PER_STEP // len(examples))
        indices = np.concatenate(
            [rng.permutation(len(examples)) for _ in range(epochs)]
        )
        batches = np.array_split(indices, -(-len(indices) // EXAMPLES_PER_STEP))
        first_moments = dict.fromkeys(self.weights, 0.0)
        second_moments = dict.fromkeys(self.weights, 0.0)
        for step, batch in enumerate(batches, 1):
            step_size = (
                learning_rate
                * (1 - (step - 1) / len(batches))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(
                [sequences[i] for i in batch], labels[batch]
            ).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = (
                    0.999 * second_moments[name] + 0.001 * gradient**2
                )
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )

    def _convolve(self, sequences: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Return the character ID windows, embeddings and activations at each position, plus the sequence offsets."""
        counts = np.array([len(sequence) - KERNEL + 1 for sequence in sequences])
        window_starts = np.arange(counts.sum()) + (KERNEL - 1) * np.arange(
            len(counts)
        ).repeat(counts)
        windows = np.concatenate(sequences).astype(np.intp)[
            window_starts[:, None] + np.arange(KERNEL)
        ]
        inputs = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        activations = np.maximum(
            inputs @ self.weights["kernel"] + self.weights["kernel_bias"], 0
        )
        return windows, inputs, activations, lengths_to_offsets(counts)


@dataclass(frozen=True)
class Classifier:
    """A calibrated network with its decision threshold and its recall and precision on a held-out test set."""

    network: Network
    slope: float
    intercept: float
    threshold: float
    recall: float
    precision: float

    def probabilities(self, snippets: Sequence[Snippet]) -> np.ndarray:
        return sigmoid(self.slope * self.network.logits(snippets) + self.intercept)


def fit(
    examples: Sequence[Example],
    min_recall: float = 0.98,
    epochs: int = 6,
    seed: int = 0,
) -> Classifier:
    """Train, calibrate and evaluate a classifier on a 60/20/20 split of the examples.

    Identical candidates are assigned to the same split. The decision threshold is 0.5, lowered as needed to
    reach `min_recall` on the calibration split.
    """
    splits: list[list[Example]] = [[], [], []]
    for example in examples:
        splits[max(0, zlib.crc32(example.snippet.candidate.encode()) % 5 - 2)].append(
            example
        )
    if any(len({example.is_secret for example in split}) < 2 for split in splits):
        raise ValueError(
            "Too few labelled findings: training, calibration and testing each need both kinds"
        )
    rng = np.random.default_rng(seed)
    network = Network(rng)
    network.learn(splits[0], epochs, rng)

    def score_split(split: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
        return network.logits([ex.snippet for ex in split]), np.array(
            [ex.is_secret for ex in split]
        )

    logits, is_secret = score_split(splits[1])
    slope, intercept = _fit_platt_scaling(logits, is_secret)
    positive_probs = np.sort(sigmoid(slope * logits[is_secret] + intercept))
    threshold = min(
        0.5,
        float(
            positive_probs[
                min(
                    int((1 - min_recall) * len(positive_probs)), len(positive_probs) - 1
                )
            ]
        ),
    )
    logits, is_secret = score_split(splits[2])
    predictions = sigmoid(slope * logits + intercept) >= threshold
    true_positives = int((predictions & is_secret).sum())
    return Classifier(
        network,
        slope,
        intercept,
        threshold,
        true_positives / is_secret.sum(),
        true_positives / max(1, predictions.sum()),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _fit_platt_scaling(
    logits: np.ndarray, is_secret: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression on smoothed labels. Updates use the 1/4 curvature bound, so they never overshoot."""
    num_positives = is_secret.sum()
    num_negatives = (~is_secret).sum()
    targets = np.where(
        is_secret, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    design_matrix = np.column_stack([logits, np.ones(len(logits))])
    step_matrix = 4 * np.linalg.pinv(design_matrix)
    coefficients = np.zeros(2)
    for _ in range(2000):
        coefficients += step_matrix @ (targets - sigmoid(design_matrix @ coefficients))
    return float(coefficients[0]), float(coefficients[1])
