"""A linear-chain conditional random field (CRF) that tags words as inside or outside a span.

With binary tags, the model is fully defined by a unary score per word (a bias plus the word's
feature weights) and a pairwise coupling that rewards consecutive in-span words.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from staylake.functions.numeric import DEFAULT_SEED
from staylake.llm.hashing import HashIndex
from staylake.llm.network import sigmoid

# Clip scores to avoid overflow in products along the chain. Probabilities already saturate here.
_MAX_SCORE = 30.0


class TaggedBatch(NamedTuple):
    """A training batch: feature IDs (one row per feature type), chain continuation mask, tags."""

    features: np.ndarray
    follows: np.ndarray
    tags: np.ndarray


@dataclass(frozen=True)
class ChainCrf:
    """A trained CRF. ``weights`` has one entry per known feature and a final 0 for unknown ones."""

    features: HashIndex
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(
        self, features: Iterable[np.ndarray], follows: np.ndarray
    ) -> np.ndarray:
        """Return each word's in-span probability. A new chain starts where ``follows`` is false."""
        scores = self.bias + sum(
            self.weights[self.features.numbers(row)] for row in features
        )
        return forward_backward(scores, self.coupling * follows)[0]


def forward_backward(
    scores: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the exact unary and pairwise marginals, P(y[i] = 1) and P(y[i-1] = y[i] = 1).

    ``couplings`` holds the transition score between each word and its predecessor. A 0 breaks the
    chain, so any number of variable-length texts can be processed as one sequence.
    """
    scores = scores.clip(-_MAX_SCORE, _MAX_SCORE)
    emissions = np.exp(scores)
    transitions = np.exp(couplings)
    ones = np.ones_like(emissions)
    forward = _prefix_scan_odds(emissions * transitions, emissions, ones, ones)
    backward = _prefix_scan_odds(
        (emissions * np.roll(transitions, -1))[::-1], emissions[::-1], ones, ones
    )[::-1]
    unary_probs = sigmoid(np.log(forward * backward) - scores)
    prev_odds = transitions * np.concatenate([[0.0], forward])[:-1]
    return unary_probs, unary_probs * prev_odds / (1 + prev_odds)


def _prefix_scan_odds(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Return the odds after each step of ``x -> (a x + b) / (c x + d)``, starting from 0.

    Two steps compose into one of the same form, so the recurrence is solved for odd indices
    first. The number of array operations is logarithmic in the sequence length.
    """
    if len(a) < 2:
        return b / d
    n_pairs = len(a) // 2
    (a0, b0, c0, d0), (a1, b1, c1, d1) = (
        [x[i::2][:n_pairs] for x in (a, b, c, d)] for i in (0, 1)
    )
    scale = 1 / (c1 * b0 + d1 * d0)
    odds = np.empty(len(a))
    odds[1::2] = _prefix_scan_odds(
        (a1 * a0 + b1 * c0) * scale,
        (a1 * b0 + b1 * d0) * scale,
        (c1 * a0 + d1 * c0) * scale,
        np.ones(n_pairs),
    )
    prev_odds = np.concatenate([[0.0], odds[1:-1:2]])
    odds[::2] = (a[::2] * prev_odds + b[::2]) / (c[::2] * prev_odds + d[::2])
    return odds


def train_crf(
    read_batches: Callable[[], Iterable[TaggedBatch]],
    epochs: int = 6,
    min_steps: int = 300,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.1,
) -> ChainCrf:
    """Fit a CRF by minimizing the negative log-likelihood plus ``l2_penalty / 2 * ||w||^2``.

    Runs one Adagrad step per batch. Only features that occur on an in-span word get a weight.
    """
    positive_features = [
        batch.features[:, batch.tags].ravel() for batch in read_batches()
    ]
    feature_index = HashIndex(
        np.concatenate([np.empty(0, np.uint64), *positive_features])
    )
    if not len(feature_index):
        return ChainCrf(feature_index, np.zeros(1), -_MAX_SCORE, 0.0)
    batches = [
        batch._replace(
            features=np.stack([feature_index.numbers(row) for row in batch.features])
        )
        for batch in read_batches()
    ]

    # Parameter layout: feature weights, unknown-feature weight, bias, coupling.
    params = np.zeros(len(feature_index) + 3)
    prior = sum(batch.tags.sum() for batch in batches) / (
        1 + sum(len(b.tags) for b in batches)
    )
    params[-2] = np.log(prior / (1 - prior))
    grad_sq_sum = np.full_like(params, 1e-2)
    rng = np.random.default_rng(DEFAULT_SEED)
    for _ in range(max(epochs, -(-min_steps // len(batches)))):
        for batch_index in rng.permutation(len(batches)):
            gradient = _gradient(params, batches[batch_index])
            gradient[:-3] += l2_penalty / len(batches) * params[:-3]
            grad_sq_sum += gradient**2
            params -= learning_rate * gradient / np.sqrt(grad_sq_sum)
    return ChainCrf(feature_index, params[:-2], *params[-2:].tolist())


def _gradient(params: np.ndarray, batch: TaggedBatch) -> np.ndarray:
    """Compute the negative log-likelihood gradient as expected minus observed counts."""
    (bias, coupling), indices = params[-2:], batch.features
    unary_probs, pair_probs = forward_backward(
        bias + params[indices].sum(0), coupling * batch.follows
    )
    errors = unary_probs - batch.tags
    gradient = sum(np.bincount(row, errors, len(params)) for row in indices)
    pair_errors = pair_probs - (batch.tags & np.roll(batch.tags, 1))
    gradient[-3:] = 0, errors.sum(), pair_errors[batch.follows].sum()
    return gradient
