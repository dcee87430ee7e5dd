"""A linear-chain conditional random field with two tags: inside a span and outside.

A tag sequence's unnormalised probability is ``exp`` of the scores of its inside tokens plus the
transition weight ``bond`` for each adjacent pair of inside tokens. With two tags, any other
transition weight can be folded into these. Sequences are processed in a batch, concatenated into
one array and delimited by ``offsets``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from bankmart.llm.fitting import minimize
from bankmart.llm.tasks import lengths_to_offsets

_CONVERGENCE_TOLERANCE = 1e-10
_MAX_SCORE = 50.0


class ForwardBackward:
    """Forward-backward inference, expressed as the odds that each token is inside a span."""

    def __init__(self, scores: np.ndarray, bond: float, offsets: np.ndarray):
        self._odds = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
        self._bond = np.exp(np.clip(bond, -_MAX_SCORE, _MAX_SCORE))
        self._joined = np.ones(len(scores) + 1, bool)
        self._joined[offsets] = False
        self._forward = self._sweep(self._odds, self._joined)
        self._backward = self._sweep(self._odds[::-1], self._joined[::-1])[::-1]

    def marginals(self) -> np.ndarray:
        """Return the probability that each token is inside a span."""
        odds = self._forward * self._backward / self._odds
        return odds / (1 + odds)

    def log_partition(self) -> float:
        return np.log1p(self._forward).sum()

    def expected_bonds(self) -> float:
        left_odds = self._forward[:-1]
        right_odds = self._backward[1:]
        joint_odds = left_odds * right_odds * self._bond
        return (joint_odds / (1 + left_odds + right_odds + joint_odds)).sum(
            where=self._joined[1:-1]
        )

    def _sweep(self, odds: np.ndarray, has_prev: np.ndarray) -> np.ndarray:
        """Solve the forward recursion by vectorised fixed-point iteration.

        A token is recomputed only if its predecessor changed. Changes decay quickly along a
        chain, so this converges in a few array passes instead of one loop iteration per token.
        """
        forward = odds.copy()
        pending = np.flatnonzero(has_prev)
        while pending.size:
            prev_odds = forward[pending - 1]
            updated = odds[pending] * (1 + self._bond * prev_odds) / (1 + prev_odds)
            changed = (
                np.abs(updated - forward[pending]) > _CONVERGENCE_TOLERANCE * updated
            )
            forward[pending] = updated
            pending = pending[changed] + 1
            pending = pending[has_prev[pending]]
        return forward


@dataclass(frozen=True)
class CrfFit:
    """Fitted CRF parameters. A token's score is ``bias`` plus the weights of its ``features``.

    ``marginals`` holds the token marginals of each training sequence.
    """

    features: np.ndarray
    bias: float
    bond: float
    marginals: list[np.ndarray]


def fit(
    word_features: np.ndarray,
    sequences: Sequence[np.ndarray],
    tag_sequences: Sequence[np.ndarray],
    l2_penalty: float,
    max_iter: int,
) -> CrfFit:
    """Fit a CRF to ``tag_sequences`` by maximum likelihood with L2 regularisation.

    The regularisation term is ``l2_penalty`` / 2 times the sum of squared weights.
    Tokens are row indices into ``word_features``, which lists each word's feature indices.
    """
    tokens = np.concatenate(sequences)
    tags = np.concatenate(tag_sequences)
    offsets = lengths_to_offsets(list(map(len, sequences)))
    num_words, features_per_word = word_features.shape
    num_features = int(word_features.max(initial=0)) + 1
    has_prev = np.ones(len(tokens) + 1, bool)
    has_prev[offsets] = False
    num_inside_pairs = np.count_nonzero(tags[:-1] & tags[1:] & has_prev[1:-1])
    prior = np.log((tags.sum() + 0.5) / (len(tags) + 1))

    def compute_scores(params: np.ndarray) -> np.ndarray:
        word_scores = params[word_features].sum(axis=1) + params[-2] + prior
        return word_scores.clip(-_MAX_SCORE, _MAX_SCORE)[tokens]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the loss and gradient. ``params`` is ``[*weights, bias - prior, bond]``."""
        scores, bond = compute_scores(params), params[-1]
        inference = ForwardBackward(scores, bond, offsets)
        residuals = np.bincount(tokens, inference.marginals() - tags, num_words)
        feature_grad = np.bincount(
            word_features.ravel(), residuals.repeat(features_per_word), num_features
        )
        gradient = np.append(
            feature_grad,
            [residuals.sum(), inference.expected_bonds() - num_inside_pairs],
        )
        loss = inference.log_partition() - scores[tags].sum() - bond * num_inside_pairs
        return loss + l2_penalty / 2 * params @ params, gradient + l2_penalty * params

    fitted = minimize(objective, np.zeros(num_features + 2), max_iter)
    marginals = np.split(
        ForwardBackward(compute_scores(fitted), fitted[-1], offsets).marginals(),
        offsets[1:-1],
    )
    return CrfFit(fitted[:-2], float(fitted[-2] + prior), float(fitted[-1]), marginals)
