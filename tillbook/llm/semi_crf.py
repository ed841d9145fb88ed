"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments.

A labelling splits a text's tokens into entities of bounded length and single outside tokens. Its score is the sum of
each entity's feature weights for its label, plus a transition weight for each pair of adjacent labels. The outside
label is the reference class: outside tokens and outside-to-outside transitions both score 0.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from tillbook.llm.arrays import concat_ranges
from tillbook.llm.span_features import (
    FAMILY_SHIFT,
    MAX_TOKENS,
    N_WORD_FAMILIES,
    Segments,
)

OUTSIDE_LABEL = 0

_LOG_ZERO = -1e4
_MIN_FEATURE_COUNT = 4
_EPOCHS = 4
_BATCH_SIZE = 96
_LEARNING_RATE = 0.6
_L2_PENALTY = 1e-3


@dataclass(frozen=True)
class SemiCrf:
    """A semi-CRF model. ``weights`` has one row per sorted feature, plus a final zero row for unknown features."""

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def rows(self, features: np.ndarray) -> np.ndarray:
        rows = self._index.get_indexer(features.ravel()).reshape(features.shape)
        return np.where(rows < 0, len(self.features), rows)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return each segment's score per entity label (1, 2, ...), given the row indices of its features."""
        return sum(self.weights.take(column, 0) for column in rows.T)

    def weigh(self, features: np.ndarray) -> np.ndarray:
        """Look up each feature's weight per entity label (1, 2, ...)."""
        return self.weights.take(self.rows(features), 0)

    @cached_property
    def lexicon(self) -> tuple[pd.Index, np.ndarray]:
        """The vocabulary index and its weights by (family, word, label), so that one lookup serves all families.

        Out-of-vocabulary words map to index -1, which selects a final row of zeros.
        """
        families, values = np.divmod(self.features, 1 << FAMILY_SHIFT)
        rows = np.flatnonzero(families < N_WORD_FAMILIES)
        word_ids, words = pd.factorize(values[rows])
        weights = np.zeros(
            (N_WORD_FAMILIES, len(words) + 1, self.weights.shape[1]), self.weights.dtype
        )
        weights[families[rows], word_ids] = self.weights[rows]
        return pd.Index(words), weights

    def ceiling(self, families: np.ndarray) -> np.ndarray:
        """Return the maximum feature weight per family and label, counting unknown features as zero."""
        return self._ceilings.take(families, 0)

    @cached_property
    def _ceilings(self) -> np.ndarray:
        max_weights = np.zeros(
            (1 << (64 - FAMILY_SHIFT), self.weights.shape[1]), self.weights.dtype
        )
        np.maximum.at(max_weights, self.features >> FAMILY_SHIFT, self.weights[:-1])
        return max_weights

    def floor(self) -> np.ndarray:
        """Return each label's pruning threshold, at or below which an entity cannot outscore outside tokens."""
        trans = self.transitions
        return -(
            (trans - trans[:, [OUTSIDE_LABEL]]).max(0)
            + (trans - trans[[OUTSIDE_LABEL]]).max(1)
        )[1:]

    def decode(self, segments: Segments, allowed: np.ndarray) -> list[tuple[int, int]]:
        """Return (segment, label) for the entities in each text's best labelling, using only ``allowed`` segments.

        An entity that scores below outside tokens for all neighbouring labels cannot be in an optimal labelling.
        Such entities are pruned before Viterbi decoding, and the result is still exact.
        """
        trans = self.transitions
        scores = self.scores(self.rows(segments.features))
        candidates = defaultdict(list)
        for segment, column in np.argwhere(
            (scores > self.floor()) & allowed[:, None]
        ).tolist():
            first = int(segments.first_token[segment])
            entity = (
                first,
                first + int(segments.n_tokens[segment]),
                segment,
                column + 1,
                float(scores[segment, column]),
            )
            candidates[segments.text[segment]].append(entity)
        return [
            pair
            for entities in candidates.values()
            for pair in _viterbi_decode(entities, trans.tolist())
        ]


def _viterbi_decode(
    entities: list[tuple[int, int, int, int, float]], trans: list[list[float]]
) -> list[tuple[int, int]]:
    """Run Viterbi over one text's (first token, end token, segment, label, score) tuples, sorted by first token."""
    best_outside = (0.0, -1)
    pending_paths = []
    paths_by_end = defaultdict(list)
    backpointers = []
    for index, (first, end, _, label, score) in enumerate(entities):
        while pending_paths and pending_paths[0][0] < first:
            best_outside = max(best_outside, heapq.heappop(pending_paths)[1])
        adjacent = (
            (total + trans[entities[other][3]][label], other)
            for total, other in paths_by_end[first]
        )
        total, predecessor = max(
            [
                (best_outside[0] + trans[OUTSIDE_LABEL][label], best_outside[1]),
                *adjacent,
            ]
        )
        backpointers.append(predecessor)
        paths_by_end[end].append((total + score, index))
        heapq.heappush(
            pending_paths, (end, (total + score + trans[label][OUTSIDE_LABEL], index))
        )
    _, index = max([best_outside, *(path for _, path in pending_paths)])
    best_path = []
    while index >= 0:
        best_path.append(entities[index][2:4])
        index = backpointers[index]
    return best_path[::-1]


def fit(segments: Segments, labels: np.ndarray, n_labels: int) -> SemiCrf:
    """Maximise the L2-regularised conditional likelihood of ``labels`` with AdaGrad. Label 0 means no entity."""
    features, counts = np.unique(segments.features, return_counts=True)
    features = features[counts >= _MIN_FEATURE_COUNT]
    model = SemiCrf(
        features,
        np.zeros((len(features) + 1, n_labels), np.float32),
        np.zeros((n_labels + 1,) * 2),
    )
    rows = model.rows(segments.features)
    parameters = model.weights, model.transitions
    squared_grad_sums = [np.full_like(param, 0.1) for param in parameters]
    for batch, text in _iter_batches(segments):
        positions = text, segments.first_token[batch], segments.n_tokens[batch] - 1
        score_grad, trans_grad = compute_gradients(
            positions, model.scores(rows[batch]), model.transitions, labels[batch]
        )
        batch_rows, feature_grads = rows[batch].ravel(), np.repeat(
            score_grad.T, rows.shape[1], 1
        )
        weight_grad = np.array(
            [np.bincount(batch_rows, x, len(model.weights)) for x in feature_grads],
            np.float32,
        ).T
        weight_grad[-1] = 0
        for param, gradient, squared_grad_sum in zip(
            parameters, (weight_grad, trans_grad), squared_grad_sums
        ):
            gradient = _L2_PENALTY * param + gradient
            squared_grad_sum += gradient**2
            param -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return model


def _iter_batches(segments: Segments) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each mini-batch's segment indices and in-batch text indices, bucketing by length to reduce padding."""
    _, starts, n_segments = np.unique(
        segments.text, return_index=True, return_counts=True
    )
    lengths = np.maximum.reduceat(segments.first_token + segments.n_tokens, starts)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        by_length = np.argsort(lengths * rng.uniform(1, 1.5, len(lengths)))
        for offset in rng.permutation(range(0, len(lengths), _BATCH_SIZE)):
            texts = by_length[offset : offset + _BATCH_SIZE]
            yield concat_ranges(starts[texts], n_segments[texts]), np.repeat(
                np.arange(len(texts)), n_segments[texts]
            )


def compute_gradients(
    positions: tuple[np.ndarray, np.ndarray, np.ndarray],
    scores: np.ndarray,
    trans: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected minus observed counts of each labelled segment and transition, using forward-backward.

    ``positions`` gives each segment's text, first token and length minus one. Texts are padded with outside tokens.
    """
    text, first, extent = positions
    n_texts = text.max() + 1
    n_tokens = (first + extent).max() + 2
    n_labels = len(trans)
    lattice = np.full((n_texts, n_tokens, MAX_TOKENS, n_labels), _LOG_ZERO)
    lattice[:, :, 0, OUTSIDE_LABEL] = 0
    lattice[text, first, extent, 1:] = scores

    # Forward (alpha) and backward (beta) log sums at each token boundary, by the label that ends or starts there.
    alpha_end, alpha_start = np.full((2, n_texts, n_tokens + 1, n_labels), _LOG_ZERO)
    beta_end, beta_start = np.full(
        (2, n_texts, n_tokens + MAX_TOKENS, n_labels), _LOG_ZERO
    )
    alpha_end[:, 0, OUTSIDE_LABEL] = beta_end[:, n_tokens, OUTSIDE_LABEL] = 0
    for token in range(n_tokens):
        alpha_start[:, token] = _logsumexp(alpha_end[:, token, :, None] + trans)
        lookback = np.arange(min(token + 1, MAX_TOKENS))
        alpha_end[:, token + 1] = _logsumexp(
            alpha_start[:, token - lookback] + lattice[:, token - lookback, lookback]
        )
    for token in reversed(range(n_tokens)):
        beta_start[:, token] = _logsumexp(
            lattice[:, token] + beta_end[:, token + 1 : token + 1 + MAX_TOKENS]
        )
        beta_end[:, token] = _logsumexp(beta_start[:, token, :, None] + trans.T)
    log_z = beta_end[:, 0, OUTSIDE_LABEL]

    log_mass = (
        alpha_start[text, first, 1:] + scores + beta_end[text, first + extent + 1, 1:]
    )
    score_grad = np.exp(log_mass - log_z[text, None]) - (
        labels[:, None] == np.arange(1, n_labels)
    )
    trans_logp = (
        alpha_end[:, :n_tokens, :, None]
        + trans
        + beta_start[:, :n_tokens, None]
        - log_z[:, None, None, None]
    )
    trans_grad = np.exp(np.maximum(trans_logp, -50)).sum((0, 1))

    end_labels, start_labels = np.zeros((2, n_texts, n_tokens + 1), np.int64)
    gold = np.flatnonzero(labels)
    start_labels[text[gold], first[gold]] = end_labels[
        text[gold], (first + extent + 1)[gold]
    ] = labels[gold]
    np.subtract.at(trans_grad, (end_labels, start_labels), 1)
    trans_grad[OUTSIDE_LABEL, OUTSIDE_LABEL] = 0
    return score_grad, trans_grad


def _logsumexp(values: np.ndarray) -> np.ndarray:
    """Compute log(sum(exp(values))) along axis 1."""
    max_values = values.max(1)
    return max_values + np.log(
        np.exp(np.maximum(values - max_values[:, None], -50)).sum(1)
    )
