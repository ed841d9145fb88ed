"""One shard of an Elias-Fano encoded n-gram trie (Pibiri and Venturini, "Handling Massive N-Gram Datasets").

Level k lists the distinct k-grams in lexicographic order. Its **pointers** give the offset of each node's children in
the next level. Its **words** hold each node's last word id plus the final value of the preceding sibling range,
which makes the whole level one increasing sequence: a child is found by a successor search for its word id relative
to its context's base. Each node's two smoothed probabilities are stored alongside, quantised to one byte each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, run_starts
from tillbook.llm.shared_files import (
    load_arrays,
    add_key_prefix,
    extract_by_prefix,
    write_arrays,
)
from tillbook.llm.succinct import EliasFano

# A code is the square root of -log10(p), scaled to a byte, so resolution is highest for large probabilities.
# The quantisation grid is fixed, which makes scores independent of how the trie is sharded.
_DECADES = 16
CERTAIN, IMPOSSIBLE = 0, 255
DEQUANTISATION_TABLE = np.append(
    10.0 ** (-_DECADES * (np.arange(IMPOSSIBLE) / (IMPOSSIBLE - 1)) ** 2), 0.0
)

_WINDOWS_PER_SEARCH = 1 << 14


def quantise_probabilities(probabilities: np.ndarray) -> np.ndarray:
    """Quantise probabilities to one-byte codes that index :data:`DEQUANTISATION_TABLE`."""
    neg_log_probs = -np.log10(np.clip(probabilities, 10.0**-_DECADES, 1))
    codes = np.rint((IMPOSSIBLE - 1) * np.sqrt(neg_log_probs / _DECADES))
    return np.where(probabilities > 0, codes, IMPOSSIBLE).astype(np.uint8)


@dataclass
class TrieLevel:
    """The nodes at one trie depth, with each node's last word id, count, number of children and child offset."""

    words: np.ndarray
    counts: np.ndarray
    fanouts: np.ndarray
    pointers: np.ndarray


def build_trie_levels(
    ngrams: Sequence[np.ndarray], counts: np.ndarray
) -> list[TrieLevel]:
    """Build the trie levels from sorted, distinct n-grams given as columns of word ids."""
    first_rows = [
        np.flatnonzero(run_starts(*ngrams[: depth + 1])) for depth in range(len(ngrams))
    ]
    levels = []
    for column, rows, child_rows in zip(
        ngrams, first_rows, [*first_rows[1:], first_rows[0][:0]]
    ):
        pointers = np.append(np.searchsorted(child_rows, rows), len(child_rows))
        levels.append(
            TrieLevel(
                column[rows].astype(np.int64),
                np.add.reduceat(counts, rows),
                np.diff(pointers),
                pointers,
            )
        )
    return levels


def write_trie(
    location: str, levels: Sequence[TrieLevel], discounts: Sequence[float]
) -> int:
    """Smooth, compress and write the levels, and return the file size.

    Smoothing uses absolute discounting: an n-gram's **weight** is ``(count - discount) / count of its context``, and a
    context's **backoff** to the next shorter context is ``discount * fanout / count``.
    """
    arrays = add_key_prefix("words0", EliasFano.encode(levels[0].words))
    for depth, (context, level, discount) in enumerate(
        zip(levels, levels[1:], discounts), start=1
    ):
        n_children = np.diff(context.pointers)
        bases = lengths_to_offsets(level.words[context.pointers[1:] - 1] + 1)[:-1]
        arrays |= add_key_prefix(f"pointers{depth}", EliasFano.encode(context.pointers))
        arrays |= add_key_prefix(
            f"words{depth}",
            EliasFano.encode(np.repeat(bases, n_children) + level.words),
        )
        arrays[f"weights{depth}"] = quantise_probabilities(
            (level.counts - discount) / np.repeat(context.counts, n_children)
        )
        arrays[f"backoffs{depth}"] = quantise_probabilities(
            discount * context.fanouts / context.counts
        )
    return write_arrays(location, arrays)


class NgramTrie:
    """A stored trie shard that is queried without decompressing it."""

    def __init__(self, location: str, order: int) -> None:
        self._stored = load_arrays(location)
        self._words = [
            EliasFano(extract_by_prefix(f"words{depth}", self._stored))
            for depth in range(order)
        ]
        self._pointers = {
            depth: EliasFano(extract_by_prefix(f"pointers{depth}", self._stored))
            for depth in range(1, order)
        }

    def look_up(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Return the weight and context backoff codes for each prefix of 2 or more words, with shape
        (order - 1, number of n-grams, after an axis of 2 for the two codes), i.e. (order - 1, 2, n_ngrams).

        An unseen prefix has weight 0, and an unseen context has backoff 1.
        """
        codes = np.empty((len(ngrams) - 1, 2, len(ngrams[0])), np.uint8)
        codes[:, 0], codes[:, 1] = IMPOSSIBLE, CERTAIN
        for start in range(0, len(ngrams[0]), _WINDOWS_PER_SEARCH):
            batch = slice(start, start + _WINDOWS_PER_SEARCH)
            self._walk(
                [column[batch].astype(np.int64) for column in ngrams],
                codes[:, :, batch],
            )
        return codes

    def _walk(self, ngrams: Sequence[np.ndarray], codes: np.ndarray) -> None:
        rows = np.arange(len(ngrams[0]))
        nodes = np.zeros(len(rows), np.int64)
        for depth, column in enumerate(ngrams):
            if depth:
                codes[depth - 1, 1, rows] = self._stored[f"backoffs{depth}"][nodes]
            # The n-grams are sorted, so those with a common prefix are adjacent and share one lookup.
            words = column[rows]
            is_run_start = run_starts(nodes, words)
            children, found = self._children(
                depth, nodes[is_run_start], words[is_run_start]
            )
            run_ids = np.cumsum(is_run_start) - 1
            rows = rows[found[run_ids]]
            nodes = children[run_ids[found[run_ids]]]
            if depth:
                codes[depth - 1, 0, rows] = self._stored[f"weights{depth}"][nodes]

    def _children(
        self, depth: int, contexts: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        level = self._words[depth]
        if not depth:
            return level.successor(words)
        is_run_start = run_starts(contexts)
        start = self._pointers[depth][contexts[is_run_start]]
        end = self._pointers[depth][contexts[is_run_start] + 1]
        bases = np.where(start > 0, level[np.maximum(start - 1, 0)] + 1, 0)
        run_ids = np.cumsum(is_run_start) - 1
        children, found = level.successor(bases[run_ids] + words)
        return children, found & (children < end[run_ids])
