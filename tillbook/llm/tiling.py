"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import RollingHash, splitmix64


class Tile(NamedTuple):
    """A match of ``length`` tokens between an item and a text, with its start offset in each."""

    item_start: int
    text_start: int
    length: int


class Tiler:
    """Matches any number of items against one text, caching the text's window hashes per search length."""

    def __init__(self, text: Sequence[str], min_match: int) -> None:
        self._codes: dict[str, int] = {}
        self._text = np.array(
            [self._codes.setdefault(token, len(self._codes) + 1) for token in text],
            np.uint64,
        )
        self._min_match = min_match
        self._windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def tiles(self, item: Sequence[str]) -> list[Tile]:
        """Find tiles by repeatedly marking the longest unmarked match of at least ``min_match`` tokens.

        Tiles never overlap on either side, and need not appear in the same order in both. Ties in length are broken
        by the earliest position in the item, then in the text.
        """
        pattern = np.array([self._codes.get(token, 0) for token in item], np.uint64)
        item_marks = np.zeros(len(pattern), bool)
        text_marks = np.zeros(len(self._text), bool)
        tiles = []
        for exponent in reversed(
            range((min(len(pattern), len(self._text)) // self._min_match).bit_length())
        ):
            search_length = self._min_match << exponent
            queue = sorted(
                (-length, i, t)
                for i, t, length in self._matches(pattern, item_marks, search_length)
            )
            while queue and not item_marks.all():
                negative_length, i, t = heapq.heappop(queue)
                item_slice = slice(i, i - negative_length)
                text_slice = slice(t, t - negative_length)
                occluded = item_marks[item_slice] | text_marks[text_slice]
                if not occluded.any():
                    item_marks[item_slice] = text_marks[text_slice] = True
                    tiles.append(Tile(i, t, -negative_length))
                    continue
                for start, end in _unmarked_runs(occluded, search_length):
                    heapq.heappush(queue, (start - end, i + start, t + start))
        return tiles

    def _matches(
        self, pattern: np.ndarray, marks: np.ndarray, search_length: int
    ) -> Iterator[Tile]:
        """Yield maximal matches of at least ``search_length`` tokens within the item's unmarked tokens."""
        for start, end in _unmarked_runs(marks, search_length):
            hashes, positions = self._sorted_windows(search_length)
            pattern_hashes = _window_hashes(pattern[start:end], search_length)
            left = np.searchsorted(hashes, pattern_hashes)
            right = np.searchsorted(hashes, pattern_hashes, "right")
            for offset in np.flatnonzero(left < right).tolist():
                pos = start + offset
                hits = positions[left[offset] : right[offset]]
                if offset:
                    hits = hits[
                        (hits == 0) | (self._text[hits - 1] != pattern[pos - 1])
                    ]
                for hit in hits.tolist():
                    max_length = min(end - pos, len(self._text) - hit)
                    mismatches = np.flatnonzero(
                        pattern[pos : pos + max_length]
                        != self._text[hit : hit + max_length]
                    )
                    length = int(mismatches[0]) if len(mismatches) else max_length
                    if length >= search_length:
                        yield Tile(pos, hit, length)

    def _sorted_windows(self, search_length: int) -> tuple[np.ndarray, np.ndarray]:
        if search_length not in self._windows:
            hashes = _window_hashes(self._text, search_length)
            positions = np.argsort(hashes)
            self._windows[search_length] = hashes[positions], positions
        return self._windows[search_length]


def _window_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    starts = np.arange(len(tokens) - width + 1)
    return RollingHash(len(tokens)).of(splitmix64(tokens), starts, starts + width)


def _unmarked_runs(marks: np.ndarray, min_length: int) -> list[list[int]]:
    runs = np.flatnonzero(np.diff(marks, prepend=True, append=True)).reshape(-1, 2)
    return runs[runs[:, 1] - runs[:, 0] >= min_length].tolist()
