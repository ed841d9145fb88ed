"""Generate candidate segments and segment-level features for a batch of texts.

A token is either a run of letters and digits, which may contain single joiners such as ``-`` or ``:``, or any other
non-space character. A candidate is any run of up to :data:`MAX_TOKENS` tokens on one line. Each feature is computed in
constant time from prefix sums and rolling hashes. Its top bits encode its family, so a model can bound scores up front.

Candidates are pruned by three increasingly expensive upper bounds: one across all labels, one per label, and one using
the exact weights of the segment's own features. Pruning never drops a segment that the decoder could select.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Protocol

import numpy as np
import pandas as pd

from tillbook.llm.arrays import RollingHash, splitmix64, lengths_to_offsets, run_starts

MAX_TOKENS = 8

# Added around each text so that context features never cross into another text.
_PADDING = "\nx\nx\nx\n"
_DIGIT, _CAPITAL, _LETTER, _SPACE, _LINE_FEED, _BRACKET = map(ord, "9Aa \n(")
_JOINER_CHARS = "._-/:@'"
_LUHN_DOUBLED = np.array([sum(divmod(2 * digit, 10)) for digit in range(10)])
_MAX_SIZE, _MAX_RESTLESSNESS = 9, 6
# Added to every bound to absorb floating-point error, as the full score is summed in a different order.
_ROUNDING_MARGIN = 1e-3

# Content type of a segment with a digit. Lower values encode whether the first and last tokens contain a capital.
_NUMERIC = 4

# Feature families; narrower families give tighter bounds. Short and full shapes each have one family per content type
# and extent (token count minus one). Cue word + short shape features have one per digit flag and cue hash bucket.
FAMILY_SHIFT = 50
_CONTEXTS = np.arange(9)
_MEASURES = np.arange(9, 14)
_FORM_FAMILIES = (
    _MEASURES.max()
    + 1
    + np.arange(2 * (_NUMERIC + 1) * MAX_TOKENS).reshape(2, -1, MAX_TOKENS)
)
_CUE_FAMILIES = _FORM_FAMILIES.max() + 1 + np.arange(2**13).reshape(2, -1)
# The first families are lexical: each identifies one token in or before the segment.
N_WORD_FAMILIES = 7


@dataclass(frozen=True)
class Segments:
    """Candidates sorted by ``text`` and ``start``. Character and token offsets are relative to their own text."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first_token: np.ndarray
    n_tokens: np.ndarray
    features: np.ndarray


class Scorer(Protocol):
    """A linear model that sums feature weights. The last axis of each result is the label."""

    @property
    def lexicon(self) -> tuple[pd.Index, np.ndarray]: ...

    def weigh(self, features: np.ndarray) -> np.ndarray: ...

    def ceiling(self, families: np.ndarray) -> np.ndarray: ...

    def floor(self) -> np.ndarray: ...


class _TokenRuns:
    """Runs of up to :data:`MAX_TOKENS` tokens on one line. Positions index into ``tokens``, which excludes breaks."""

    def __init__(
        self,
        tokens: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        has_capital: np.ndarray,
        has_digit: np.ndarray,
    ) -> None:
        self._tokens = tokens
        self._starts = starts[tokens]
        self._ends = ends[tokens]
        self._capitals = has_capital[tokens].astype(np.int8)
        numeric_counts = lengths_to_offsets(has_digit[tokens])
        self._numbers_before = numeric_counts[:-1]
        self._numbers_through = numeric_counts[1:]

    def content(
        self, first: np.ndarray | slice, last: np.ndarray | slice
    ) -> np.ndarray:
        has_digit = self._numbers_through[last] > self._numbers_before[first]
        return np.where(
            has_digit, _NUMERIC, 2 * self._capitals[first] + self._capitals[last]
        )

    def size(self, first: np.ndarray | slice, last: np.ndarray | slice) -> np.ndarray:
        return _length_bucket(self._ends[last] - self._starts[first])

    def where(
        self, predicate: Callable[[int, slice, slice], np.ndarray | bool]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and extent (tokens minus one) of runs matching ``predicate(extent, first, last)``."""
        count = len(self._tokens)
        mask = np.zeros((count, MAX_TOKENS), bool)
        for extent in range(min(MAX_TOKENS, count)):
            first = slice(count - extent)
            last = slice(extent, count)
            in_one_line = self._tokens[last] - self._tokens[first] == extent
            mask[first, extent] = in_one_line & predicate(extent, first, last)
        return np.divmod(np.flatnonzero(mask), MAX_TOKENS)


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build shape and lowercase lookup tables for the Basic Multilingual Plane."""

    def get_shape(character: str) -> int:
        if "0" <= character <= "9":
            return _DIGIT
        if character.isalpha():
            return _CAPITAL if character.isupper() else _LETTER
        return (
            _SPACE
            if character.isspace() and character != "\n"
            else min(ord(character), 127)
        )

    characters = [chr(code) for code in range(2**16)]
    shapes = np.array([get_shape(character) for character in characters], np.uint8)
    return shapes, np.array(
        [ord(character.lower()[0]) for character in characters], np.uint16
    )


def _tokens(shapes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's start offset, end offset and whether it is a word."""
    in_word = (shapes == _LETTER) | (shapes == _CAPITAL) | (shapes == _DIGIT)
    is_joiner = np.logical_or.reduce(
        [shapes[1:-1] == ord(joiner) for joiner in _JOINER_CHARS]
    )
    in_word[1:-1] |= is_joiner & in_word[:-2] & in_word[2:]
    is_symbol = ~in_word & (shapes != _SPACE)
    starts = np.flatnonzero(is_symbol | in_word & ~np.roll(in_word, 1))
    return (
        starts,
        np.flatnonzero(is_symbol | in_word & ~np.roll(in_word, -1)) + 1,
        in_word[starts],
    )


def _tokens_containing(char_mask: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Flag tokens containing a letter or digit selected by ``char_mask``. A run of these never spans two tokens."""
    token_mask = np.zeros(len(starts), bool)
    token_mask[
        np.searchsorted(
            starts, np.flatnonzero(char_mask & run_starts(char_mask)), "right"
        )
        - 1
    ] = True
    return token_mask


def generate_candidate_segments(
    texts: Sequence[str], scorer: Scorer | None = None
) -> Segments:
    """Return all candidate segments, pruning those whose score upper bound is below the ``scorer``'s threshold."""
    shape_table, lowercase_table = _build_character_tables()
    joined = _PADDING + "".join(text + _PADDING for text in texts)
    codes = np.minimum(np.frombuffer(joined.encode("utf-32-le"), np.uint32), 2**16 - 1)
    shapes = shape_table.take(codes)
    starts, ends, is_word = _tokens(shapes)
    text_starts = lengths_to_offsets(
        np.array([len(text) + len(_PADDING) for text in texts], np.int64)
    ) + len(_PADDING)
    hasher = RollingHash(len(codes))
    token_hashes = hasher.of(lowercase_table.take(codes), starts, ends)
    has_capital, has_digit = (
        _tokens_containing(shapes == shape, starts) for shape in (_CAPITAL, _DIGIT)
    )

    is_break = shapes[starts] == _LINE_FEED
    is_break[
        np.searchsorted(starts, text_starts)[:, None] - np.arange(1, len(_PADDING) + 1)
    ] = True
    tokens = np.flatnonzero(~is_break)
    runs = _TokenRuns(tokens, starts, ends, has_capital, has_digit)
    if scorer is None:
        position, extent = runs.where(lambda *_: True)
    else:
        position, extent, scores = _prune_runs(
            scorer,
            runs,
            *_context_score_bounds(
                scorer, token_hashes, shapes, starts, ends, is_word, tokens
            ),
        )
    first = tokens[position]
    last = tokens[position] + extent
    content_types = runs.content(position, position + extent)

    short_shape, shape, *measures = _segment_features(
        hasher, codes, shapes, starts[first], ends[last], extent + 1
    )
    context = _context_features(
        token_hashes, shapes, starts, ends, is_word, first, last
    )
    families = [
        *_FORM_FAMILIES[:, content_types, extent],
        _cue_family(context[0], content_types == _NUMERIC),
    ]
    forms = list(
        map(
            _encode_feature,
            families,
            [short_shape, shape, splitmix64(context[0]) + short_shape],
        )
    )
    selected = (
        slice(None)
        if scorer is None
        else _prune_segments(scorer, scores, measures, forms)
    )
    encoded = (
        _encode_feature(family, values[selected])
        for family, values in zip([*_CONTEXTS, *_MEASURES], context + measures)
    )
    features = np.stack([*encoded, *(form[selected] for form in forms)], 1)
    first = first[selected]
    last = last[selected]

    text = np.searchsorted(text_starts, starts[first], "right") - 1
    first_token = first - np.searchsorted(starts, text_starts)[text]
    return Segments(
        text,
        starts[first] - text_starts[text],
        ends[last] - text_starts[text],
        first_token,
        last - first + 1,
        features,
    )


def _encode_feature(family: np.ndarray, values: np.ndarray) -> np.ndarray:
    return family.astype(np.uint64) << FAMILY_SHIFT | _hash_feature_values(values)


def _hash_feature_values(values: np.ndarray) -> np.ndarray:
    return splitmix64(values.astype(np.uint64)) >> (64 - FAMILY_SHIFT)


def _cue_family(cue: np.ndarray, has_digit: np.ndarray | bool) -> np.ndarray:
    return _CUE_FAMILIES[np.asarray(has_digit, np.int64), cue % _CUE_FAMILIES.shape[1]]


def _length_bucket(length: np.ndarray) -> np.ndarray:
    return np.minimum(length // 4, _MAX_SIZE)


def _prune_runs(
    scorer: Scorer,
    runs: _TokenRuns,
    first_bound: np.ndarray,
    second_bound: np.ndarray,
    last_bound: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the position, extent and context score bound of each run whose upper bound exceeds a label's threshold.

    Most runs are pruned even when each term is maximised over labels, which costs one sum instead of one per label.
    """
    thresholds = scorer.floor() - _segment_score_bounds(scorer)
    min_thresholds = thresholds.min(-1, initial=np.inf)
    max_single = _max_label_score(first_bound + second_bound)
    max_leading = _max_label_score(first_bound[:-1] + second_bound[1:])
    max_trailing = _max_label_score(last_bound)

    def may_exceed_threshold(extent: int, first: slice, last: slice) -> np.ndarray:
        threshold = min_thresholds[:, extent].take(
            runs.content(first, last) * (_MAX_SIZE + 1) + runs.size(first, last)
        )
        return (max_leading if extent else max_single)[first] + max_trailing[
            last
        ] > threshold

    first, extent = runs.where(may_exceed_threshold)
    last = first + extent
    scores = (
        first_bound.take(first, 0)
        + second_bound.take(np.minimum(first + 1, last), 0)
        + last_bound.take(last, 0)
    )
    selected = np.flatnonzero(
        (
            scores
            > thresholds[runs.content(first, last), extent, runs.size(first, last)]
        ).any(1)
    )
    return first[selected], extent[selected], scores.take(selected, 0)


def _prune_segments(
    scorer: Scorer,
    context_bounds: np.ndarray,
    measures: list[np.ndarray],
    forms: list[np.ndarray],
) -> np.ndarray:
    """Return indices of segments whose bound exceeds a label's threshold using their own features' exact weights."""
    scores = context_bounds + _ROUNDING_MARGIN
    for family, values in zip(_MEASURES, measures):
        scores += scorer.weigh(
            _encode_feature(family, np.arange(values.max(initial=0) + 1))
        ).take(values, 0)
    for features in forms:
        scores += scorer.weigh(features)
    return np.flatnonzero((scores > scorer.floor()).any(1))


def _max_label_score(scores: np.ndarray) -> np.ndarray:
    """Return each row's maximum score. With short rows, NumPy is several times faster in column-major order."""
    return np.asfortranarray(scores).max(1, initial=-np.inf)


def _context_score_bounds(
    scorer: Scorer,
    token_hashes: np.ndarray,
    shapes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    is_word: np.ndarray,
    tokens: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return upper bounds on the context score of a segment without digits, by its first, second and last token."""
    words, weights = scorer.lexicon
    rows = words.get_indexer(_hash_feature_values(token_hashes))
    *leading, second, last, left, right = _context_features(
        np.arange(len(token_hashes)), shapes, starts, ends, is_word, tokens, tokens
    )
    *leading_weights, second_weights, last_weights = weights
    left_weights, right_weights = scorer.weigh(
        _encode_feature(_CONTEXTS[N_WORD_FAMILIES:, None], np.arange(256))
    )

    first_bound = left_weights.take(left, 0) + scorer.ceiling(
        _cue_family(token_hashes[leading[0]], False)
    )
    for word_weights, token_indices in zip(leading_weights, leading):
        first_bound += word_weights.take(rows[token_indices], 0)
    return (
        first_bound,
        second_weights.take(rows[second], 0),
        last_weights.take(rows[last], 0) + right_weights.take(right, 0),
    )


def _segment_score_bounds(scorer: Scorer) -> np.ndarray:
    """Return upper bounds on the non-context score by content type, extent and size; infinite if there is a digit."""
    grid = np.indices((MAX_TOKENS, _MAX_SIZE + 1, _MAX_RESTLESSNESS + 1, 2))
    (extent, size, shape_change_rate, has_letters), zeros = grid, np.zeros_like(grid[0])
    measures = _numeric_features(
        extent + 1, size, shape_change_rate, has_letters, zeros, zeros, zeros
    )
    measure_bounds = sum(
        map(scorer.weigh, map(_encode_feature, _MEASURES, measures))
    ).max((2, 3))
    upper_bounds = measure_bounds + scorer.ceiling(_FORM_FAMILIES).sum(0)[:, :, None]
    upper_bounds[_NUMERIC] = np.inf
    return upper_bounds + _ROUNDING_MARGIN


def _segment_features(
    hasher: RollingHash,
    codes: np.ndarray,
    shapes: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    n_tokens: np.ndarray,
) -> list[np.ndarray]:
    """Compute segment-level features: the short shape (runs collapsed), the full shape and the numeric features."""
    runs = np.flatnonzero(run_starts(shapes))
    digits = np.flatnonzero(shapes == _DIGIT)
    first_run = np.searchsorted(runs, start, "right") - 1
    end_run = np.searchsorted(runs, end)
    first_digit = np.searchsorted(digits, start)
    end_digit = np.searchsorted(digits, end)
    length = end - start
    n_digits = end_digit - first_digit
    letter_runs = lengths_to_offsets(
        (shapes[runs] == _LETTER) | (shapes[runs] == _CAPITAL)
    )
    has_letters = letter_runs[end_run] > letter_runs[first_run]

    # The Luhn check doubles every second digit from the right, so keep a prefix sum for each parity.
    values = codes[digits].astype(np.int64) - ord("0")
    is_odd = np.arange(len(digits)) % 2 == 1
    sums = np.stack(
        [
            lengths_to_offsets(np.where(is_odd == odd, _LUHN_DOUBLED[values], values))
            for odd in (False, True)
        ]
    )
    passes_luhn = (
        sums[end_digit % 2, end_digit] - sums[end_digit % 2, first_digit]
    ) % 10 == 0
    is_card_candidate = (n_digits >= 13) & (n_digits <= 19) & ~has_letters

    shape_change_rate = np.minimum(
        (end_run - first_run) // n_tokens // 2, _MAX_RESTLESSNESS
    )
    digit_ratio = 5 * n_digits // length
    card_status = is_card_candidate * (1 + passes_luhn)
    return [
        hasher.of(shapes[runs], first_run, end_run),
        hasher.of(shapes, start, end),
        *_numeric_features(
            n_tokens,
            _length_bucket(length),
            shape_change_rate,
            has_letters,
            n_digits,
            digit_ratio,
            card_status,
        ),
    ]


def _numeric_features(
    n_tokens: np.ndarray,
    size: np.ndarray,
    shape_change_rate: np.ndarray,
    has_letters: np.ndarray,
    n_digits: np.ndarray,
    digit_ratio: np.ndarray,
    card_status: np.ndarray,
) -> list[np.ndarray]:
    return [
        np.minimum(n_digits, 25) * 2 + has_letters,
        n_tokens * 10 + size,
        (shape_change_rate * 10 + size) * 2 + (n_tokens == 1),
        digit_ratio * 2 + (n_digits > 0),
        card_status,
    ]


def _context_features(
    token_hashes: np.ndarray,
    shapes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    is_word: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> list[np.ndarray]:
    """Return a segment's preceding words (nearest first), boundary tokens, and each neighbour's shape and adjacency."""
    words = np.flatnonzero(is_word)
    words_before = lengths_to_offsets(is_word)[first]
    adjacent_left = ends[first - 1] == starts[first]
    adjacent_right = ends[last] == starts[last + 1]
    return [
        *(token_hashes[words[words_before - lookback]] for lookback in (1, 2, 3)),
        token_hashes[first - 1],
        token_hashes[first],
        token_hashes[np.minimum(first + 1, last)],
        token_hashes[last],
        2 * shapes[starts[first - 1]].astype(np.int64) + adjacent_left,
        2 * shapes[starts[last + 1]].astype(np.int64) + adjacent_right,
    ]
