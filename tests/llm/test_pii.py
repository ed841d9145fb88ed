"""All names, numbers, addresses and credentials in these tests are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import EDGE_CASE_DOCS, create_corpus_df, read_stored_rows
from tillbook.llm import pii, queries, semi_crf
from tillbook.llm.pii_examples import TrainingExample, generate_synthetic_examples
from tillbook.llm.pii_patterns import Span, pattern_spans
from tillbook.llm.span_features import generate_candidate_segments


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(digits):
    return (
        sum(digits[::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
    ) % 10 == 0


REFERENCE_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda x: max(map(int, x.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([\x20-]?[0-9])+",
        lambda x: 13 <= len(extract_digits(x)) <= 19
        and is_luhn_valid(extract_digits(x)),
    ),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda x: 9 <= len(extract_digits(x)) <= 15,
    ),
]


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, small_shop):
    return pii.bootstrap_tagger(queries.read(spark, small_shop, "documents"))


TEXT_FRAGMENTS = [
    *"a@.._-+ ()é\U0001f600",
    "1",
    "0",
    "25",
    "300",
    "b.c",
    "@d.e",
    "1.2",
    "+1 555",
    "4111111111111111",
    "01234",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference(text):
    assert pattern_spans(text) == reference_spans(text)


def test_patterns_handle_long_character_runs():
    assert pattern_spans(
        "a" * 10**6 + " @ " + "7" * 10**6 + " 1.1.1." + "0" * 10**4
    ) == [("ip", 2_000_004, 2_010_010)]


def enumerate_labellings(segments, n_labels, start_token=0):
    """Yield every combination of non-overlapping labelled segments."""
    yield []
    for segment in np.flatnonzero(segments.first_token >= start_token):
        for suffix in enumerate_labellings(
            segments,
            n_labels,
            segments.first_token[segment] + segments.n_tokens[segment],
        ):
            yield from ([(segment, label), *suffix] for label in range(1, n_labels + 1))


def count_transitions(labelling, segments):
    counts = np.zeros((3, 3))
    prev_label = 0
    next_token = 0
    for segment, label in labelling:
        if segments.first_token[segment] > next_token:
            counts[prev_label, 0], prev_label = counts[prev_label, 0] + 1, 0
        counts[prev_label, label] += 1
        prev_label = label
        next_token = segments.first_token[segment] + segments.n_tokens[segment]
    counts[prev_label, 0] += 1
    counts[0, 0] = 0
    return counts


@pytest.mark.parametrize("seed", range(12))
def test_decoding_and_gradients_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    segments = generate_candidate_segments(["A 1 B and C 2"])
    features = np.unique(segments.features)
    transitions = rng.normal(0, 2, (3, 3))
    transitions[0, 0] = 0
    crf = semi_crf.SemiCrf(
        features, rng.normal(-0.1, 0.4, (len(features) + 1, 2)), transitions
    )
    scores = crf.scores(crf.rows(segments.features))
    labellings = list(enumerate_labellings(segments, 2))
    counts = np.array(
        [count_transitions(labelling, segments) for labelling in labellings]
    )
    total_scores = (counts * transitions).sum((1, 2)) + [
        sum(scores[s, label - 1] for s, label in x) for x in labellings
    ]
    assert (
        crf.decode(segments, np.ones(len(scores), bool))
        == labellings[total_scores.argmax()]
    )

    probabilities = np.exp(total_scores) / np.exp(total_scores).sum()
    marginals = np.zeros_like(scores)
    for labelling, probability in zip(labellings, probabilities):
        for segment, label in labelling:
            marginals[segment, label - 1] += probability
    segment_indices = segments.text, segments.first_token, segments.n_tokens - 1
    score_grads, transition_grads = semi_crf.compute_gradients(
        segment_indices, scores, transitions, np.zeros(len(scores), int)
    )
    assert np.allclose(score_grads, marginals) and np.allclose(
        transition_grads, np.tensordot(probabilities, counts, 1)
    )


def test_exact_span_precision_and_recall_on_held_out_examples(tagger, usual_shop):
    snippets = [
        text[:300] for (text,) in read_stored_rows(usual_shop, "documents", "text")
    ]
    examples = generate_synthetic_examples(snippets, 2000, seed=99)
    predictions = tagger.tag(
        [example.text for example in examples], [[]] * len(examples)
    )
    true_positives = sum(
        len(set(spans) & set(example.spans))
        for spans, example in zip(predictions, examples)
    )
    assert true_positives > 0.95 * sum(
        map(len, predictions)
    ) and true_positives > 0.95 * sum(len(example.spans) for example in examples)


def test_candidates_cover_all_short_token_spans_within_a_line():
    segments = generate_candidate_segments(["a b c d e f g h i\nj", "", "k!"])
    first_line_spans = [
        (0, start, n) for start in range(9) for n in range(1, 9) if start + n <= 9
    ]
    expected = [*first_line_spans, (0, 10, 1), (2, 0, 1), (2, 0, 2), (2, 1, 1)]
    assert list(zip(segments.text, segments.first_token, segments.n_tokens)) == expected


def test_detects_entities_without_capitals_or_digits(tagger):
    texts = [
        'password = "correcthorse"',
        "my name is john smith",
        "my name is פלוני אלמוני",
        "it is rather late",
    ]
    assert tagger.tag(texts, [[]] * 4) == [
        [("secret", 12, 24)],
        [("person", 11, 21)],
        [("person", 11, 23)],
        [],
    ]


def test_tagger_learns_lowercase_entities():
    fitted_tagger = pii.PiiTagger.fit(
        [TrainingExample("ask for bob today", [Span("person", 8, 11)])] * 200
    )
    assert fitted_tagger.tag(["ask for bob today"], [[]]) == [[("person", 8, 11)]]


def test_pruning_keeps_all_segments_above_threshold(tagger, small_shop):
    texts = [
        text[:500] for (text,) in read_stored_rows(small_shop, "documents", "text")
    ]
    texts += [
        example.text for example in generate_synthetic_examples(texts, 1000, seed=7)
    ] + ["", "a"]
    crf = tagger.field

    def filter_by_score(segments):
        above_threshold = (crf.scores(crf.rows(segments.features)) > crf.floor()).any(1)
        return list(
            zip(
                segments.text[above_threshold],
                segments.start[above_threshold],
                segments.end[above_threshold],
            )
        )

    unpruned = generate_candidate_segments(texts)
    pruned = generate_candidate_segments(texts, crf)
    assert (
        filter_by_score(pruned) == filter_by_score(unpruned) != []
        and len(pruned.text) < len(unpruned.text) / 2
    )


def test_most_segments_left_after_pruning_exceed_threshold(tagger, usual_shop):
    texts = [
        text[:500] for (text,) in read_stored_rows(usual_shop, "documents", "text")
    ]
    crf = tagger.field
    scores = crf.scores(crf.rows(generate_candidate_segments(texts, crf).features))
    assert 0 < len(scores) < 2 * (scores > crf.floor()).any(1).sum()


@pytest.mark.parametrize("seed", range(8))
def test_pruning_bounds_hold_for_random_weights(seed):
    texts = [
        "",
        "a",
        "\n\n",
        " ",
        "Ab-C d, (12) É \U0001f600 x9 y\nZ z z Z",
        *["one Two three 4 five six. " * 3] * 2,
    ]
    rng = np.random.default_rng(seed)
    unpruned = generate_candidate_segments(texts)
    features = np.unique(rng.choice(unpruned.features.ravel(), 2000))
    weights = np.vstack(
        [rng.normal(-0.2, 0.6, (len(features), 3)), np.zeros(3)]
    ).astype(np.float32)
    crf = semi_crf.SemiCrf(features, weights, rng.normal(0, 0.3, (4, 4)))

    def filter_by_score(segments):
        above_threshold = (crf.scores(crf.rows(segments.features)) > crf.floor()).any(1)
        return [values[above_threshold].tolist() for values in vars(segments).values()]

    assert filter_by_score(generate_candidate_segments(texts, crf)) == filter_by_score(
        unpruned
    )
    assert 0 < len(filter_by_score(unpruned)[0]) < len(unpruned.text)


@pytest.mark.parametrize("texts", [[], [""], [" ", "\n"], ["a"], ["a", "a"]])
def test_tagger_handles_batches_with_few_or_no_tokens(tagger, texts):
    assert tagger.tag(texts, [[]] * len(texts)) == [[]] * len(texts)


def test_redacts_pii_in_letter(spark, tagger):
    letter = (
        "Hello, my name is Zorblat Quimby and I was born on 14 March 1988.\nI live at 12 Nowhere Street, "
        "so call (555) 010-9999 or write to z.q@example.com.\n"
        'Use password = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" for order 4111111111111112, published on 12 May 2020.'
    )
    assert pii.detect_pii(
        create_corpus_df(spark, [(1, letter)]), tagger, redact=True
    ).first().redacted == (
        "Hello, my name is [person] and I was born on [birth_date].\nI live at [address], "
        "so call [local_phone] or write to [email].\n"
        'Use password = "[secret]" for order 4111111111111112, published on 12 May 2020.'
    )


def test_handles_edge_case_docs_and_empty_corpus(spark, tagger):
    long_text = f"\U0001f600 {EDGE_CASE_DOCS[-1][1]} SSN 000-12-3456"
    rows = pii.detect_pii(
        create_corpus_df(spark, [*EDGE_CASE_DOCS, (3, long_text)], "model_spans"),
        tagger,
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCS) + 1
    spans = [
        (row.doc_id, *span)
        for row in rows
        for span in row.pattern_spans + row.model_spans
    ]
    assert spans == [(3, "national_id", len(long_text) - 11, len(long_text))]
    empty_df = create_corpus_df(spark, [], "draw")
    assert pii.detect_pii(
        empty_df, pii.bootstrap_tagger(empty_df, n_examples=200)
    ).isEmpty()


def test_sample_corpus_matches_reference_with_few_false_positives(spark, large_shop):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, large_shop).collect()
    }
    false_positives = 0
    for doc_id, text in read_stored_rows(large_shop, "documents", "doc_id", "text"):
        spans, row = reference_spans(text), rows_by_id[doc_id]
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == sha256(
            serialised_spans.encode()
        ).hexdigest() and row.spans.startswith(serialised_spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_PATTERNS
        )
        assert all(
            "secret:{}:{}".format(*match.span(1)) in row.spans
            for match in re.finditer('token = "([0-9a-f]+)"', text)
        )
        false_positives += bool(row.spans) and not re.search("[0-9@]", text)
    assert false_positives <= 0.001 * len(rows_by_id)
