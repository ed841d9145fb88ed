from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from tests.llm.samples import (
    EDGE_CASE_DOCS,
    create_corpus_df,
    sort_rows,
    random_text,
    uses_python_udf,
    read_stored_rows,
)
from tests.support import collect_sorted_rows
from tillbook.llm import queries
from tillbook.llm.license_scan import (
    STRIDE,
    WINDOW,
    LshBanding,
    min_window_similarity,
    scan_licenses,
)
from tillbook.llm.license_templates import TEMPLATES, LicenseTemplate


def tokenise(text):
    return re.findall(r"[^\W_]+", text.lower())


def containment(template, text):
    template_shingles, text_shingles = (
        set(zip(words, words[1:])) for words in (tokenise(template), tokenise(text))
    )
    return len(template_shingles & text_shingles) / len(template_shingles)


def test_each_template_matches_only_its_license_at_every_offset(spark):
    cases = [(template, offset) for template in TEMPLATES for offset in range(WINDOW)]
    docs = [
        (n, f"{random_text(n, offset)} {x.text.upper()}\n{random_text(-n, n % 9)}")
        for n, (x, offset) in enumerate(cases)
    ]
    result_df = scan_licenses(create_corpus_df(spark, docs))
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == [
        (n, [template.license]) for n, (template, _) in enumerate(cases)
    ]
    assert not uses_python_udf(result_df)


def test_edited_texts_match_iff_containment_meets_threshold(spark):
    # Synthetic license texts of varying length, with up to 20% of their words replaced.
    rng, docs = random.Random(0), []
    templates = [
        LicenseTemplate(f"made-up-{length}", "grant", random_text(length, length))
        for length in (3, 6, 11, 12, 25, 80, 300)
    ]
    for doc_id in range(700):
        edited = [
            word if rng.random() > doc_id / 3500 else "other"
            for word in templates[doc_id % 7].text.split()
        ]
        docs.append(
            (
                doc_id,
                " ".join(
                    [
                        random_text(1000 + doc_id, rng.randrange(40)),
                        *edited,
                        random_text(2000 + doc_id, 9),
                    ]
                ),
            )
        )
    scores = [
        (doc_id, x.license, containment(x.text, text))
        for doc_id, text in docs
        for x in templates
    ]
    matches_df = scan_licenses(create_corpus_df(spark, docs), templates).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert collect_sorted_rows(matches_df, "doc_id", "license", "containment") == [
        row for row in scores if row[2] >= 0.8
    ]


def test_ignores_scattered_shingles_and_detects_adjacent_licenses(spark):
    words = tokenise(
        next(
            template.text for template in TEMPLATES if template[:2] == ("ISC", "grant")
        )
    )
    scattered = " ".join(
        f"{' '.join(words[pos : pos + 8])} {random_text(pos, 100)}"
        for pos in range(0, len(words), 7)
    )
    adjacent = "All rights reserved. Parts are under the MIT License, others under the Apache License, Version 2.0."
    assert collect_sorted_rows(
        scan_licenses(create_corpus_df(spark, [(1, scattered), (2, adjacent)])),
        "doc_id",
        "licenses",
    ) == [
        (1, []),
        (2, ["Apache-2.0", "LicenseRef-all-rights-reserved", "MIT"]),
    ]


@pytest.mark.parametrize("length", range(1, 19))
def test_similarity_lower_bound_holds_for_every_edit_and_offset(length):
    template_windows = [
        set(range(pos, min(pos + WINDOW, length)))
        for pos in range(max(length - WINDOW + 1, 1))
    ]
    for edit_positions in combinations(range(length), length // 5):
        text = [f"before {n}" for n in range(2 * WINDOW)] + [
            -n - 1 if n in edit_positions else n for n in range(length)
        ]
        text += [f"after {n}" for n in range(2 * WINDOW)]
        for offset in range(STRIDE):
            text_windows = [
                set(text[pos : pos + WINDOW])
                for pos in range(offset, len(text), STRIDE)
            ]
            assert max(
                len(a & b) / len(a | b) for a in text_windows for b in template_windows
            ) >= min_window_similarity(length, 0.8)


@pytest.mark.parametrize("similarity", [1 / 6, 1 / 3, 0.5, 0.9, 1.0])
def test_lsh_banding_meets_target_collision_probability(similarity):
    assert (
        LshBanding.guaranteeing(similarity, 0.999).collision_probability(similarity)
        >= 0.999
    )


def test_handles_edge_case_rows(spark):
    docs = [
        *EDGE_CASE_DOCS[:-1],
        (9, f"{EDGE_CASE_DOCS[-1][1]} CC BY-SA 4.0"),
        (9, None),
    ]
    result_df = scan_licenses(
        create_corpus_df(spark, docs, "shingles", "key", "matches", "start")
    )
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == sort_rows(
        (n, ["CC-BY-SA-4.0"] * (n == 9)) for n, _ in docs
    )
    assert scan_licenses(create_corpus_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 2 words"):
        scan_licenses(
            create_corpus_df(spark, []), [LicenseTemplate("short", "notice", "Free!")]
        )


def test_sample_corpus_matches_reference(spark, usual_shop):
    def normalise(text):
        return f" {' '.join(tokenise(text))} "

    docs = [
        (doc_id, normalise(text))
        for doc_id, text in read_stored_rows(usual_shop, "documents", "doc_id", "text")
    ]
    license_texts = [
        (template.license, normalise(template.text)) for template in TEMPLATES
    ]
    expected = [
        (
            doc_id,
            sorted(
                {name for name, license_text in license_texts if license_text in text}
            ),
        )
        for doc_id, text in docs
    ]
    assert collect_sorted_rows(
        queries.license_findings(spark, usual_shop), "doc_id", "licenses"
    ) == sorted(expected)
