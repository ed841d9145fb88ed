from __future__ import annotations

import random
from dataclasses import replace
from itertools import combinations

import pytest

from tests.llm.samples import (
    EDGE_CASE_DOCS,
    ascii_lower,
    create_corpus_df,
    sort_rows,
    random_text,
    read_stored_rows,
    split_words,
)
from tests.support import collect_sorted_rows
from tillbook.llm import jaccard_join, queries
from tillbook.llm.jaccard_join import (
    SimilarityConfig,
    choose_size_boundary,
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)


def shingles(text, width):
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[pos : pos + width])
        for pos in range(max(len(words) - width + 1, 1))
        if words
    )


def reference_similar_pairs(docs, config):
    shingle_sets = [
        (doc_id, shingles(text, config.width))
        for doc_id, text in docs
        if doc_id is not None
    ]
    pairs = (
        (i, j, len(a & b), len(a) + len(b))
        for (i, a), (j, b) in combinations(shingle_sets, 2)
    )
    return [
        (i, j, n, total - n)
        for i, j, n, total in pairs
        if n and 100 * n >= config.percent * (total - n)
    ]


def reference_components(docs, config=SimilarityConfig()):
    components = {doc_id: {doc_id} for doc_id, _ in docs}
    for left_id, right_id, *_ in reference_similar_pairs(docs, config):
        if components[left_id] is not components[right_id]:
            components |= dict.fromkeys(
                merged := components[left_id] | components[right_id], merged
            )
    return sort_rows(
        (doc_id, len(shingles(text, config.width)), min(components[doc_id]))
        for doc_id, text in docs
    )


def generate_near_duplicates(n_docs):
    """Generate texts of varying length through successive small edits, so that many pairs fall near any threshold."""
    rng = random.Random(1)
    texts = [
        random_text(n, length, 60).split()
        for n, length in enumerate([1, 3, 5, 8, 12, 30, 70])
    ]
    while len(texts) < n_docs:
        words = list(rng.choice(texts))
        pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[pos : pos + rng.randrange(3)] = random_text(
            rng.random(), rng.randrange(3), 60
        ).split()
        texts.append(words)
    return sorted(zip(rng.sample(range(10_000), n_docs), map(" ".join, texts)))


SMALL_SHARD_CONFIG = SimilarityConfig(keys_per_shard=2000, block_bytes=5000)


@pytest.mark.parametrize(
    "changes", [{}, {"width": 2, "percent": 60, "crowd": 3, "boundary": 12}]
)
def test_components_match_brute_force(spark, changes):
    docs = generate_near_duplicates(400)
    config = replace(SMALL_SHARD_CONFIG, **changes)
    assert collect_sorted_rows(
        find_similar_components(create_corpus_df(spark, docs), config)
    ) == reference_components(docs, config)


@pytest.mark.parametrize("boundary", [0, 9, 1000])
def test_finds_all_similar_pairs_for_any_size_boundary(spark, boundary):
    docs = generate_near_duplicates(300)
    config = replace(SMALL_SHARD_CONFIG, width=2, boundary=boundary)
    canonical_docs = {
        shingles(text, 2): (doc_id, text) for doc_id, text in reversed(docs)
    }
    pairs_df, duplicates_df = find_similar_pairs(create_corpus_df(spark, docs), config)
    assert collect_sorted_rows(pairs_df) == sorted(
        reference_similar_pairs(sorted(canonical_docs.values()), config)
    )
    canonical_ids = [
        (doc_id, canonical_docs[shingles(text, 2)][0]) for doc_id, text in docs if text
    ]
    assert collect_sorted_rows(duplicates_df) == [
        (doc_id, canonical_id)
        for doc_id, canonical_id in canonical_ids
        if doc_id != canonical_id
    ]


def test_similarity_threshold_is_inclusive(spark):
    docs = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "k l m n o p"),
        (4, "k l m n o p q"),
    ]
    assert collect_sorted_rows(
        find_similar_pairs(create_corpus_df(spark, docs))[0]
    ) == [(1, 2, 3, 4)]


def test_size_boundary_minimises_total_cost():
    assert choose_size_boundary([]) == 0
    assert choose_size_boundary([(4, 9, 5), (8, 50, 20)]) == 0
    assert choose_size_boundary([(100, 5000, 300), (4, 9, 5), (8, 50, 900)]) == 8


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    words = random_text(0, 150).split()
    pair_counts = []
    original_verify = jaccard_join._verified
    docs = [
        (n, " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]]))
        for n in range(3000)
    ]
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_verify(pairs, *args),
    )
    assert collect_sorted_rows(
        find_similar_components(create_corpus_df(spark, docs))
        .groupBy("component_id")
        .count()
    ) == [(0, 3000)]
    assert sum(pair_counts) < 10 * len(docs)


def test_handles_edge_case_rows(spark):
    docs = [
        *EDGE_CASE_DOCS,
        (5, EDGE_CASE_DOCS[-1][1] + " and more"),
        (6, EDGE_CASE_DOCS[-2][1]),
    ]
    docs_df = create_corpus_df(spark, docs, "component_id", "row", "count")
    assert collect_sorted_rows(
        find_similar_components(docs_df)
    ) == reference_components(docs)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (n,) for n in (None, -(2**63), -7, -6, -5, -4, -2, -1, 5, 6)
    ]


def test_handles_empty_corpus(spark):
    assert drop_near_duplicates(create_corpus_df(spark, [])).isEmpty()


def test_sample_corpus_matches_reference(spark, small_shop):
    expected = reference_components(
        read_stored_rows(small_shop, "documents", "doc_id", "text")
    )
    assert (
        collect_sorted_rows(queries.near_duplicate_groups(spark, small_shop))
        == expected
    )
