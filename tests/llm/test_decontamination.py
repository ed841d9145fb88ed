from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_DOCS,
    create_corpus_df,
    sort_rows,
    random_text,
    read_stored_rows,
    table,
)
from tests.support import collect_sorted_rows
from tillbook.llm import queries
from tillbook.llm.decontamination import (
    LeakConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tillbook.llm.tiling import Tiler

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenise(text):
    return re.findall(r"[^\W_]+", text.lower())


def reference_tiles(item, text, min_match):
    item, text, tiles = list(item), list(text), []

    def get_match_length(i, t):
        return next(
            n for n, (a, b) in enumerate(zip([*item[i:], 0], [*text[t:], 1])) if a != b
        )

    while True:
        neg_length, i, t = min(
            [
                (0, 0, 0),
                *(
                    (-get_match_length(i, t), i, t)
                    for i in range(len(item))
                    for t in range(len(text))
                ),
            ]
        )
        if -neg_length < min_match:
            return tiles
        tiles.append((i, t, -neg_length))
        item[i : i - neg_length], text[t : t - neg_length] = [0] * -neg_length, [
            1
        ] * -neg_length


def boilerplate_positions(items, config):
    seeds = [
        list(zip(*(item[pos:] for pos in range(config.min_match)))) for item in items
    ]
    item_counts = Counter(seed for item_seeds in seeds for seed in set(item_seeds))
    frequent_starts = [
        [pos for pos, seed in enumerate(item_seeds) if item_counts[seed] > config.crowd]
        for item_seeds in seeds
    ]
    return [
        {pos + offset for pos in starts for offset in range(config.min_match)}
        for starts in frequent_starts
    ]


def is_leak(tiles, n_tokens, boilerplate, config):
    passage_lengths = [
        sum(start + offset not in boilerplate for offset in range(length))
        for start, _, length in tiles
    ]
    return 100 * sum(tile.length for tile in tiles) >= config.percent * n_tokens or any(
        passage_length >= config.min_passage for passage_length in passage_lengths
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("abcx", max_size=30), st.text("abcy", max_size=50), st.integers(1, 4))
def test_tiling_matches_greedy_reference(item, text, min_match):
    text = text[:9] + item[7:] + text[9:] + item[:12]
    assert Tiler(text, min_match).tiles(item) == reference_tiles(item, text, min_match)


def test_tiling_handles_long_repetitive_text():
    assert Tiler("a" * 20_000, 4).tiles("a" * 30 + "b" + "a" * 9) == [
        (0, 0, 30),
        (31, 30, 9),
    ]


@pytest.mark.parametrize(
    "leak",
    [
        LeakConfig(),
        LeakConfig(min_match=3, percent=70, crowd=2, most_broadcast_seeds=0),
    ],
)
def test_seed_join_has_no_false_negatives(spark, leak):
    rng = random.Random(0)
    boilerplate = "which of the following is the best answer"
    items = [(n, f"{boilerplate} {random_text(n, 2 + 2 * n, 40)}") for n in range(14)]
    docs = []
    for doc_id in range(150):
        words, size = rng.choice(items)[1].split(), rng.randint(2, 9)
        passages = [
            " ".join(words[pos : pos + size])
            for pos in range(0, len(words), size)
            if rng.random() < 0.8
        ]
        docs.append(
            (
                doc_id,
                f" {random_text(doc_id, doc_id % 3, 40)} ".join(
                    rng.sample(passages, len(passages))
                ),
            )
        )
    tilings = [
        (d, i, len(tokenise(a)), Tiler(tokenise(b), leak.min_match).tiles(tokenise(a)))
        for d, b in docs
        for i, a in items
    ]
    boilerplate_by_item = boilerplate_positions(
        [tokenise(text) for _, text in items], leak
    )
    leaks = [
        (d, i, length, tiles)
        for d, i, length, tiles in tilings
        if is_leak(tiles, length, boilerplate_by_item[i], leak)
    ]
    expected = [
        (d, i, length, sum(tile.length for tile in tiles))
        for d, i, length, tiles in leaks
    ]
    overlaps_df = find_overlaps(
        create_corpus_df(spark, docs), table(spark, items, ITEMS_SCHEMA), leak
    )
    assert (
        len(expected) > 50
        and collect_sorted_rows(
            overlaps_df, "doc_id", "item_id", "item_tokens", "covered_tokens"
        )
        == expected
    )


def test_flags_passage_of_long_item_but_ignores_boilerplate(spark):
    boilerplate = "which of the following is the best answer to the question"
    benchmark_df = table(
        spark,
        [(n, f"{boilerplate} {random_text(n, 200)}") for n in range(9)],
        ITEMS_SCHEMA,
    )
    words = random_text(0, 200).split()
    excerpts = [
        words[50:140],
        words[50:58],
        [boilerplate, *words[:8]],
        words[50:57],
        [boilerplate],
        [boilerplate, *words[:7]],
    ]
    docs_df = create_corpus_df(
        spark,
        [
            (n, " ".join([random_text(100 + n, 20), *excerpt]))
            for n, excerpt in enumerate(excerpts)
        ],
    )
    overlaps = collect_sorted_rows(
        find_overlaps(docs_df, benchmark_df), "doc_id", "item_id", "covered_tokens"
    )
    assert overlaps == [(0, 0, 90), (1, 0, 8), (2, 0, 19)]


def test_handles_edge_case_rows_and_reordered_passage(spark):
    first, second, third = (random_text(900 + n, 6) for n in range(3))
    item = f"{first}. {second}, {third}?"
    benchmark_df = table(
        spark,
        [
            (8, item),
            (3, item),
            (3, item),
            (4, None),
            (5, ""),
            (6, "One"),
            (None, random_text(7000, 8)),
        ],
        ITEMS_SCHEMA,
    )
    docs = [
        *EDGE_CASE_DOCS,
        (1, f"{third.upper()}!\n{EDGE_CASE_DOCS[-1][1]} ({first})"),
        (2, second),
        *[(3, random_text(7000, 8))] * 2,
    ]
    docs_df = create_corpus_df(
        spark, docs, "item", "items", "tokens", "seed", "contaminated"
    )
    expected_flags = {1: (True, 1, 3, 2 / 3), 3: (True, 1, None, 1.0)}
    assert collect_sorted_rows(flag_contaminated(docs_df, benchmark_df)) == sort_rows(
        (doc_id, *expected_flags.get(doc_id, (False, 0, None, None)))
        for doc_id, _ in docs
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and collect_sorted_rows(
        clean_df, "doc_id", "text"
    ) == sort_rows([*EDGE_CASE_DOCS, (2, second)])


def test_handles_empty_tables(spark):
    assert flag_contaminated(
        create_corpus_df(spark, []),
        table(spark, [(1, random_text(1, 9))], ITEMS_SCHEMA),
    ).isEmpty()
    assert (
        drop_contaminated(
            create_corpus_df(spark, [(1, random_text(1, 9))]),
            table(spark, [], ITEMS_SCHEMA),
        ).count()
        == 1
    )


def test_sample_corpus_matches_reference(spark, usual_shop):
    items = [
        tokenise(text) for (text,) in read_stored_rows(usual_shop, "benchmark", "text")
    ]
    flagged = dict(
        collect_sorted_rows(
            queries.benchmark_leaks(spark, usual_shop), "doc_id", "contaminated"
        )
    )
    items_with_boilerplate = list(
        zip(items, boilerplate_positions(items, LeakConfig()))
    )
    for doc_id, text in read_stored_rows(usual_shop, "documents", "doc_id", "text"):
        tiler, doc_terms = Tiler(tokenise(text), 4), set(tokenise(text))
        candidates = [
            (x, boilerplate)
            for x, boilerplate in items_with_boilerplate
            if sum(term in doc_terms for term in x) >= min(len(x) / 2, 8)
        ]
        assert flagged[doc_id] == any(
            is_leak(tiler.tiles(x), len(x), boilerplate, LeakConfig())
            for x, boilerplate in candidates
        )
    assert 0 < sum(flagged.values()) < 0.1 * len(flagged)
