from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.llm.samples import (
    EDGE_CASE_DOCS,
    ascii_lower,
    create_corpus_df,
    sort_rows,
    random_text,
)
from tests.support import assert_matches_sql, collect_sorted_rows
from tillbook.llm import plain_sql, queries
from tillbook.llm.line_dedup import build_index, dedupe_lines, drop_repeated_lines


def key(line):
    return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))


def reference_dedup(docs, min_docs=2):
    doc_ids_by_key = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10 and doc_id is not None:
                doc_ids_by_key[key(line)].add(doc_id)
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(doc_ids_by_key[key(line)]) < min_docs
            or min(doc_ids_by_key[key(line)]) == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def make_docs_with_shared_lines():
    rng = random.Random(0)
    lines = [random_text(n, 2 + n % 3) for n in range(1500)] + [
        "",
        "nine char",
        "ten chars!",
        "é" * 9,
        "É" * 10,
        "é" * 10,
    ] * 5
    transforms = [str, str, str.upper, " \t{}\r".format, "{} ".format]
    texts = [
        [rng.choice(transforms)(line) for line in rng.choices(lines, k=n % 9)]
        for n in range(600)
    ]
    return [
        (n, "\n".join(text + ["On every third page"] * 2 * (n % 3 == 0)))
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("most_mapped_bytes", [0, 1 << 30])
def test_both_lookup_strategies_match_reference(spark, tmp_path, most_mapped_bytes):
    docs = [
        *make_docs_with_shared_lines(),
        *EDGE_CASE_DOCS,
        (None, "on every third page\nonly here"),
        (5, "on every third page"),
    ]
    docs_df = create_corpus_df(spark, docs, "dropped", "n_lines", "text_hash", "others")
    index = build_index(docs_df, str(tmp_path), keys_per_shard=100)
    assert index.n_shards > 10
    for min_docs in (2, 3):
        result_df = drop_repeated_lines(
            docs_df, index, min_docs=min_docs, most_mapped_bytes=most_mapped_bytes
        )
        assert collect_sorted_rows(
            result_df, "doc_id", "text", "n_lines", "n_dropped"
        ) == sort_rows(reference_dedup(docs, min_docs))
    assert set(collect_sorted_rows(result_df, "dropped", "text_hash", "others")) == {
        ("extra",) * 3
    }


def test_index_is_compact_and_does_not_match_unseen_lines(spark, tmp_path):
    texts = [
        "\n".join(f"line {line} of text {n}" for line in range(20_000))
        for n in range(2)
    ]
    assert (
        build_index(
            create_corpus_df(spark, [(1, texts[0])]), f"{tmp_path}/once"
        ).n_bytes
        < 6.2 * 20_000
    )
    index = build_index(
        create_corpus_df(spark, [(1, texts[0]), (2, texts[0])]), f"{tmp_path}/twice"
    )
    result_df = drop_repeated_lines(
        create_corpus_df(spark, [(3, texts[0]), (4, texts[1])]), index
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_dropped") == [
        (3, 20_000),
        (4, 0),
    ]
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "short")]])
def test_handles_corpus_without_indexable_lines(spark, docs):
    assert collect_sorted_rows(dedupe_lines(create_corpus_df(spark, docs))) == list(
        reference_dedup(docs)
    )


def test_sample_corpus_matches_sql(spark, usual_shop):
    assert_matches_sql(
        queries.deduplicated_lines(spark, usual_shop),
        usual_shop,
        plain_sql.DEDUPLICATED_LINES_SQL,
    )
