from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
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
from tillbook.llm import blocks, language_model, queries
from tillbook.llm.ngram_trie import DEQUANTISATION_TABLE, quantise_probabilities

END_TOKEN = None


class ReferenceModel:
    """Dictionary-based reference implementation of interpolated absolute discounting."""

    def __init__(self, texts, discounts):
        self.discounts = discounts
        self.counts = Counter(
            ngram[-length:]
            for text in texts
            for ngram in self.ngrams(text)
            for length in range(1, len(ngram) + 1)
        )
        self.totals, self.fanouts = Counter(), Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.fanouts[ngram[:-1]] += 1

    def ngrams(self, text):
        tokens = (END_TOKEN, *split_words(ascii_lower(text)), END_TOKEN)
        return [
            tokens[max(pos - len(self.discounts), 0) : pos + 1]
            for pos in range(1, len(tokens))
        ]

    def probability(self, ngram, quantise=lambda p: p):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.totals[()] + self.fanouts[()] + 1)
        lower_order_prob = self.probability(ngram[1:], quantise)
        total = self.totals[ngram[:-1]]
        discount = self.discounts[len(ngram) - 2]
        if not total:
            return lower_order_prob
        discounted_prob = quantise(max(self.counts[ngram] - discount, 0) / total)
        return min(
            discounted_prob
            + quantise(discount * self.fanouts[ngram[:-1]] / total) * lower_order_prob,
            1,
        )

    def scores(self, text, quantise):
        ngrams = self.ngrams(text)
        return (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.probability(ngram, quantise)) for ngram in ngrams),
        )


class QuantisationCache(dict):
    def __missing__(self, probability):
        return self.setdefault(
            probability,
            float(DEQUANTISATION_TABLE[quantise_probabilities(np.array(probability))]),
        )


def assert_scores(scores_df, reference, docs):
    quantise = QuantisationCache().__getitem__
    expected = sort_rows(
        (doc_id, *reference.scores(text, quantise)) for doc_id, text in docs
    )
    actual = collect_sorted_rows(
        scores_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert np.allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=1e-9
    )


@pytest.mark.parametrize("order", [2, 4])
def test_scores_match_reference_when_contexts_span_shards(spark, tmp_path, order):
    train_docs = [(n, random_text(n, n % 40, vocabulary=12)) for n in range(150)]
    train_docs += [
        (200 + n, f"the same words {random_text(n, 1)} " * 3) for n in range(200)
    ]
    unseen_docs = [
        (
            1000 + n,
            f"{random_text(-n, 30, vocabulary=15)} the same words {random_text(7000 + n, 2)}",
        )
        for n in range(60)
    ]
    model = language_model.train(
        create_corpus_df(spark, train_docs),
        str(tmp_path),
        order=order,
        keys_per_shard=100,
        block_bytes=4000,
    )
    reference = ReferenceModel([text for _, text in train_docs], model.discounts)

    assert len(model.cuts) > 10 and len(model.words_by_shard) > 1
    bigrams_by_count = Counter(
        count for ngram, count in reference.counts.items() if len(ngram) == 2
    )
    assert model.n_ngrams[0] == bigrams_by_count.total()
    assert model.discounts[0] == (bigrams_by_count[1] + 1) / (
        bigrams_by_count[1] + 2 * bigrams_by_count[2] + 2
    )
    reloaded = language_model.NgramModel.load(spark, str(tmp_path))
    scores_df = language_model.score(
        reloaded, create_corpus_df(spark, train_docs + unseen_docs), block_bytes=9000
    )
    assert_scores(scores_df, reference, train_docs + unseen_docs)


def test_probabilities_sum_to_one_and_quantisation_error_is_bounded():
    texts = [random_text(n, 30, vocabulary=9) for n in range(20)]
    reference = ReferenceModel(texts, [0.6, 0.8])
    outcomes = {ngram[0] for ngram in reference.counts} | {"never seen"}
    for context in [("wa", "wb"), ("wc",), (END_TOKEN,), ("never seen", "wa")]:
        assert sum(
            reference.probability((*context, word)) for word in outcomes
        ) == pytest.approx(1)
    probabilities = np.logspace(-16, 0, 10_000)
    assert (
        np.abs(
            np.log10(
                DEQUANTISATION_TABLE[quantise_probabilities(probabilities)]
                / probabilities
            )
        ).max()
        < 0.07
    )


def test_handles_edge_case_rows(spark, tmp_path):
    docs_df = create_corpus_df(spark, EDGE_CASE_DOCS, "block", "score", "positions")
    model = language_model.train(docs_df, str(tmp_path))
    assert_scores(
        language_model.score(model, docs_df),
        ReferenceModel([text for _, text in EDGE_CASE_DOCS], model.discounts),
        EDGE_CASE_DOCS,
    )
    assert language_model.score(model, create_corpus_df(spark, [])).isEmpty()


def test_hot_shard_lookups_are_split_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    requests_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "id AS block", "0 AS shard", "binary(md5(string(id))) AS content"
    )
    responses_df = blocks.look_up(
        requests_df,
        lambda shard, block_ids, _: {
            "block": [len(block_ids)],
            "shard": [0],
            "content": [b""],
        },
    )
    request_counts = [row.block for row in responses_df.collect()]
    assert sum(request_counts) == 20_000 and max(request_counts) <= 5000


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, tmp_path):
    model = language_model.train(create_corpus_df(spark, []), str(tmp_path))
    assert collect_sorted_rows(
        language_model.score(model, create_corpus_df(spark, [(1, "two words")]))
    ) == [(1, 3, 0, 0.0, 0.0)]


def test_outperforms_unigram_baseline_on_held_out_documents(spark, usual_shop):
    docs = read_stored_rows(usual_shop, "documents", "doc_id", "text")
    scores_df = queries.language_model_scores(spark, usual_shop)
    rows_by_id = {row.doc_id: row for row in scores_df.collect()}
    reference = ReferenceModel(
        [text for doc_id, text in docs if zlib.crc32(str(doc_id).encode()) % 7 != 2], []
    )
    for doc_id, text in docs:
        row = rows_by_id[doc_id]
        assert (row.held_out, row.train_tokens) == (
            zlib.crc32(str(doc_id).encode()) % 7 == 2,
            reference.totals[()],
        )
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            reference.scores(text, float)[:3]
        )
    held_out = [row for row in rows_by_id.values() if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.75 * len(held_out)
