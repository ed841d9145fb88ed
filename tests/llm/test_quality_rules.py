from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import (
    EDGE_CASE_DOCS,
    create_corpus_df,
    sort_rows,
    random_text,
    uses_python_udf,
    read_stored_rows,
    table,
    split_words,
)
from tests.support import collect_sorted_rows
from tillbook.llm import binomial, quality_rules, queries

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
DOCS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, quality int"


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_quality_metrics_match_reference(spark):
    docs = EDGE_CASE_DOCS + [
        (n, random_text(n, n, 6).replace("wa ", "\n").replace("wb", "<#>"))
        for n in range(120)
    ]
    docs += [
        (200, "a a a a"),
        (201, "a b c " * 30_000),
        (202, f"{random_text(1, 15)} {random_text(2, 30)} {random_text(1, 15)}"),
    ]
    metrics_df = quality_rules.compute_quality_metrics(
        create_corpus_df(spark, docs, "lang", "words", "n_words", "stratum")
    )
    assert collect_sorted_rows(metrics_df, *COUNT_COLUMNS) == sort_rows(
        reference_counts(*doc) for doc in docs
    )
    assert not uses_python_udf(metrics_df)


def test_clopper_pearson_bound_matches_binomial_cdf(spark):
    cases = [(0, 1), (0, 86), (1, 10), (7, 25), (21, 500), (4_000, 100_000), (9, 10)]
    cases_df = table(spark, [*cases, (5, 5), (0, 0)], "k bigint, n bigint")
    bounds = {
        (k, n): p
        for k, n, p in cases_df.select(
            "*", binomial.clopper_pearson_upper_bound(cases_df.k, cases_df.n, lit(0.01))
        ).collect()
    }
    for k, n in cases:
        p = bounds[k, n]
        log_coefficients = [
            math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
            for i in range(k + 1)
        ]
        log_probs = (
            log_coefficients[i] + i * math.log(p) + (n - i) * math.log1p(-p)
            for i in range(k + 1)
        )
        assert sum(map(math.exp, log_probs)) == pytest.approx(0.01, rel=1e-7)
    assert bounds[5, 5] == bounds[0, 0] == 1


def test_cutoffs_bound_false_rejection_rate_per_stratum(spark):
    """Symbol ratios of good and bad documents overlap, and good "code" documents have far more symbols."""
    rng, docs, ground_truth = random.Random(3), [], {}
    for doc_id in range(6000):
        lang, ground_truth[doc_id] = (
            rng.choices(["plain", "code", None, "rare"], [10, 10, 10, 0.3])[0],
            rng.random() < 0.6,
        )
        n_symbols = (
            rng.expovariate(1 / (9 if lang == "code" else 2))
            if ground_truth[doc_id]
            else rng.uniform(5, 60)
        )
        docs.append((doc_id, random_text(doc_id, 100) + "#" * int(n_symbols), lang))
    labels = [
        (doc_id, int(is_good)) for doc_id, is_good in ground_truth.items() if doc_id % 2
    ]
    metrics_df = quality_rules.compute_quality_metrics(table(spark, docs, DOCS))
    calibration_df = quality_rules.calibrate_cutoffs(
        metrics_df, table(spark, labels + labels[:50] + [(0, None), (None, 1)], LABELS)
    )

    strata = {row.stratum: row for row in calibration_df.collect()}
    assert strata.keys() == {"plain", "code", None}
    assert strata["plain"].cutoffs["symbols"] < strata["code"].cutoffs["symbols"]
    assert all(
        row.false_rejections / row.n_good < row.risk_bound <= 0.05
        for row in strata.values()
    )
    unlabelled = [
        row
        for row in quality_rules.apply_cutoffs(metrics_df, calibration_df).collect()
        if row.doc_id % 2 == 0
    ]
    for stratum in strata:
        good_doc_verdicts, bad_doc_verdicts = (
            [
                row.kept
                for row in unlabelled
                if (row.stratum, ground_truth[row.doc_id]) == (stratum, label)
            ]
            for label in (1, 0)
        )
        assert good_doc_verdicts.count(False) <= 0.05 * len(
            good_doc_verdicts
        ) and bad_doc_verdicts.count(False) > 0.3 * len(bad_doc_verdicts)
    assert all(row.kept for row in unlabelled if row.stratum == "rare")


@pytest.mark.parametrize(("languages", "certified"), [("a", 1), ("abcd", 0)])
def test_calibration_corrects_for_multiple_comparisons(spark, languages, certified):
    """70 positive labels with no false rejections certify a single stratum at 5%, but not one of four strata."""
    docs = [
        (100 * ord(lang) + n, random_text(n, 60) + "#" * 50 * (n == 0), lang)
        for lang in languages
        for n in range(71)
    ]
    labels_df = table(
        spark, [(doc_id, int(doc_id % 100 > 0)) for doc_id, *_ in docs], LABELS
    )
    assert (
        quality_rules.calibrate_cutoffs(
            quality_rules.compute_quality_metrics(table(spark, docs, DOCS)), labels_df
        ).count()
        == certified
    )


def test_filter_without_labels_uses_base_rules_and_avoids_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = create_corpus_df(
        spark,
        [*EDGE_CASE_DOCS, (None, random_text(1, 50)), (-4, random_text(2, 50))],
        "lang",
        "kept",
        "content_hash",
        "row",
    )
    filtered_df = quality_rules.filter_by_quality(docs_df, table(spark, [], LABELS))
    assert filtered_df.columns == docs_df.columns
    assert (
        "Exchange hashpartitioning"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (None, random_text(1, 50)),
        (-4, random_text(2, 50)),
        EDGE_CASE_DOCS[-1],
    ]
    assert quality_rules.filter_by_quality(
        table(spark, [], DOCS), table(spark, [(1, 1)], LABELS)
    ).isEmpty()


def test_sample_corpus_metrics_and_verdicts(spark, large_shop):
    verdicts_df = queries.quality_verdicts(spark, large_shop)
    docs = read_stored_rows(large_shop, "documents", "doc_id", "text")
    assert collect_sorted_rows(verdicts_df, *COUNT_COLUMNS) == sorted(
        reference_counts(*doc) for doc in docs
    )
    assert verdicts_df.where(
        "kept AND (base_failed OR n_symbols > 0.4 * n_words)"
    ).isEmpty()
    assert verdicts_df.where(
        "NOT kept AND NOT base_failed AND n_symbols = 0"
    ).count() < 0.005 * len(docs)
