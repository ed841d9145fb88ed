"""Rule-based quality filtering with a statistical bound on the false rejection rate.

Two fixed base rules apply to all documents. The cutoffs of the other rules are calibrated per stratum, following
"Learn then Test" (Angelopoulos et al., 2021):

1. Documents labelled bad generate a sequence of increasingly strict candidates. Each document tightens only the rule
   that rejects it at the earliest threshold step, and only as far as that step.
2. Documents labelled good are not used in step 1 and form the holdout set. A candidate is certified for a stratum if
   the exact binomial upper bound on its false rejection rate there is within the allowed risk. The candidates are
   nested, so fixed-sequence testing spends alpha only once; alpha is split across strata by Bonferroni correction.
3. The certified candidate with the fewest errors on the labelled data is selected, with ties going to the most lenient.

This module uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    expr,
    flatten,
    get,
    length,
    lit,
    map_filter,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm import binomial
from tillbook.llm.columns import (
    WORD_PATTERN,
    broadcast_if_small,
    join_null_safe,
    let,
    positions,
    text_or_empty,
    window_hashes,
)
from tillbook.operators.relational import pushdown_barrier
from tillbook.sources.folders import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_THRESHOLD_STEPS = 24


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose ``signal``, an SQL expression over :func:`compute_quality_metrics`, crosses a cutoff.

    The cutoff is chosen between ``lenient`` and ``strict``. It is an upper limit if ``strict < lenient``.
    """

    name: str
    signal: str
    lenient: float
    strict: float

    @property
    def ladder(self) -> list[float]:
        step_size = (self.strict - self.lenient) / (_THRESHOLD_STEPS - 1)
        return [
            round(self.lenient + step_size * step, 6)
            for step in range(_THRESHOLD_STEPS)
        ]

    def rejects(self, cutoff: Column) -> Column:
        return (
            expr(self.signal) > cutoff
            if self.strict < self.lenient
            else expr(self.signal) < cutoff
        )


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", lenient=0.5, strict=0.04),
    QualityRule(
        "long_words", "try_divide(word_chars, n_words)", lenient=14.0, strict=7.0
    ),
    QualityRule(
        "short_words", "try_divide(word_chars, n_words)", lenient=2.0, strict=3.8
    ),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", lenient=0.8, strict=0.2
    ),
    QualityRule(
        "repeated_phrases",
        "try_divide(n_repeat_words, n_words)",
        lenient=0.48,
        strict=0.2,
    ),
    QualityRule(
        "capitals", "try_divide(n_capitals, word_chars)", lenient=0.7, strict=0.15
    ),
    QualityRule("digits", "try_divide(n_digits, word_chars)", lenient=0.6, strict=0.12),
)


@dataclass(frozen=True)
class RiskControl:
    """Calibration settings: with probability ``confidence``, no stratum's false rejection rate exceeds ``risk``.

    The bound covers good documents that pass the base rules, and assumes the labelled ones are a random sample of them.
    """

    stratum: str = "lang"
    risk: float = 0.05
    confidence: float = 0.95
    rules: Sequence[QualityRule] = RULES


def assess_quality(
    docs: DataFrame, labels: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Compute quality metrics for every row, calibrate cutoffs on the labelled rows, and apply them to all rows."""
    metrics = materialize(compute_quality_metrics(docs, config.stratum))
    return apply_cutoffs(
        metrics, calibrate_cutoffs(metrics, labels, config), config.rules
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all their original columns."""
    rejected = materialize(
        assess_quality(docs, labels, config)
        .where("NOT kept")
        .select("doc_id", "content_hash")
        .distinct()
    )
    keyed_docs = docs.select(
        "doc_id", _content_hash(config.stratum), struct("*").alias("row")
    )
    return join_null_safe(
        keyed_docs, broadcast_if_small(rejected), rejected.columns, "left_anti"
    ).select("row.*")


def compute_quality_metrics(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Compute full-text counts and the ``base_failed`` flag for each (``doc_id``, ``text``, ``stratum_col``) row.

    Words are delimited by ASCII whitespace. ``n_lines`` counts non-blank lines, ``n_dup_lines`` those that duplicate an
    earlier line, and ``n_repeat_words`` the words covered by repeated trigrams. Null text has no words, so it fails the
    base rules. Duplicate rows get identical metrics, a null id or stratum is treated like any other value, and other
    columns are ignored.
    """
    text = text_or_empty()
    nested_counts = docs.select(
        "doc_id",
        col(stratum_col).alias("stratum"),
        _content_hash(stratum_col),
        _character_counts(text).alias("characters"),
        let(
            F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            _line_counts,
        ).alias("lines"),
        pushdown_barrier(
            let(regexp_extract_all(text, lit(WORD_PATTERN), 0), _word_counts)
        ).alias("words"),
    )
    counts = nested_counts.select(
        "doc_id", "stratum", "content_hash", "words.*", "characters.*", "lines.*"
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return counts.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Return each stratum's ``cutoffs`` by rule, with the holdout counts and the ``risk_bound`` that certifies them.

    ``labels`` has (``doc_id``, ``quality``), where 1 is good and 0 is bad. Other values are ignored, and a document
    with both labels is good. A stratum is omitted if it has too few good labels to certify any candidate, or if no
    cutoff would reduce errors.
    """
    doc_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )
    steps = array(*(_first_rejecting_step(rule) for rule in config.rules)).alias(
        "steps"
    )
    eligible_docs = metrics.where("NOT base_failed").select("doc_id", "stratum", steps)
    labelled = materialize(
        eligible_docs.join(doc_labels.hint("rebalance"), "doc_id").distinct()
    )
    candidate_steps = _collect_candidate_steps(labelled, config.rules)
    alpha = (1 - config.confidence) / max(
        labelled.where("good").select("stratum").distinct().count(), 1
    )

    candidates = _count_rejections(labelled, candidate_steps).where(
        f"false_rejections < n_good * {config.risk}"
    )
    bound = binomial.clopper_pearson_upper_bound(
        col("false_rejections"), col("n_good"), lit(alpha)
    )
    certified = candidates.withColumn("risk_bound", pushdown_barrier(bound)).where(
        col("risk_bound") <= config.risk
    )
    rank_window = Window.partitionBy("stratum").orderBy(
        expr("false_rejections - bad_caught"), "candidate"
    )
    ranked = certified.where("bad_caught > false_rejections").withColumn(
        "place", row_number().over(rank_window)
    )
    cutoffs = _build_cutoff_map(col("candidate"), candidate_steps, config.rules).alias(
        "cutoffs"
    )
    stat_cols = ("n_good", "false_rejections", "risk_bound", "n_bad", "bad_caught")
    return materialize(ranked.where("place = 1").select("stratum", cutoffs, *stat_cols))


def apply_cutoffs(
    metrics: DataFrame, calibration: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add the ``failed_rules`` and ``kept`` columns. Strata without cutoffs use only the base rules."""
    joined = join_null_safe(
        metrics,
        calibration.select("stratum", "cutoffs", "risk_bound"),
        ["stratum"],
        "left",
    )
    failed = array_compact(
        array(
            *(
                when(rule.rejects(col("cutoffs")[rule.name]), rule.name)
                for rule in rules
            )
        )
    )
    assessed = joined.withColumn("failed_rules", failed).drop("cutoffs")
    return assessed.withColumn(
        "kept", expr("NOT base_failed AND size(failed_rules) = 0")
    )


def _content_hash(stratum_col: str) -> Column:
    return xxhash64("text", stratum_col).alias("content_hash")


def _counts(**counts: Column) -> Column:
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _character_counts(text: Column) -> Column:
    def keep_chars(char_class: str, column: Column) -> Column:
        return regexp_replace(column, f"[^{char_class}]+", "")

    # Filter the text down to the few counted characters in one pass, so the per-class passes scan only those.
    def count_by_class(filtered: Column) -> Column:
        symbols, capitals, digits = (
            length(keep_chars(char_class, filtered))
            for char_class in ("#*$%&|<>", "A-Z", "0-9")
        )
        spaces = length(filtered) - symbols - capitals - digits
        return _counts(
            word_chars=length(text) - spaces,
            n_symbols=symbols,
            n_capitals=capitals,
            n_digits=digits,
        )

    return let(keep_chars(r"\x20\x09-\x0D#*$%&|<>A-Z0-9", text), count_by_class)


def _line_counts(lines: Column) -> Column:
    return _counts(
        n_lines=size(lines), n_dup_lines=size(lines) - size(array_distinct(lines))
    )


def _word_counts(words: Column) -> Column:
    return _counts(
        n_words=size(words),
        n_repeat_words=let(window_hashes(words, 3), _count_words_in_repeated_ngrams),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count words covered by repeated trigrams. Sorting makes duplicates adjacent, keeping the cost near linear."""

    def count_covered_words(ngrams: Column) -> Column:
        def pair_word_positions(i: Column) -> Column:
            return array(
                *(
                    ngrams[i + j]["start"] + offset
                    for j in range(2)
                    for offset in range(3)
                )
            )

        duplicate_indices = F.filter(
            positions(size(ngrams) - 1),
            lambda i: ngrams[i]["hash"] == ngrams[i + 1]["hash"],
        )
        return size(
            array_distinct(flatten(transform(duplicate_indices, pair_word_positions)))
        )

    indexed = transform(
        windows,
        lambda window, start: struct(window.alias("hash"), start.alias("start")),
    )
    return when(size(array_distinct(windows)) == size(windows), 0).otherwise(
        let(sort_array(indexed), count_covered_words)
    )


def _first_rejecting_step(rule: QualityRule) -> Column:
    """Return the first threshold step at which the rule rejects a document, or the number of steps if it never does."""
    return _THRESHOLD_STEPS - size(
        F.filter(lit(rule.ladder), lambda cutoff: rule.rejects(cutoff))
    )


def _collect_candidate_steps(
    labelled: DataFrame, rules: Sequence[QualityRule]
) -> dict[int, Column]:
    """Map each rule index to the candidate steps derived from bad documents. Collects at most rules x steps rows."""
    bad_docs = labelled.where(f"NOT good AND array_min(steps) < {_THRESHOLD_STEPS}")
    rule_steps = (
        bad_docs.selectExpr(
            "array_position(steps, array_min(steps)) - 1", "array_min(steps)"
        )
        .distinct()
        .collect()
    )
    return {
        rule_index: array(
            *(lit(step) for index, step in rule_steps if index == rule_index)
        ).cast("array<int>")
        for rule_index in range(len(rules))
    }


def _count_rejections(
    labelled: DataFrame, candidate_steps: Mapping[int, Column]
) -> DataFrame:
    """Count rejections per stratum and candidate. Candidate c sets each rule to its largest candidate step <= c."""

    def first_rejecting_candidate(rule_index: int) -> Column:
        return array_min(
            F.filter(
                candidate_steps[rule_index],
                lambda step: step >= col("steps")[rule_index],
            )
        )

    candidate = array_min(
        array(*map(first_rejecting_candidate, candidate_steps))
    ).alias("candidate")
    counts = labelled.groupBy("stratum", candidate).agg(
        expr("count_if(good) good"), expr("count_if(NOT good) bad")
    )
    stratum_window = Window.partitionBy("stratum")
    cumulative_window = stratum_window.orderBy(asc_nulls_last("candidate"))
    return counts.select(
        "stratum",
        "candidate",
        F.sum("good").over(stratum_window).alias("n_good"),
        F.sum("bad").over(stratum_window).alias("n_bad"),
        F.sum("good").over(cumulative_window).alias("false_rejections"),
        F.sum("bad").over(cumulative_window).alias("bad_caught"),
    ).where("candidate IS NOT NULL")


def _build_cutoff_map(
    candidate: Column,
    candidate_steps: Mapping[int, Column],
    rules: Sequence[QualityRule],
) -> Column:
    def get_cutoff(rule_index: int) -> Column:
        last_step = array_max(
            F.filter(candidate_steps[rule_index], lambda step: step <= candidate)
        )
        return get(lit(rules[rule_index].ladder), last_step)

    cutoffs = map_from_arrays(
        lit([rule.name for rule in rules]), array(*map(get_cutoff, candidate_steps))
    )
    return map_filter(cutoffs, lambda _, value: value.isNotNull())
