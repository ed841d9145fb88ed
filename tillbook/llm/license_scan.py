"""Detect license text in documents using only built-in Spark functions.

Text is split into two-word shingles, ignoring case and punctuation. Short overlapping windows slide over each document,
and MinHash LSH retrieves candidate templates that have a similar window. Each candidate is then verified exactly:
enough of the template's shingles must be contained in the document span that it aligns with.
Document text is scanned once and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillbook.llm.columns import (
    join_null_safe,
    positions,
    extract_terms,
    text_or_empty,
    window_hashes,
)
from tillbook.llm.license_templates import TEMPLATES, LicenseTemplate
from tillbook.operators.relational import pushdown_barrier

SHINGLE_WORDS = 2
WINDOW, STRIDE = 6, 3

_MAX_HASHES = 128
_MAX_INDEX_ROWS = 20_000_000


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters: ``bands`` keys per window, each built from ``rows`` MinHash values."""

    rows: int
    bands: int

    def collision_probability(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def guaranteeing(cls, similarity: float, probability: float) -> LshBanding:
        """Return the most selective banding within the hash budget that reaches ``probability`` at ``similarity``."""

        def with_rows(rows: int) -> LshBanding:
            return cls(
                rows,
                math.ceil(
                    math.log1p(-probability)
                    / math.log1p(-(min(similarity, 0.99) ** rows))
                ),
            )

        banding = with_rows(1)
        while (
            candidate := with_rows(banding.rows + 1)
        ).rows * candidate.bands <= _MAX_HASHES:
            banding = candidate
        return banding


def min_window_similarity(n_shingles: int, containment: float) -> float:
    """Return a lower bound on the best Jaccard similarity between document and template windows, at any stride offset.
    Assumes the document contains the template with word substitutions that leave ``containment`` of its shingles intact.
    """
    max_changed = n_shingles - math.ceil(containment * n_shingles - 1e-9)
    overlap = min(WINDOW, n_shingles, (n_shingles + WINDOW - STRIDE + 1) // 2)
    n_disjoint_windows = max((n_shingles - STRIDE + 1) // WINDOW, 1)
    intersection_size = overlap - max_changed // n_disjoint_windows
    return intersection_size / (WINDOW + min(n_shingles, WINDOW) - intersection_size)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    containment: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Scan each (``doc_id``, ``text``) row for licenses and return (``doc_id``, ``licenses``, ``matches``).

    ``matches`` holds each matching template's ``license``, ``form``, best ``containment`` and ``near_word``, a word
    index within one window of the match. ``licenses`` holds the sorted distinct license identifiers. A template is
    retrieved with probability at least ``recall``; see :func:`min_window_similarity`. A match is dropped if another
    has a strict superset of its shingles and equal or higher containment, so "version 3" is not also reported as
    "version 2". Tied matches are all reported.

    Null or empty text has no matches. Rows with the same ID, including null, are treated as one document and each gets
    all of its matches. Other columns are ignored. Raises ``ValueError`` if the templates are too short to match or too
    large to broadcast.
    """
    if not (0.75 <= containment <= 1 and 0 < recall < 1):
        raise ValueError(
            "the containment must be from 0.75 to 1, and the recall between 0 and 1"
        )
    templates_df = _create_templates_df(docs.sparkSession, templates)
    lengths = [row.length for row in templates_df.select("length").collect()]
    if not min(lengths):
        raise ValueError(f"a template needs at least {SHINGLE_WORDS} words")
    banding = LshBanding.guaranteeing(
        min(min_window_similarity(n, containment) for n in lengths), recall
    )
    if sum(lengths) * banding.bands > _MAX_INDEX_ROWS:
        raise ValueError(
            "the templates are too large to broadcast; scan for them in several groups"
        )

    candidates_df = _band_keys(_with_shingles(docs, "doc_id"), STRIDE, banding).join(
        broadcast(_index(templates_df, banding)), "key"
    )
    matches_df = _verified(
        candidates_df.join(broadcast(templates_df.drop("shingles")), "template"),
        containment,
    )
    matches = coalesce("matches", array().cast(matches_df.schema["matches"].dataType))
    return join_null_safe(
        docs.select("doc_id"), matches_df.hint("rebalance"), ["doc_id"], "left"
    ).select(
        "doc_id",
        array_distinct(matches["license"]).alias("licenses"),
        matches.alias("matches"),
    )


def _with_shingles(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(
        *columns,
        pushdown_barrier(
            window_hashes(extract_terms(text_or_empty()), SHINGLE_WORDS)
        ).alias("shingles"),
    )


def _create_templates_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if not templates:
        raise ValueError("there are no templates")
    structs = array(
        *(
            struct(*map(lit, (template_id, *template)))
            for template_id, template in enumerate(templates)
        )
    )
    raw_df = spark.range(0, 1, 1, 1).select(
        inline(structs).alias("template", *LicenseTemplate._fields)
    )
    templates_df = _with_shingles(raw_df, "template", "license", "form")
    return templates_df.withColumns(
        {"length": size("shingles"), "wanted": array_distinct("shingles")}
    )


def _band_keys(shingles_df: DataFrame, stride: int, banding: LshBanding) -> DataFrame:
    """Return one row per window and band, with the window ``start`` and LSH ``key``. The last window may be short."""
    length = size("shingles")
    starts = positions(
        greatest(length - WINDOW + stride, least(length, lit(1))), stride
    )
    windows_df = shingles_df.withColumn("start", explode(starts))
    window_shingles = [
        col("shingles")[least(col("start") + offset, length - 1)]
        for offset in range(WINDOW)
    ]
    # Emit the shingles through a generator so they are evaluated once per window rather than once per band.
    shingle_cols = [f"member{offset}" for offset in range(WINDOW)]
    windows_df = windows_df.select(
        "*", inline(array(struct(*map(F.hash, window_shingles)))).alias(*shingle_cols)
    )

    seed_cols = [f"seed{row}" for row in range(banding.rows)]
    seeds_by_band = [
        struct(*(F.hash(lit(band), lit(seed)) for seed in seed_cols))
        for band in range(banding.bands)
    ]
    bands_df = windows_df.select("*", inline(array(*seeds_by_band)).alias(*seed_cols))
    minhashes = [
        least(*(F.hash(col(name).bitwiseXOR(col(seed))) for name in shingle_cols))
        for seed in seed_cols
    ]
    return bands_df.select(
        *shingles_df.columns, "start", xxhash64(*minhashes).alias("key")
    )


def _index(templates_df: DataFrame, banding: LshBanding) -> DataFrame:
    """Build the LSH index, with the first and last window offset for each band key and template."""
    keys_df = _band_keys(templates_df.select("template", "shingles"), 1, banding)
    return keys_df.groupBy("key", "template").agg(
        F.min("start").alias("first_place"), F.max("start").alias("last_place")
    )


def _verified(candidates_df: DataFrame, min_containment: float) -> DataFrame:
    """Verify candidates by exact containment and return ``matches`` for each document with at least one."""
    # Pad the span to allow for imperfect alignment and inserted words.
    margin = WINDOW + shiftright("length", 2)
    span_start = greatest(col("start") - col("last_place") - margin, lit(0))
    span_end = col("start") - col("first_place") + col("length") + margin
    matched_shingles = array_intersect(
        "wanted",
        F.slice("shingles", span_start + 1, greatest(span_end - span_start, lit(0))),
    )
    scored_df = candidates_df.withColumn(
        "contained", pushdown_barrier(matched_shingles)
    )
    scored_df = scored_df.withColumn("containment", size("contained") / size("wanted"))

    match = struct(
        "license", "form", "containment", col("start").alias("near_word"), "contained"
    )
    best_matches = scored_df.where(col("containment") >= min_containment).groupBy(
        "doc_id", "template"
    )
    best_matches = best_matches.agg(
        max_by(match, struct("containment", -col("start"), "contained")).alias("match")
    )
    return (
        best_matches.groupBy("doc_id")
        .agg(collect_list("match").alias("all"))
        .select("doc_id", _drop_subsumed_matches(col("all")))
    )


def _drop_subsumed_matches(matches: Column) -> Column:
    def subsumes(other: Column, match: Column) -> Column:
        has_more_shingles = size(other["contained"]) > size(match["contained"])
        is_superset = size(array_except(match["contained"], other["contained"])) == 0
        return (
            (other["containment"] >= match["containment"])
            & has_more_shingles
            & is_superset
        )

    maximal_matches = F.filter(
        matches, lambda match: ~exists(matches, lambda other: subsumes(other, match))
    )
    return sort_array(
        transform(maximal_matches, lambda match: match.dropFields("contained"))
    ).alias("matches")
