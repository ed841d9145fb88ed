"""Detect benchmark items in training documents, even when their passages are reordered or interleaved.

Tokens are lowercase runs of letters and digits. A **seed** is an n-gram of ``min_match`` tokens. A join on seeds finds
candidate (document, item) pairs with enough seeds in common, and only those are tiled (:mod:`tillbook.llm.tiling`).
Every tile consists of shared seeds, so the join never misses a pair that tiling would report.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    flatten,
    inline,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tillbook.llm.columns import (
    broadcast_if_small,
    join_null_safe,
    extract_terms,
    text_or_empty,
    window_hashes,
)
from tillbook.llm.tasks import Columns, map_partitions
from tillbook.llm.tiling import Tile, Tiler
from tillbook.operators.relational import pushdown_barrier, join_skewed_summary
from tillbook.sources.folders import materialize, materialize_result

OVERLAPS_SCHEMA = """
    doc_id bigint, item_id bigint, item_tokens int, covered_tokens int,
    tiles array<struct<item_start: int, text_start: int, length: int>>
"""


@dataclass(frozen=True)
class LeakConfig:
    """Thresholds for detecting benchmark leakage.

    An item has leaked into a document if tiles of at least ``min_match`` tokens cover at least ``percent`` percent of
    the item. Regardless of its length, it has also leaked if a single tile has at least ``min_passage`` tokens that
    are not boilerplate. Seeds found in more than ``crowd`` items, such as a common instruction, are treated as
    boilerplate and count only towards ``percent``.

    A seed index of at most ``most_broadcast_seeds`` rows is broadcast to avoid shuffling the corpus. This does not
    affect the results.
    """

    min_match: int = 4
    percent: int = 50
    crowd: int = 8
    most_broadcast_seeds: int = 2_000_000
    min_passage: int = 8

    def __post_init__(self) -> None:
        if min(self.min_match, self.min_passage) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a match needs at least one token, and the coverage must be above 0 and at most 100"
            )


def find_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Find benchmark items (``item_id``, ``text``) that have leaked into documents (``doc_id``, ``text``).

    The result has the columns of :data:`OVERLAPS_SCHEMA` plus ``coverage``.

    Items with identical tokens are deduplicated, keeping the smallest id. Null text has no tokens, and documents or
    items with fewer than ``min_match`` tokens never match. Duplicate documents produce duplicate rows, a null id is
    treated like any other id, and other columns are ignored.
    """

    def verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            overlaps = []
            for doc_id, tokens, items in zip(*batch.columns):
                tiler = Tiler(tokens.as_py().split(" "), config.min_match)
                for item in items.as_py():
                    item_tokens = item["tokens"].split(" ")
                    tiles = tiler.tiles(item_tokens)
                    n_covered = sum(tile.length for tile in tiles)
                    passage_length = _longest_passage(tiles, set(item["stock"]))
                    if (
                        100 * n_covered >= config.percent * len(item_tokens)
                        or passage_length >= config.min_passage
                    ):
                        overlaps.append(
                            (
                                doc_id.as_py(),
                                item["item_id"],
                                len(item_tokens),
                                n_covered,
                                sorted(tiles),
                            )
                        )
            if overlaps:
                yield dict(
                    zip(
                        ("doc_id", "item_id", "item_tokens", "covered_tokens", "tiles"),
                        zip(*overlaps),
                    )
                )

    def compute_overlaps() -> DataFrame:
        texts_df = docs_df.select(col("doc_id").cast("bigint"), "text")
        items_df = _with_seeds(_deduplicate_items(benchmark_df, config), config)
        candidates_by_doc = (
            _find_candidates(texts_df, _build_seed_index(items_df, config), config)
            .join(items_df, "item")
            .groupBy("doc_id")
        )
        candidate_items = collect_list(
            struct("item_id", array_join("tokens", " ").alias("tokens"), "stock")
        )
        item_bytes_sql = "aggregate(items, 0L, (total, item) -> total + octet_length(item.tokens) + 4 * size(item.stock))"
        candidates_by_doc = broadcast_if_small(
            materialize(candidates_by_doc.agg(candidate_items.alias("items"))),
            item_bytes_sql,
        )
        candidate_docs_df = join_null_safe(
            texts_df, candidates_by_doc, ["doc_id"], "inner"
        )
        candidate_docs_df = candidate_docs_df.select(
            "doc_id",
            array_join(extract_terms(text_or_empty()), " ").alias("tokens"),
            "items",
        )
        return map_partitions(
            candidate_docs_df, verify_candidates, OVERLAPS_SCHEMA
        ).withColumn("coverage", expr("covered_tokens / item_tokens"))

    return materialize_result(docs_df.sparkSession, compute_overlaps)


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, leaked item count (``n_items``) and highest-coverage item.

    That item's ``item_id`` and ``coverage`` are null for clean documents, and ties are broken by the smallest id. Rows
    with the same ``doc_id`` get the same result. See :func:`find_overlaps` for edge cases.
    """
    top_match = F.min(
        struct((-col("coverage")).alias("rank"), "item_id", "coverage")
    ).alias("worst")
    leaks_by_doc = find_overlaps(docs_df, benchmark_df, config).groupBy("doc_id")
    leaks_by_doc = leaks_by_doc.agg(
        count_distinct(struct("item_id")).alias("n_items"), top_match
    )
    return join_null_safe(
        docs_df.select("doc_id"), leaks_by_doc.hint("rebalance"), ["doc_id"], "left"
    ).selectExpr(
        "doc_id",
        "worst IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "worst.item_id",
        "worst.coverage",
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, preserving all columns."""
    contaminated_ids_df = broadcast_if_small(
        find_overlaps(docs_df, benchmark_df, config).select("doc_id")
    )
    return join_null_safe(docs_df, contaminated_ids_df, ["doc_id"], "left_anti")


def _longest_passage(tiles: list[Tile], boilerplate_positions: set[int]) -> int:
    """Return the maximum number of non-boilerplate tokens in any single tile."""
    return max(
        (
            len(set(range(start, start + length)) - boilerplate_positions)
            for start, _, length in tiles
        ),
        default=0,
    )


def _deduplicate_items(benchmark_df: DataFrame, config: LeakConfig) -> DataFrame:
    tokenised_df = benchmark_df.select(
        col("item_id").cast("bigint"),
        pushdown_barrier(extract_terms(text_or_empty())).alias("tokens"),
    )
    items_df = (
        tokenised_df.where(size("tokens") >= config.min_match)
        .groupBy("tokens")
        .agg(F.min("item_id").alias("item_id"))
    )
    return materialize(items_df.withColumn("item", monotonically_increasing_id()))


def _covered_positions(starts: Column, config: LeakConfig) -> Column:
    """Return the distinct token positions covered by the seeds that begin at ``starts``."""
    return array_distinct(
        flatten(
            transform(
                starts, lambda start: sequence(start, start + config.min_match - 1)
            )
        )
    )


def _with_seeds(items_df: DataFrame, config: LeakConfig) -> DataFrame:
    """Add each item's ``seeds`` and the token positions covered by its boilerplate seeds (``stock``)."""
    seeds_df = items_df.select(
        "item",
        posexplode(window_hashes(col("tokens"), config.min_match)).alias(
            "start", "seed"
        ),
    )
    boilerplate_flags_df = seeds_df.groupBy("seed").agg(
        (count_distinct("item") > config.crowd).alias("crowded")
    )
    item_seeds_df = (
        join_skewed_summary(seeds_df, boilerplate_flags_df, "seed")
        .groupBy("item")
        .agg(
            collect_list(struct("seed", "start", "crowded")).alias("seeds"),
            _covered_positions(
                collect_list(when(col("crowded"), col("start"))), config
            ).alias("stock"),
        )
    )
    return materialize(items_df.join(item_seeds_df, "item"))


def _build_seed_index(items_df: DataFrame, config: LeakConfig) -> DataFrame:
    """Build the (``seed``, ``item``, ``start``) index, with the number of tokens that matches must cover (``needed``).

    If an item's boilerplate seeds cannot reach the coverage threshold on their own, they are excluded and assumed to
    match. Passage tokens are always covered by the remaining seeds, so ``needed`` is capped at ``min_passage``.
    """
    required_tokens = expr(f"(size(tokens) * {config.percent} + 99) div 100").alias(
        "needed"
    )
    thresholds_df = items_df.select("*", required_tokens).selectExpr(
        "*", "if(size(stock) < needed, size(stock), 0) AS presumed"
    )
    indexed_seeds_df = thresholds_df.select(
        "item", "needed", "presumed", inline("seeds")
    ).where("NOT crowded OR presumed = 0")
    remaining_tokens_sql = f"least(needed - presumed, {config.min_passage}) AS needed"
    return materialize(
        indexed_seeds_df.selectExpr("seed", "item", "start", remaining_tokens_sql)
    )


def _find_candidates(
    texts_df: DataFrame, seed_index_df: DataFrame, config: LeakConfig
) -> DataFrame:
    """Return the (``doc_id``, ``item``) pairs whose shared seeds cover at least ``needed`` tokens of the item."""
    if seed_index_df.count() <= config.most_broadcast_seeds:
        seed_index_df = broadcast(seed_index_df)
    doc_seeds = array_distinct(
        window_hashes(extract_terms(text_or_empty()), config.min_match)
    )
    matches_df = texts_df.select("doc_id", explode(doc_seeds).alias("seed")).join(
        seed_index_df, "seed"
    )
    pairs_df = matches_df.groupBy("doc_id", "item", "needed").agg(
        collect_set("start").alias("starts")
    )
    return pairs_df.where(
        size(_covered_positions(col("starts"), config)) >= col("needed")
    ).select("doc_id", "item")
