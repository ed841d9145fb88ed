"""Exact frequent itemset mining that avoids a full self-join of wide baskets.

The input has (``basket``, ``item``) rows. Infrequent items are pruned first, since they cannot be in
a frequent itemset. A narrow basket then produces a bounded number of pairs per row. Wide baskets use
prefix filtering (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins", 2006): two
items that share n baskets still co-occur if each skips its n - 1 widest. Skipped baskets are then probed
only for candidate pairs found elsewhere, which keeps counts exact without a cost quadratic in their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    xxhash64,
)

from tillbook.operators.relational import join_skewed_summary, union_all
from tillbook.sources.folders import materialize

# Baskets with more frequent items than this are treated as wide. Affects performance only, not results.
WIDE_BASKET = 32
# The remaining items of a wide basket are joined in tiles of about this many partners, spread across tasks.
_TILE = 256


def frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the pairs ``item`` < ``partner`` that co-occur in at least ``min_baskets`` baskets.

    ``baskets`` is the pair's support count; ``item_baskets`` and ``partner_baskets`` are those of its two items.
    """
    frequent_rows, support = _frequent_items(basket_items, min_baskets)
    pairs = _filter_by_support(
        _candidate_cooccurrences(frequent_rows, [], min_baskets),
        ["item", "partner"],
        min_baskets,
    )
    with_item_support = pairs.join(support.toDF("item", "item_baskets"), "item")
    return with_item_support.join(support.toDF("partner", "partner_baskets"), "partner")


def frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return the itemsets of size 2 to ``max_size`` that occur in at least ``min_baskets`` baskets.

    ``items`` is sorted ascending and ``baskets`` is the support count. Itemsets grow by one item per pass:
    two frequent itemsets that differ only in their last item are counted as an item pair within the
    baskets that contain their common prefix.
    """
    if max_size < 2:
        raise ValueError("a set has at least two items")
    frequent_rows, _ = _frequent_items(basket_items, min_baskets)
    prefix_cols: list[str] = []
    itemset_dfs = []
    for size in range(2, max_size + 1):
        cooccurrences = _candidate_cooccurrences(
            frequent_rows, prefix_cols, min_baskets
        )
        itemset_cols = [*prefix_cols, "item", "partner"]
        pairs = materialize(
            _filter_by_support(cooccurrences, itemset_cols, min_baskets)
        )
        itemset_dfs.append(pairs.select(array(*itemset_cols).alias("items"), "baskets"))
        if size == max_size or pairs.isEmpty():
            break
        prefix_cols = [*prefix_cols, f"stem_{len(prefix_cols)}"]
        extended = cooccurrences.join(pairs, itemset_cols, "left_semi").select(
            *itemset_cols, "basket"
        )
        frequent_rows = materialize(extended.toDF(*prefix_cols, "item", "basket"))
    return union_all(itemset_dfs)


def _filter_by_support(
    occurrences: DataFrame, itemset_cols: list[str], min_baskets: int
) -> DataFrame:
    return (
        occurrences.groupBy(*itemset_cols)
        .agg(count("*").alias("baskets"))
        .where(col("baskets") >= min_baskets)
    )


def _frequent_items(
    basket_items: DataFrame, min_baskets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated (``basket``, ``item``) rows of frequent items, and each such item's support count."""
    if min_baskets < 1:
        raise ValueError("min_baskets must be at least 1")
    deduplicated = materialize(basket_items.select("basket", "item").distinct())
    support = materialize(_filter_by_support(deduplicated, ["item"], min_baskets))
    return deduplicated.join(support, "item", "left_semi"), support


def _candidate_cooccurrences(
    basket_items: DataFrame, prefix_cols: list[str], min_baskets: int
) -> DataFrame:
    """Return (``item``, ``partner``, ``basket``) rows per itemset prefix, covering every basket of every frequent pair."""
    basket_keys = [*prefix_cols, "basket"]
    widths = basket_items.groupBy(*basket_keys).agg(count("*").alias("width"))
    wide_baskets = materialize(widths.where(col("width") > WIDE_BASKET))
    if wide_baskets.isEmpty():
        return _generate_pairs(basket_items, basket_items, basket_keys)

    narrow_rows = basket_items.join(wide_baskets, basket_keys, "left_anti")
    wide_rows = materialize(basket_items.join(wide_baskets, basket_keys))
    # Spark applies the row_number limit within each task before the shuffle, so popular items do not cause skew.
    widest_first = Window.partitionBy(*prefix_cols, "item").orderBy(
        desc("width"), "basket"
    )
    skipped = wide_rows.withColumn("place", row_number().over(widest_first)).where(
        col("place") < min_baskets
    )
    remaining = join_skewed_summary(
        wide_rows, skipped, [*basket_keys, "item"], "left_anti"
    )
    cooccurrences = materialize(
        _generate_pairs(narrow_rows, narrow_rows, basket_keys).unionByName(
            _generate_tiled_pairs(remaining, basket_keys)
        )
    )
    return cooccurrences.unionByName(
        _recover_skipped_cooccurrences(
            cooccurrences, skipped, wide_rows, prefix_cols, min_baskets
        )
    )


def _generate_pairs(
    items: DataFrame, partners: DataFrame, keys: list[str]
) -> DataFrame:
    partners = partners.select(*keys, col("item").alias("partner"))
    return items.select(*keys, "item").join(partners, keys).where("item < partner")


def _generate_tiled_pairs(basket_items: DataFrame, basket_keys: list[str]) -> DataFrame:
    num_tiles = ceil(col("width") / _TILE)
    items = basket_items.withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
    partners = basket_items.withColumn("tile", pmod(xxhash64("item"), num_tiles))
    return _generate_pairs(items, partners, [*basket_keys, "tile"]).drop("tile")


def _recover_skipped_cooccurrences(
    cooccurrences: DataFrame,
    skipped: DataFrame,
    wide_rows: DataFrame,
    prefix_cols: list[str],
    min_baskets: int,
) -> DataFrame:
    """For each candidate pair, return the baskets that contain both items but were skipped for at least one."""
    # Each item skips fewer than min_baskets baskets, so the collected lists are bounded.
    skipped_baskets = skipped.groupBy(*prefix_cols, "item").agg(
        sort_array(collect_list("basket")).alias("item_skips")
    )
    with_skips = join_skewed_summary(
        cooccurrences, skipped_baskets, [*prefix_cols, "item"]
    )
    with_skips = join_skewed_summary(
        with_skips,
        skipped_baskets.toDF(*prefix_cols, "partner", "partner_skips"),
        [*prefix_cols, "partner"],
    )
    candidates = with_skips.groupBy(
        *prefix_cols, "item", "partner", "item_skips", "partner_skips"
    ).count()
    can_meet_support = (
        expr("count + least(size(item_skips), size(partner_skips))") >= min_baskets
    )
    probes = candidates.where(can_meet_support).select(
        *prefix_cols,
        "item",
        "partner",
        explode(array_union("item_skips", "partner_skips")).alias("basket"),
    )
    item_matches = probes.join(wide_rows, [*prefix_cols, "basket", "item"], "left_semi")
    return item_matches.join(
        wide_rows.withColumnRenamed("item", "partner"),
        [*prefix_cols, "basket", "partner"],
        "left_semi",
    )
