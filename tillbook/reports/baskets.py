"""Market basket analysis. A basket is the set of products in one order; baskets of all sizes are included."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    size,
)

from tillbook.operators.components import connected_components
from tillbook.operators.itemsets import frequent_itemsets, frequent_pairs
from tillbook.operators.relational import join_skewed_summary
from tillbook.sources.folders import materialize


def _select_basket_items(order_items: DataFrame) -> DataFrame:
    return order_items.select(
        col("order_id").alias("basket"), col("product_id").alias("item")
    )


def product_pairs(order_items: DataFrame, min_orders: int) -> DataFrame:
    """Find pairs ``product_a`` < ``product_b`` sharing at least ``min_orders`` orders, with per-product order counts."""
    pairs = frequent_pairs(_select_basket_items(order_items), min_orders)
    pair_counts = pairs.select(
        "item", "partner", "baskets", "item_baskets", "partner_baskets"
    )
    return pair_counts.toDF(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b"
    )


def pair_affinity(order_items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return frequent product pairs with their lift and the confidence in each direction."""
    basket_count = order_items.select(count_distinct("order_id")).scalar()
    pair_orders, orders_a, orders_b = (
        col(name).cast("double") for name in ("orders_together", "orders_a", "orders_b")
    )
    return product_pairs(order_items, min_orders).withColumns(
        {
            "confidence_a_to_b": pair_orders / orders_a,
            "confidence_b_to_a": pair_orders / orders_b,
            "lift": pair_orders * basket_count / (orders_a * orders_b),
        }
    )


def affinity_groups(
    order_items: DataFrame,
    products: DataFrame,
    min_orders: int = 3,
    min_jaccard: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Group the product catalog into connected components of the co-purchase graph.

    Two products have an edge if they share at least ``min_orders`` orders and their Jaccard similarity
    (shared orders divided by orders containing either product) is at least ``min_jaccard``.
    """
    union_size = expr("orders_a + orders_b - orders_together")
    edges = product_pairs(order_items, min_orders).where(
        col("orders_together") >= union_size * min_jaccard
    )
    # Unknown products do not affect counts for known ones, so drop them after aggregation, when the data is small.
    for endpoint in ("product_a", "product_b"):
        edges = edges.join(products.select(col("product_id").alias(endpoint)), endpoint)
    edges = materialize(edges.select("product_a", "product_b"))

    components = connected_components(edges, "product_a", "product_b").toDF(
        "product_id", "group_id"
    )
    # Add 1 for the smallest product id in each group, which has no row in components.
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    degrees = (
        edges.selectExpr("explode(array(product_a, product_b)) AS product_id")
        .groupBy("product_id")
        .count()
    )
    assignments = products.join(components, "product_id", "left").join(
        degrees, "product_id", "left"
    )
    assignments = assignments.withColumn("group_id", coalesce("group_id", "product_id"))
    return join_skewed_summary(assignments, group_sizes, "group_id", "left").selectExpr(
        "product_id",
        "group_id",
        "coalesce(group_size, 1) AS group_size",
        "zeroifnull(count) AS links",
    )


def bundles(
    order_items: DataFrame, min_orders: int = 10, max_size: int = 5
) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` products that appear together in at least ``min_orders`` orders."""
    return frequent_itemsets(
        _select_basket_items(order_items), min_orders, max_size
    ).select(
        array_join(col("items").cast("array<string>"), ",").alias("bundle"),
        size("items").alias("bundle_size"),
        col("baskets").alias("number_of_orders"),
    )
