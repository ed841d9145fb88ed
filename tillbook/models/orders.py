"""Intermediate order models and the order fact table, built from order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tillbook.functions.money import MONEY_TYPE

# The two intermediate models are defined in SQL because persistent views require the query text.
ENRICHED_LINES_TEMPLATE = f"""
    SELECT order_item_id, order_id, product_id, product_name, quantity, unit_price,
           CAST(quantity * unit_price AS {MONEY_TYPE}) AS item_total_ngn
    FROM {{stg_order_items}} LEFT JOIN (SELECT product_id, product_name FROM {{stg_products}}) USING (product_id)
"""
ORDER_TOTALS_TEMPLATE = f"""
    SELECT order_id, CAST(sum(quantity * unit_price) AS {MONEY_TYPE}) AS order_total_ngn, sum(quantity) AS total_items,
           count(DISTINCT product_id) AS distinct_products
    FROM {{stg_order_items}} GROUP BY order_id
"""


def enrich_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the line total and product name to each order line. The name is null for unknown products.

    There is no join hint because the catalog grows: Spark can broadcast it while it is small, and
    split skewed partitions for best-selling products once it is too large to broadcast.
    """
    return lines.sparkSession.sql(
        ENRICHED_LINES_TEMPLATE, stg_order_items=lines, stg_products=products
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Compute total value, units and distinct product count for each order with lines.

    Uses unenriched lines because Spark would still execute the join in :func:`enrich_lines`, even
    though the totals do not need the product name.
    """
    return lines.sparkSession.sql(ORDER_TOTALS_TEMPLATE, stg_order_items=lines)


def order_fact(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Join each order to its totals, regardless of status. Orders without lines get zeros."""
    measures = (
        zeroifnull(column).alias(column)
        for column in totals.columns
        if column != "order_id"
    )
    return orders.join(totals, "order_id", "left").select(
        "order_id", "customer_id", "order_date", "status", *measures
    )


def build_order_fact_batch(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Build fact rows for a batch of orders, aggregating only that batch's lines.

    The filter on the batch's id range is pushed down to the scan, so row groups of older lines are skipped.
    """
    min_id, max_id = orders.agg(F.min("order_id"), F.max("order_id")).first()
    batch_lines = lines.where(col("order_id").between(min_id, max_id)).join(
        orders, "order_id", "left_semi"
    )
    # Without the rebalance, Spark would avoid a shuffle for the aggregation and leave a very large order in one task.
    return order_fact(orders, order_totals(batch_lines.hint("rebalance")))
