"""Incrementally refresh the order fact table and the daily revenue mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tillbook.functions.dates import to_day
from tillbook.models.marts import daily_revenue
from tillbook.models.orders import order_fact, build_order_fact_batch, order_totals
from tillbook.operators.relational import upsert_by_key
from tillbook.schemas import ORDER_ITEMS, ORDERS
from tillbook.sources.folders import materialize, scratch_scope
from tillbook.sources.store import (
    TableStore,
    Transaction,
    by_month,
    get_partition_values,
)
from tillbook.sources.tables import scan_source

ORDER_FACT_TABLE = "fct_orders"
DAILY_REVENUE_TABLE = "mart_daily_revenue"

_HIGH_WATERMARK = "seen_through"


def refresh_order_marts(orders: DataFrame, lines: DataFrame, target: str) -> DataFrame:
    """Incrementally refresh the order fact table and daily revenue mart in ``target``, and return the mart.

    Both inputs must be append-only with increasing ids. The id high watermarks are committed with the tables,
    so reruns and restarts are idempotent. An order line may arrive before or after its order,
    and an order may have any date: the result always matches a full rebuild.
    """
    spark = orders.sparkSession
    store = TableStore(spark, target)
    inputs = {"order_id": orders, "order_item_id": lines}
    new_watermarks = {
        id_col: df.agg(F.max(id_col)).first()[0] for id_col, df in inputs.items()
    }
    watermarks = store.progress(_HIGH_WATERMARK)
    if watermarks != new_watermarks:
        with scratch_scope(spark), store.transaction() as txn:
            if watermarks is None:
                fact = txn.replace(
                    ORDER_FACT_TABLE,
                    order_fact(orders, order_totals(lines)),
                    by_month("order_date"),
                )
                txn.replace(DAILY_REVENUE_TABLE, daily_revenue(fact))
            else:
                _upsert_orders(
                    txn,
                    build_order_fact_batch(
                        _affected_orders(orders, lines, watermarks), lines
                    ),
                )
            txn.mark(_HIGH_WATERMARK, new_watermarks)
    return store.read(DAILY_REVENUE_TABLE)


def refresh_from_folder(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Refresh the order fact table and daily revenue mart in ``target`` from the orders and order lines in ``source``."""
    return refresh_order_marts(
        scan_source(spark, source, ORDERS.name),
        scan_source(spark, source, ORDER_ITEMS.name),
        target,
    )


def _affected_orders(
    orders: DataFrame, lines: DataFrame, watermarks: dict[str, int | None]
) -> DataFrame:
    """Return new orders, plus existing orders that have new order lines."""

    def is_new(id_col: str) -> Column:
        return (
            lit(True)
            if watermarks[id_col] is None
            else col(id_col) > watermarks[id_col]
        )

    ids_with_new_lines = (
        lines.where(is_new("order_item_id")).select("order_id").distinct()
    )
    updated_orders = orders.where(~is_new("order_id")).join(
        ids_with_new_lines, "order_id"
    )
    return materialize(orders.where(is_new("order_id")).unionByName(updated_orders))


def _upsert_orders(txn: Transaction, updates: DataFrame) -> None:
    """Upsert fact rows into their monthly partitions and recompute daily revenue for the affected days only."""
    updates = materialize(updates)
    affected_months = get_partition_values(updates, by_month("order_date"))
    merged = upsert_by_key(
        txn.read(ORDER_FACT_TABLE, affected_months), updates, ["order_id"]
    )
    txn.replace_partitions(
        ORDER_FACT_TABLE, merged, by_month("order_date"), affected_months
    )

    # The broadcast side has at most one row per calendar day.
    affected_days = updates.select(to_day("order_date").alias("day")).distinct()
    affected_day_orders = txn.read(ORDER_FACT_TABLE, affected_months).join(
        broadcast(affected_days), to_day("order_date") == col("day"), "left_semi"
    )
    recomputed_revenue = materialize(daily_revenue(affected_day_orders))
    txn.replace(
        DAILY_REVENUE_TABLE,
        upsert_by_key(
            txn.read(DAILY_REVENUE_TABLE), recomputed_revenue, ["order_date"]
        ),
    )
