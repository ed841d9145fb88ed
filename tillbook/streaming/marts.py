"""Streaming versions of the revenue, product and customer marts.

Spark's state store tracks the keys needed for exact distinct counts: customers per day and orders
per product. Order totals are computed per micro-batch, because a stream-static join would
re-aggregate all order lines for every batch.
"""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import to_day
from tillbook.functions.money import line_total
from tillbook.models.marts import (
    aggregate_customer_orders,
    days_since,
    assign_segment,
    with_sales,
)
from tillbook.models.orders import build_order_fact_batch
from tillbook.sources.folders import materialize
from tillbook.sources.store import Transaction
from tillbook.streaming.runner import start_update_stream

DAILY_REVENUE = "daily_revenue"
PRODUCT_PERFORMANCE = "product_performance"
CUSTOMER_SEGMENTS = "customer_segments"

_SEGMENTED_ON = "segmented_on"


def _with_running_counts(events: DataFrame, keys: list[str]) -> DataFrame:
    """Union the stream with a running event count (``so_far``), one row per key in each micro-batch.

    A streaming aggregation is partially aggregated before the shuffle, whereas streaming deduplication
    would send every event of a hot key to one task.
    """
    return events.unionByName(
        events.groupBy(*keys).agg(count("*").alias("so_far")), allowMissingColumns=True
    )


def _split_events_and_new_keys(
    batch_df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch from ``_with_running_counts`` into its events and its first-seen keys.

    A key is new if its event count in this batch equals its running count.
    """
    flagged_keys = batch_df.groupBy(*keys).agg(
        expr("count_if(so_far IS NULL) = max(so_far) AS is_new")
    )
    return batch_df.where("so_far IS NULL"), flagged_keys.where("is_new")


def _union_and_sum(*dfs: DataFrame, keys: list[str]) -> DataFrame:
    """Union the DataFrames by name, allowing missing columns, and sum every non-key column by ``keys``."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return unioned.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in unioned.columns if name not in keys)
    )


def start_daily_revenue_stream(
    orders: DataFrame,
    lines: DataFrame,
    target: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that incrementally aggregates streaming orders into ``daily_revenue`` in ``target``.

    Order totals come from the static ``lines``. A late-arriving order updates the row for its order date.
    """
    customer_day_keys = ["day", "customer_id"]

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_orders, new_customer_days = _split_events_and_new_keys(
            batch_df, customer_day_keys
        )
        sales = build_order_fact_batch(batch_orders, lines).selectExpr(
            "date(order_date) AS order_date",
            "1 AS total_orders",
            "0 AS unique_customers",
            "order_total_ngn AS order_value_ngn",
            "total_items",
        )
        customer_counts = new_customer_days.selectExpr(
            "day AS order_date", "1 AS unique_customers"
        )
        # The table has only one row per day, so overwrite it in full.
        existing = [txn.read(DAILY_REVENUE)] if DAILY_REVENUE in txn else []
        txn.replace(
            DAILY_REVENUE,
            _union_and_sum(sales, customer_counts, *existing, keys=["order_date"]),
        )

    orders_with_counts = _with_running_counts(
        orders.withColumn("day", to_day("order_date")), customer_day_keys
    )
    return start_update_stream(
        orders_with_counts, target, process_batch, interval, state_partitions
    )


def start_product_performance_stream(
    lines: DataFrame,
    products: DataFrame,
    target: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep ``product_performance`` in ``target`` current with a stream of order lines.

    The first batch stores every one of the static ``products``; later ones write only those that sold.
    """
    catalog = products.select("product_id", "category")
    product_order_keys = ["product_id", "order_id"]

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_lines, new_keys = _split_events_and_new_keys(batch_df, product_order_keys)
        line_sales = batch_lines.select(
            "product_id",
            col("quantity").alias("unit_sold"),
            line_total().alias("sales_value_ngn"),
        )
        sales = _union_and_sum(
            line_sales,
            new_keys.selectExpr("product_id", "1 AS number_of_orders"),
            keys=["product_id"],
        )
        if PRODUCT_PERFORMANCE in txn:
            sales = materialize(sales)
            existing = txn.read(
                PRODUCT_PERFORMANCE, matching=sales.select("product_id")
            ).drop("category")
            updates = catalog.join(
                _union_and_sum(existing, sales, keys=["product_id"]), "product_id"
            )
        else:
            updates = with_sales(catalog, sales)
        txn.upsert(PRODUCT_PERFORMANCE, updates, ["product_id"])

    return start_update_stream(
        _with_running_counts(lines.drop("order_item_id"), product_order_keys),
        target,
        process_batch,
        interval,
        state_partitions,
    )


def start_customer_segments_stream(
    orders: DataFrame,
    lines: DataFrame,
    target: str,
    as_of: date | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``customer_segments`` in ``target`` from a stream of orders.

    Order totals come from the static ``lines``. Each batch upserts only the customers it contains.
    Recency is measured at ``as_of``, which defaults to each batch's UTC processing date. The first batch
    after that date changes also upserts customers whose segment changed due to recency alone.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        reference_date = as_of or datetime.now(UTC).date()
        segment = assign_segment(
            days_since("last_order_date", reference_date), col("frequency")
        )
        customer_metrics = materialize(
            aggregate_customer_orders(build_order_fact_batch(batch_df, lines))
        )
        if CUSTOMER_SEGMENTS in txn:
            existing = txn.read(
                CUSTOMER_SEGMENTS, matching=customer_metrics.select("customer_id")
            )
            if txn.progress(_SEGMENTED_ON) != reference_date.isoformat():
                is_stale = col("customer_segment") != segment
                existing = existing.where(~is_stale).unionByName(
                    txn.read(CUSTOMER_SEGMENTS).where(is_stale)
                )
            customer_metrics = customer_metrics.unionByName(
                existing.drop("customer_segment")
            )
        updates = customer_metrics.groupBy("customer_id").agg(
            F.sum("frequency").alias("frequency"),
            F.sum("monetary_value_ngn").alias("monetary_value_ngn"),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
        )
        txn.upsert(
            CUSTOMER_SEGMENTS,
            updates.withColumn("customer_segment", segment),
            ["customer_id"],
        )
        txn.mark(_SEGMENTED_ON, reference_date.isoformat())

    return start_update_stream(orders, target, process_batch, interval)
