"""Entry points for the file-based streaming jobs.

``landing`` is the folder where files for the streamed table arrive; ``source`` is a data folder
containing the static tables. Unless given a trigger ``interval``, a job stops after processing all
available data. Restarting it with the same ``target`` resumes where it left off.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.ingest.rates import HOME_CURRENCY
from tillbook.schemas import (
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RATE_RESPONSES,
    SHEET_RESPONSES,
)
from tillbook.sources.tables import scan_source
from tillbook.streaming.feeds import keep_rate_history, keep_spend_current
from tillbook.streaming.marts import (
    start_customer_segments_stream,
    start_daily_revenue_stream,
    start_product_performance_stream,
)
from tillbook.streaming.payment_match import match_payments
from tillbook.streaming.runner import read_landing


def stream_sheets(
    spark: SparkSession, landing: str, target: str, interval: str | None = None
) -> StreamingQuery:
    """Update the spend table as spreadsheet responses arrive, accepting corrections of any age."""
    return keep_spend_current(
        read_landing(spark, landing, SHEET_RESPONSES), target, interval
    )


def stream_rates(
    spark: SparkSession,
    landing: str,
    target: str,
    quote: str = HOME_CURRENCY,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each incoming provider response to the rate history exactly once."""
    return keep_rate_history(
        read_landing(spark, landing, RATE_RESPONSES), target, quote, interval
    )


def stream_revenue(
    spark: SparkSession,
    landing: str,
    source: str,
    target: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Update daily revenue as orders arrive, restating past days for late orders."""
    order_items_df = scan_source(spark, source, ORDER_ITEMS.name)
    return start_daily_revenue_stream(
        read_landing(spark, landing, ORDERS),
        order_items_df,
        target,
        interval,
        state_partitions,
    )


def stream_products(
    spark: SparkSession,
    landing: str,
    source: str,
    target: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Update each product's units, order count and sales value as order items arrive."""
    products_df = scan_source(spark, source, PRODUCTS.name)
    return start_product_performance_stream(
        read_landing(spark, landing, ORDER_ITEMS),
        products_df,
        target,
        interval,
        state_partitions,
    )


def stream_segments(
    spark: SparkSession,
    landing: str,
    source: str,
    target: str,
    as_of: date | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Update each buyer's order count, value, order timestamps and segment as orders arrive."""
    order_items_df = scan_source(spark, source, ORDER_ITEMS.name)
    return start_customer_segments_stream(
        read_landing(spark, landing, ORDERS), order_items_df, target, as_of, interval
    )


def stream_payments(
    spark: SparkSession,
    order_landing: str,
    payment_landing: str,
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Match payments to orders as both arrive, and flag orders that were not paid within two hours."""
    orders_df = read_landing(spark, order_landing, ORDERS)
    payments_df = read_landing(spark, payment_landing, PAYMENTS)
    return match_payments(orders_df, payments_df, target, interval=interval)
