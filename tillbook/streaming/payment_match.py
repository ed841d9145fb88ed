"""Match a stream of payments to a stream of orders, to show which orders were not paid in time.

Either side may arrive arbitrarily late, so a stream-stream join could never evict rows from its
state. Instead, the result table doubles as the state for orders, and a payment is buffered only until
its order arrives. Each batch upserts only the orders referenced by its events.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.money import MONEY_TYPE, money_or_zero
from tillbook.session import run_concurrently
from tillbook.sources.folders import materialize
from tillbook.sources.store import Transaction
from tillbook.streaming.runner import start_update_stream

ORDER_PAYMENTS = "order_payments"
WAITING_PAYMENTS = "waiting_payments"

# Payments with the same order and timestamp are buffered as one row, with their count and total amount.
_PAYMENT_KEY_COLUMNS = ["order_id", "paid_at"]


def match_payments(
    orders: DataFrame,
    payments: DataFrame,
    target: str,
    deadline: timedelta = timedelta(minutes=120),
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``order_payments`` in ``target`` from the order and payment streams.

    Each order has its timely payment totals and is flagged ``overdue`` if it has no timely payment.
    A payment is timely if it succeeded between the order time and that time plus ``deadline``, inclusive.
    """
    unpaid_orders = orders.selectExpr(
        "order_id",
        "order_date",
        "0L AS timely_payments",
        f"CAST(0 AS {MONEY_TYPE}) AS timely_amount_ngn",
        "CAST(NULL AS timestamp_ntz) AS first_paid_at",
        "true AS overdue",
    )
    successful = payments.where("status = 'successful' AND paid_at IS NOT NULL")
    payment_events = successful.selectExpr(
        *_PAYMENT_KEY_COLUMNS,
        "1L AS payments",
        f"CAST(amount AS {MONEY_TYPE}) AS amount",
    )

    def split_orders_and_payments(
        df: DataFrame, was_stored: bool
    ) -> tuple[DataFrame, DataFrame]:
        # Orders and payments are in separate files. A numeric filter allows file skipping; one on paid_at does not.
        payments_df = df.where("payments IS NOT NULL").select(
            *payment_events.columns, lit(was_stored).alias("was_stored")
        )
        return df.where("payments IS NULL").select(*unpaid_orders.columns), payments_df

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        known_orders, unmatched_payments = split_orders_and_payments(
            batch_df, was_stored=False
        )
        if ORDER_PAYMENTS in txn:
            # Run both lookups in one query so they share the scan and shuffle of the batch's order IDs.
            order_ids = batch_df.select("order_id").distinct()
            known_orders = txn.read(ORDER_PAYMENTS, matching=order_ids).unionByName(
                known_orders
            )
            unioned = known_orders.unionByName(
                txn.read(WAITING_PAYMENTS, matching=order_ids), allowMissingColumns=True
            )
            known_orders, buffered_payments = split_orders_and_payments(
                materialize(unioned), was_stored=True
            )
            unmatched_payments = buffered_payments.unionByName(unmatched_payments)
        classified = materialize(
            _classify_payments(unmatched_payments, known_orders, deadline),
            partition_by=["outcome", "was_stored"],
        )
        payments_to_buffer = classified.where("outcome = 'waiting'").select(
            *payment_events.columns
        )
        payments_to_evict = classified.where("was_stored AND outcome <> 'waiting'")
        run_concurrently(
            txn.spark,
            lambda: txn.upsert(
                ORDER_PAYMENTS,
                _apply_payments(known_orders, classified.where("outcome = 'timely'")),
                ["order_id"],
            ),
            lambda: txn.upsert(
                WAITING_PAYMENTS,
                payments_to_buffer,
                _PAYMENT_KEY_COLUMNS,
                removed=payments_to_evict,
            ),
        )

    return start_update_stream(
        unpaid_orders.unionByName(payment_events, allowMissingColumns=True),
        target,
        process_batch,
        interval,
    )


def _classify_payments(
    payments: DataFrame, orders: DataFrame, deadline: timedelta
) -> DataFrame:
    """Aggregate payments by order and timestamp and add an ``outcome``: timely, untimely or waiting (no order yet)."""
    totals = payments.groupBy(*_PAYMENT_KEY_COLUMNS).agg(
        F.sum("payments").alias("payments"),
        F.sum("amount").alias("amount"),
        F.max("was_stored").alias("was_stored"),
    )
    order_lookup = orders.select("order_id", "order_date", lit(True).alias("is_placed"))
    is_timely = col("paid_at").between(col("order_date"), col("order_date") + deadline)
    outcome = (
        when(is_timely, "timely")
        .when(col("is_placed"), "untimely")
        .otherwise("waiting")
    )
    return totals.join(order_lookup, "order_id", "left").select(
        *totals.columns, outcome.alias("outcome")
    )


def _apply_payments(orders: DataFrame, timely_payments: DataFrame) -> DataFrame:
    """Add timely payments to each order's totals and update ``first_paid_at`` and ``overdue``."""
    payment_totals = timely_payments.groupBy("order_id").agg(
        F.sum("payments").alias("payments"),
        F.sum("amount").alias("amount"),
        F.min("paid_at").alias("paid_at"),
    )
    payment_count = col("timely_payments") + zeroifnull("payments")
    return orders.join(payment_totals, "order_id", "left").select(
        "order_id",
        "order_date",
        payment_count.alias("timely_payments"),
        (col("timely_amount_ngn") + money_or_zero("amount")).alias("timely_amount_ngn"),
        least("first_paid_at", "paid_at").alias("first_paid_at"),
        (payment_count == 0).alias("overdue"),
    )
