"""Derive values missing from the source data: defaults, emails, unit prices and payments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    get,
    lit,
    pmod,
    replace,
    timestamp_add,
    when,
    xxhash64,
)

from tillbook.functions.text import lower_case
from tillbook.models.orders import order_fact, order_totals
from tillbook.schemas import (
    LOAD_TIME,
    ORDER_ITEMS,
    PAYMENT_METHODS,
    SETTLED_ORDER_STATUSES,
    Field,
    Table,
)

PLACEHOLDER_DOMAIN = "example.com"

# A generated payment either succeeds after a delay in this range (minutes from the order) or gets an unpaid status.
_MIN_PAYMENT_DELAY, _MAX_PAYMENT_DELAY = 2, 120
_UNPAID_STATUSES = ("pending", "failed")


def default_value(field: Field, load_time: datetime | None = None) -> Column:
    """Return the field's declared default, or null if it has none. ``load_time`` defaults to the current timestamp."""
    if field.default is LOAD_TIME:
        return lit(load_time) if load_time else current_timestamp()
    return lit(field.default).cast(field.type)


def with_defaults(
    df: DataFrame, table: Table, load_time: datetime | None = None
) -> DataFrame:
    """Conform ``df`` to the table schema, adding missing columns with their defaults. Existing nulls are preserved."""
    missing_fields = [field for field in table.fields if field.name not in df.columns]
    if missing_required := [
        field.name
        for field in missing_fields
        if field.required and field.default is None
    ]:
        raise ValueError(
            f"{table.name} has no default for {', '.join(missing_required)}"
        )
    return df.withColumns(
        {field.name: default_value(field, load_time) for field in missing_fields}
    ).select(*table.columns)


def count_default_usage(
    df: DataFrame, field: Field, load_time: datetime | None = None
) -> DataFrame:
    """Return one row with the total row count and the counts of default and null values in ``field``."""
    return df.withColumn("_default", default_value(field, load_time)).selectExpr(
        "count(*) AS row_count",
        f"count_if({field.name} = _default) AS default_rows",
        f"count_if({field.name} IS NULL) AS null_rows",
    )


def placeholder_email(domain: str = PLACEHOLDER_DOMAIN) -> Column:
    """Build an email address from the customer's lowercased name (spaces replaced with dots) and ID."""
    name = replace(lower_case("full_name"), lit(" "), lit("."))
    return concat(name, col("customer_id").cast("string"), lit(f"@{domain}"))


def with_unit_price(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Set each order line's ``unit_price`` to the current catalog price. Lines with no matching product are dropped."""
    prices = products.select("product_id", col("price").alias("unit_price"))
    return (
        order_items.drop("unit_price")
        .join(prices, "product_id")
        .select(*ORDER_ITEMS.columns)
    )


def generate_payments(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Generate one payment per order for its total, marked successful if the order is paid, shipped or delivered.

    The method, delay and unpaid status are not in the source data. They are chosen by hashing the order ID,
    so the output is deterministic across reruns and task retries.
    """
    is_settled = col("status").isin(*SETTLED_ORDER_STATUSES)
    delay_minutes = (
        _hash_bucket("delay", _MAX_PAYMENT_DELAY - _MIN_PAYMENT_DELAY + 1)
        + _MIN_PAYMENT_DELAY
    )
    return order_fact(orders, order_totals(order_items)).select(
        col("order_id").alias("payment_id"),
        "order_id",
        _choose_by_hash("method", PAYMENT_METHODS).alias("method"),
        col("order_total_ngn").alias("amount"),
        when(is_settled, "successful")
        .otherwise(_choose_by_hash("status", _UNPAID_STATUSES))
        .alias("status"),
        when(is_settled, timestamp_add("MINUTE", delay_minutes, "order_date")).alias(
            "paid_at"
        ),
    )


def _hash_bucket(salt: str, num_buckets: int) -> Column:
    return pmod(xxhash64("order_id", lit(salt)), num_buckets).cast("int")


def _choose_by_hash(salt: str, choices: Sequence[str]) -> Column:
    return get(lit(list(choices)), _hash_bucket(salt, len(choices)))
