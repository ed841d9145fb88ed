"""Mart models. Orders of every status are included; filter the inputs to apply a different revenue definition.

Each mart aggregates before joining, so a hot customer or product key is reduced to one row and cannot skew the join.
"""

from __future__ import annotations

from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    current_date,
    datediff,
    lag,
    lit,
    when,
    zeroifnull,
)

from tillbook.functions.dates import to_day, month_start
from tillbook.functions.money import (
    MONEY_TYPE,
    line_total,
    safe_mean,
    money_or_zero,
    percent_change,
    percentage,
    rounded_ratio,
)

# (segment label, max days since the last order, min order count). The first matching rule applies.
SEGMENT_RULES = (
    ("Frequency Recent Customer", 30, 5),
    ("Repeat Customer", 90, 2),
    ("Needs Attention", 90, 1),
)
LAPSED_SEGMENT = "other"
NON_BUYER_SEGMENT = "No Orders"


def assign_segment(recency_days: Column, frequency: Column) -> Column:
    """Assign a buyer's segment from recency and frequency. Monetary value is not used."""
    segment = lit(LAPSED_SEGMENT)
    for label, max_days, min_orders in reversed(SEGMENT_RULES):
        segment = when(
            (recency_days <= max_days) & (frequency >= min_orders), label
        ).otherwise(segment)
    return segment


def days_since(column: str, as_of: date | None) -> Column:
    """Return the calendar days from ``column`` to ``as_of`` (default: today), negative for later dates."""
    return datediff(lit(as_of) if as_of else current_date(), to_day(column))


def aggregate_customer_orders(fact: DataFrame) -> DataFrame:
    """Compute order count, total value, and first and last order time for each customer id with orders."""
    return fact.groupBy("customer_id").agg(
        count("*").alias("frequency"),
        F.sum("order_total_ngn").alias("monetary_value_ngn"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_360(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Return each customer with lifetime metrics. Customers without orders get zeros and null order dates."""
    return customers.join(
        aggregate_customer_orders(fact), "customer_id", "left"
    ).select(
        *customers.columns,
        zeroifnull("frequency").alias("total_orders"),
        money_or_zero("monetary_value_ngn").alias("lifetime_value_ngn"),
        zeroifnull(safe_mean("monetary_value_ngn", "frequency")).alias(
            "average_order_value_ngn"
        ),
        "first_order_date",
        "last_order_date",
    )


def rfm_segments(fact: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute recency, frequency, monetary value and segment per buyer. ``as_of`` does not filter orders."""
    buyers = aggregate_customer_orders(fact).withColumn(
        "recency_days", days_since("last_order_date", as_of)
    )
    segment = assign_segment(col("recency_days"), col("frequency")).alias(
        "customer_segment"
    )
    return buyers.select(
        "customer_id",
        "last_order_date",
        "recency_days",
        "frequency",
        "monetary_value_ngn",
        segment,
    )


def product_performance(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each product with its units sold, distinct order count and sales value."""
    sales = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("unit_sold"),
        count_distinct("order_id").alias("number_of_orders"),
        F.sum(line_total()).alias("sales_value_ngn"),
    )
    return with_sales(products, sales)


def with_sales(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Left join sales metrics onto products, filling in zeros for unsold products."""
    return products.join(sales, "product_id", "left").select(
        *products.columns,
        zeroifnull("unit_sold").alias("unit_sold"),
        zeroifnull("number_of_orders").alias("number_of_orders"),
        money_or_zero("sales_value_ngn").alias("sales_value_ngn"),
    )


def daily_revenue(
    fact: DataFrame, grain: Literal["day", "timestamp"] = "day"
) -> DataFrame:
    """Aggregate orders, buyers, revenue, average order value and units per day with orders, or per order timestamp."""
    if grain not in ("day", "timestamp"):
        raise ValueError(f"grain must be 'day' or 'timestamp', not {grain!r}")
    period = to_day("order_date") if grain == "day" else col("order_date")
    order_count = count("*")
    revenue = F.sum("order_total_ngn")
    return fact.groupBy(period.alias("order_date")).agg(
        order_count.alias("total_orders"),
        count_distinct("customer_id").alias("unique_customers"),
        revenue.alias("order_value_ngn"),
        safe_mean(revenue, order_count).alias("average_order_value_ngn"),
        F.sum("total_items").alias("total_items"),
    )


def monthly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Compute monthly order count, revenue and month-over-month growth, skipping months without orders."""
    monthly = fact.groupBy(month_start("order_date").alias("month")).agg(
        count("*").alias("total_orders"), F.sum("order_total_ngn").alias("revenue_ngn")
    )
    # The unpartitioned window is safe because there is only one row per month.
    lagged = monthly.withColumn(
        "previous_month_revenue_ngn", lag("revenue_ngn").over(Window.orderBy("month"))
    )
    return lagged.withColumn(
        "revenue_growth_pct",
        percent_change("revenue_ngn", "previous_month_revenue_ngn"),
    )


def spend_efficiency_metrics() -> list[Column]:
    """Return aggregates over staged spend: total clicks, conversions and spend, plus unit costs and conversion rate."""
    clicks = F.sum("clicks")
    conversions = F.sum("conversions")
    spend = F.sum("marketing_spend_ngn")
    return [
        clicks.alias("total_clicks"),
        conversions.alias("total_conversions"),
        spend.cast(MONEY_TYPE).alias("total_spend_ngn"),
        rounded_ratio(spend, clicks).alias("cost_per_click"),
        rounded_ratio(spend, conversions).alias("cost_per_conversion"),
        percentage(conversions, clicks).alias("conversion_rate_pct"),
    ]


def marketing_performance(spend: DataFrame) -> DataFrame:
    """Compute spend and efficiency metrics per campaign. A changed name or channel produces a separate row."""
    return spend.groupBy("campaign_id", "campaign_name", "channel").agg(
        *spend_efficiency_metrics()
    )
