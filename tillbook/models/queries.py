"""Queries that compute each model from the raw tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import marts, orders
from tillbook.models.staging import stage_table, stage_marketing_spend
from tillbook.schemas import (
    CUSTOMERS,
    EXCHANGE_RATES,
    MARKETING_SPEND,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from tillbook.sources.tables import read_table

# End of the reporting year, used as the default as-of date for recency.
REPORTING_DATE = date(2026, 12, 31)


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged customers."""
    return stage_table(CUSTOMERS, read_table(spark, data_dir, CUSTOMERS))


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged product catalog with current prices and stock."""
    return stage_table(PRODUCTS, read_table(spark, data_dir, PRODUCTS))


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged orders."""
    return stage_table(ORDERS, read_table(spark, data_dir, ORDERS))


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged order lines."""
    return stage_table(ORDER_ITEMS, read_table(spark, data_dir, ORDER_ITEMS))


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged payment attempts."""
    return stage_table(PAYMENTS, read_table(spark, data_dir, PAYMENTS))


def stg_marketing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily campaign spend with the load timestamp dropped and the amount renamed to ``marketing_spend_ngn``."""
    return stage_marketing_spend(read_table(spark, data_dir, MARKETING_SPEND))


def stg_exchange_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged exchange rate history, including duplicates."""
    return stage_table(EXCHANGE_RATES, read_table(spark, data_dir, EXCHANGE_RATES))


def int_order_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its product name and a total based on the line's unit price."""
    return orders.enrich_lines(
        stg_order_items(spark, data_dir), stg_products(spark, data_dir)
    )


def int_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total value, units and distinct product count for each order id with lines."""
    return orders.order_totals(stg_order_items(spark, data_dir))


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table: each order with its total value, units and distinct product count."""
    return orders.order_fact(
        stg_orders(spark, data_dir), int_order_totals(spark, data_dir)
    )


def mart_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer with order count, lifetime value, average order value, and first and last order time."""
    return marts.customer_360(
        stg_customers(spark, data_dir), fct_orders(spark, data_dir)
    )


def mart_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with units sold, order count and sales value."""
    return marts.product_performance(
        stg_products(spark, data_dir), stg_order_items(spark, data_dir)
    )


def mart_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, unique customers, revenue, average order value and units per calendar day."""
    return marts.daily_revenue(fct_orders(spark, data_dir))


def mart_revenue_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart's measures at order timestamp grain, for tools that do their own time rollups."""
    return marts.daily_revenue(fct_orders(spark, data_dir), grain="timestamp")


def mart_monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and its percentage change from the previous month with orders."""
    return marts.monthly_revenue_growth(fct_orders(spark, data_dir))


def mart_rfm_customer_segmentation(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each buyer with recency, frequency, monetary value and one of four segments."""
    return marts.rfm_segments(fct_orders(spark, data_dir), as_of)


def mart_marketing_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, clicks, conversions, unit costs and conversion rate per campaign."""
    return marts.marketing_performance(stg_marketing_spend(spark, data_dir))
