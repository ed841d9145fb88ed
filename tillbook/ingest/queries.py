"""Entry points that run each ingestion step independently against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.ingest import derive, exports, rates
from tillbook.schemas import (
    CUSTOMERS,
    EXPORT_RECORDS,
    MARKETING_SPEND,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RATE_RESPONSES,
    SHEET_RESPONSES,
    Table,
)
from tillbook.sources.folders import materialize
from tillbook.sources.tables import read_table


def _read_deduplicated_responses(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    """Read raw responses and drop exact duplicates. Bodies are compared only for duplicated response IDs."""
    responses = read_table(spark, data_dir, table)
    duplicate_ids = materialize(
        responses.groupBy("response_id").count().where("count > 1")
    )
    duplicates = responses.join(duplicate_ids, "response_id", "left_semi")
    return responses.join(duplicate_ids, "response_id", "left_anti").union(
        duplicates.distinct()
    )


def read_rate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per provider response and quote currency, so that any currency pair can be loaded."""
    return rates.explode_rates(
        _read_deduplicated_responses(spark, data_dir, RATE_RESPONSES)
    )


def extract_rates(
    spark: SparkSession, data_dir: str, quote: str = rates.HOME_CURRENCY
) -> DataFrame:
    """Validate each provider response, returning either its ``quote`` rate and timestamp or a reject reason."""
    return rates.validate_responses(
        _read_deduplicated_responses(spark, data_dir, RATE_RESPONSES), quote
    ).drop("received_at")


def derive_customer_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a placeholder email address from each customer's name and ID."""
    email = derive.placeholder_email().alias("derived_email")
    return read_table(spark, data_dir, CUSTOMERS).select(
        "customer_id", "full_name", email
    )


def capture_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines with ``unit_price`` set to each product's current price."""
    return derive.with_unit_price(
        read_table(spark, data_dir, ORDER_ITEMS), read_table(spark, data_dir, PRODUCTS)
    )


def derive_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one payment per order from its order lines and status."""
    return derive.generate_payments(
        read_table(spark, data_dir, ORDERS), read_table(spark, data_dir, ORDER_ITEMS)
    )
