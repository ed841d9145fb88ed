"""Data quality queries over a data directory. Checks return violations, so valid data produces no rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.parsing import parse_value
from tillbook.models.queries import REPORTING_DATE, fct_orders
from tillbook.operators.relational import union_all
from tillbook.quality import anomalies, exports, tables
from tillbook.schemas import (
    CORE_TABLES,
    CUSTOMERS,
    EXCHANGE_RATES,
    EXPORT_RECORDS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RAW_TABLES,
)
from tillbook.sources.tables import read_table, scan_tables


def scan_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the seven raw tables; fail if a table does not match its declared schema."""
    raw_dfs = scan_tables(spark, data_dir)
    return union_all(
        tables.profile_columns(raw_dfs[table.name], table) for table in RAW_TABLES
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported records with a missing value in a required column."""
    return exports.find_record_violations(
        read_table(spark, data_dir, EXPORT_RECORDS), ["not_null"]
    ).drop("fault", "bad_value")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys and emails within each export, with their counts."""
    return exports.find_duplicate_keys(read_table(spark, data_dir, EXPORT_RECORDS))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported records whose customer, order or product is missing from the same export."""
    return exports.find_orphan_records(read_table(spark, data_dir, EXPORT_RECORDS))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported order statuses, payment methods and payment statuses outside their accepted values."""
    return exports.find_record_violations(
        read_table(spark, data_dir, EXPORT_RECORDS), ["accepted_values"]
    ).drop("fault")


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported records with a negative price, stock level or payment amount, or a quantity below one."""
    violations = exports.find_record_violations(
        read_table(spark, data_dir, EXPORT_RECORDS), ["range"]
    )
    return violations.drop("fault").withColumn(
        "bad_value", parse_value("bad_value", "decimal(12,2)")
    )


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed records, strings over their length limit, and values that do not parse as their declared type."""
    return exports.find_record_violations(
        read_table(spark, data_dir, EXPORT_RECORDS), ["shape", "length", "type"]
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per export, table and check type. Serves as the quality gate for a reload."""
    return exports.summarise_violations(read_table(spark, data_dir, EXPORT_RECORDS))


def reload_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, deletes and updates in each nightly export relative to the previous one."""
    return exports.count_changes_between_loads(
        read_table(spark, data_dir, EXPORT_RECORDS)
    )


def check_stored_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, order and product ids referenced by stored rows but missing from their parent tables."""
    return tables.find_missing_references(
        {table.name: read_table(spark, data_dir, table) for table in CORE_TABLES}
    )


def check_stored_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each declared constraint of the seven stored tables."""
    return tables.build_constraint_report(
        {table.name: read_table(spark, data_dir, table) for table in RAW_TABLES}
    )


def check_repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate orders submitted under different ids, which inflate revenue."""
    return anomalies.find_duplicate_orders(
        read_table(spark, data_dir, ORDERS), read_table(spark, data_dir, ORDER_ITEMS)
    )


def check_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rates that are non-positive or outliers for their currency pair; the load has no range check."""
    return anomalies.find_rate_outliers(read_table(spark, data_dir, EXCHANGE_RATES))


def check_source_freshness(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report lag behind ``as_of``, missing days and future-dated rows for each raw table with an event time."""
    return union_all(
        anomalies.compute_freshness(read_table(spark, data_dir, table), table, as_of)
        for table in anomalies.EVENT_TIME_COLUMNS
    )
