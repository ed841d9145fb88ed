"""Entry points for running the batch jobs on a data directory.

Each job writes under ``target``. If no target is given, it does a trial run in a new scratch directory,
leaving the data directory and all previous output unchanged.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.ingest.rates import HOME_CURRENCY
from tillbook.models.queries import REPORTING_DATE
from tillbook.plans.core_export import export_core_dataset, load_core_files
from tillbook.plans.core_reload import load_with_quarantine, reload_core_tables
from tillbook.plans.dashboards import refresh_dashboards
from tillbook.plans.history import extend_history
from tillbook.plans.layout import store_with_layout
from tillbook.plans.rate_ingest import ingest_rates
from tillbook.plans.refresh import refresh_all
from tillbook.plans.warehouse import build_warehouse
from tillbook.schemas import (
    CUSTOMERS,
    EXCHANGE_RATES,
    EXPORT_RECORDS,
    MARKETING_SPEND,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RATE_RESPONSES,
    SHEET_RESPONSES,
)
from tillbook.sources.catalog import DEFAULT_DATABASE
from tillbook.sources.csv_files import read_export, write_export
from tillbook.sources.folders import create_scratch_folder
from tillbook.sources.tables import scan_tables, table_path


def _catalog_target(
    spark: SparkSession, target: str | None, job_name: str
) -> dict[str, str]:
    """Return a job's output path and database. Trial runs use their own database to protect published tables."""
    if target:
        return {"target": target, "database": DEFAULT_DATABASE}
    return {
        "target": create_scratch_folder(spark, job_name),
        "database": f"{DEFAULT_DATABASE}_trial_{job_name}",
    }


def core_dataset_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the core tables as CSV with derived emails, prices and payments; return the files' control totals."""
    return export_core_dataset(
        spark, data_dir, target or create_scratch_folder(spark, "export")
    )


def core_bulk_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the core tables as CSV and load them with all constraints enforced; return totals and load status."""
    target = target or create_scratch_folder(spark, "bulk-load")
    export_core_dataset(spark, data_dir, f"{target}/export")
    return load_core_files(spark, f"{target}/export", f"{target}/core")


def write_csv_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the customers to CSV and read them back, showing how a bulk loader parses edge-case strings."""
    target = target or create_scratch_folder(spark, "csv")
    write_export(spark, scan_tables(spark, data_dir, (CUSTOMERS,)), target)
    return read_export(spark, target, CUSTOMERS)


def core_full_reload(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the core tables from each nightly export, rejecting exports with violations; return the load log."""
    return reload_core_tables(
        spark,
        table_path(data_dir, EXPORT_RECORDS),
        target or create_scratch_folder(spark, "core"),
    )


def reload_with_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the valid records of each export and quarantine the rest; return record counts by outcome."""
    return load_with_quarantine(
        spark,
        table_path(data_dir, EXPORT_RECORDS),
        target or create_scratch_folder(spark, "core"),
    )


def core_history_snapshot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track SCD Type 2 history of the core tables across nightly exports; return each version's validity period."""
    return extend_history(
        spark,
        table_path(data_dir, EXPORT_RECORDS),
        target or create_scratch_folder(spark, "history"),
    )


def exchange_rate_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    quote: str = HOME_CURRENCY,
) -> DataFrame:
    """Append valid provider responses to a copy of the rate history; return the history with new rows flagged."""
    landing_path = table_path(data_dir, RATE_RESPONSES)
    seed_path = table_path(data_dir, EXCHANGE_RATES)
    return ingest_rates(
        spark,
        landing_path,
        target or create_scratch_folder(spark, "rates"),
        quote,
        seed_path,
    )


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build, test and publish all 16 models; return each model's row count, key failures and monetary total."""
    return build_warehouse(
        spark, data_dir, as_of=as_of, **_catalog_target(spark, target, "warehouse")
    )


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Run all three loads, then build the warehouse; return each model's row count, key failures and monetary total."""
    return refresh_all(
        spark, data_dir, as_of=as_of, **_catalog_target(spark, target, "refresh")
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Run the daily refresh and compute the five dashboard reports from its models; return their key metrics."""
    return refresh_dashboards(
        spark, data_dir, as_of=as_of, **_catalog_target(spark, target, "dashboards")
    )


def write_with_layout(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write orders, order items and payments for partition pruning and bucket joins; return monthly control totals."""
    return store_with_layout(
        spark, data_dir, **_catalog_target(spark, target, "layout")
    )
