"""Export a consistent set of the five core tables as CSV, and bulk-load such exports with constraint checks."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, when

from tillbook.functions.money import MONEY_TYPE
from tillbook.ingest.derive import (
    generate_payments,
    placeholder_email,
    with_unit_price,
    with_defaults,
)
from tillbook.operators.relational import union_all
from tillbook.plans.measures import core_measures, core_totals
from tillbook.quality.tables import build_constraint_report
from tillbook.schemas import (
    CORE_TABLES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    Table,
)
from tillbook.session import concurrently
from tillbook.sources.csv_files import read_export_id, read_export, write_export
from tillbook.sources.folders import materialize, scratch_scope
from tillbook.sources.store import TableStore
from tillbook.sources.tables import scan_tables

log = logging.getLogger(__name__)

BULK_LOAD_CHECKS = "bulk_load_checks"

# Widen the amount column so a payment is exported in full even if its order total overflows the declared type.
_WIDE_PAYMENTS = replace(
    PAYMENTS,
    fields=tuple(
        replace(field, type=MONEY_TYPE) if field.name == "amount" else field
        for field in PAYMENTS.fields
    ),
)
_EXPORTED_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, _WIDE_PAYMENTS)


def build_consistent_dataset(
    customers: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame
) -> dict[str, DataFrame]:
    """Return customers, products, orders and order lines with orphans removed, placeholder emails and current prices."""
    exported_orders = materialize(
        orders.join(customers, "customer_id", "left_semi").select(*ORDERS.columns)
    )
    return {
        CUSTOMERS.name: customers.withColumn(
            "email", when(isnotnull("email"), placeholder_email())
        ),
        PRODUCTS.name: products,
        ORDERS.name: exported_orders,
        ORDER_ITEMS.name: with_unit_price(
            lines.join(exported_orders, "order_id", "left_semi"), products
        ),
    }


def export_core_dataset(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the core tables in ``source`` as CSV to ``<output>/<table>.csv/``, overwriting any previous export.

    Payments are derived from the exported order lines. Returns each table's control totals, computed from the files.
    """
    source_tables = scan_tables(
        spark, source, (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
    )
    write_observation = Observation()
    read_observation = Observation()
    with scratch_scope(spark):
        tables = build_consistent_dataset(*source_tables.values())
        tables[ORDER_ITEMS.name] = tables[ORDER_ITEMS.name].observe(
            write_observation, count("*").alias("row_count")
        )

        def derive_payments(folder: str) -> DataFrame:
            # Order lines are the largest table, so derive the payments and the lines' control totals in a single scan.
            lines = read_export(spark, folder, ORDER_ITEMS)
            return generate_payments(
                tables[ORDERS.name],
                lines.observe(read_observation, *core_measures(lines, ORDER_ITEMS)),
            )

        write_export(spark, tables, output, derived={PAYMENTS.name: derive_payments})
    # Observed metrics double-count rows when Spark recomputes lost shuffle output, and may be missing for an empty table.
    # In either case, fall back to scanning the order line files like those of the other tables.
    line_count = write_observation.get["row_count"]
    observed_totals = (
        {ORDER_ITEMS.name: read_observation.get}
        if line_count and read_observation.get["row_count"] == line_count
        else None
    )
    return _control_totals(
        {table.name: read_export(spark, output, table) for table in _EXPORTED_TABLES},
        observed_totals,
    )


def replace_core_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], target: str
) -> DataFrame:
    """Atomically replace the five core tables in ``target``, unless the new rows violate a declared constraint.

    Missing columns get their defaults. Every check result is written to ``bulk_load_checks``, even for a rejected load.
    Returns the control totals of the new rows and whether they were ``accepted``.
    """
    store = TableStore(spark, target)
    with scratch_scope(spark), store.transaction() as txn:
        tables_with_defaults = {
            table.name: with_defaults(tables[table.name], table)
            for table in CORE_TABLES
        }
        staged = dict(
            zip(
                tables_with_defaults,
                concurrently(spark, materialize, tables_with_defaults.values()),
            )
        )
        accepted = (
            txn.replace(BULK_LOAD_CHECKS, build_constraint_report(staged))
            .where("NOT passed")
            .isEmpty()
        )

        def publish_table(table: Table) -> None:
            typed_cols = (col(field.name).cast(field.type) for field in table.fields)
            txn.replace(table.name, staged[table.name].select(*typed_cols))

        if accepted:
            concurrently(spark, publish_table, CORE_TABLES)
        else:
            log.warning("bulk load refused; see %s in %s", BULK_LOAD_CHECKS, store.root)
        return txn.replace(
            "bulk_load_totals",
            _control_totals(staged).withColumn("accepted", lit(accepted)),
        )


def load_core_files(
    spark: SparkSession, export: str, target: str, crlf: bool = False
) -> DataFrame:
    """Bulk-load the CSV files in ``export`` into the core tables in ``target``, enforcing their constraints.

    The folder must contain a ``<table>.csv`` file or directory for all five tables, as written by
    :func:`export_core_dataset`. Set ``crlf`` if the files use CRLF line endings.
    """
    if len({read_export_id(spark, export, table.name) for table in CORE_TABLES}) > 1:
        raise ValueError(
            f"the tables in {export} are from different exports; export them again"
        )
    line_sep = "\r\n" if crlf else "\n"
    tables = {
        table.name: read_export(spark, export, table, line_sep)
        for table in _EXPORTED_TABLES
    }
    return replace_core_tables(spark, tables, target)


def _control_totals(
    tables: Mapping[str, DataFrame],
    observed_totals: Mapping[str, Mapping[str, object]] | None = None,
) -> DataFrame:
    """Compute each table's control totals, skipping the scan for tables in ``observed_totals``."""

    def get_table_totals(table: Table) -> DataFrame:
        totals = core_totals(tables[table.name], table)
        if not observed_totals or table.name not in observed_totals:
            return totals
        literals = (
            lit(observed_totals[table.name][name]).cast(dtype).alias(name)
            for name, dtype in totals.dtypes
        )
        return totals.sparkSession.range(1, numPartitions=1).select(*literals)

    return union_all(map(get_table_totals, CORE_TABLES))
