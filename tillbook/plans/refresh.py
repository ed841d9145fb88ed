"""The end-to-end daily refresh pipeline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.core_reload import reload_core_tables
from tillbook.plans.marketing_ingest import ingest_sheets
from tillbook.plans.rate_ingest import ingest_rates
from tillbook.plans.warehouse import publish_models
from tillbook.schemas import (
    CORE_TABLES,
    EXCHANGE_RATES,
    EXPORT_RECORDS,
    MARKETING_SPEND,
    RATE_RESPONSES,
    SHEET_RESPONSES,
    Table,
)
from tillbook.session import run_concurrently
from tillbook.sources.catalog import DEFAULT_DATABASE
from tillbook.sources.folders import exists
from tillbook.sources.tables import table_path


def refresh_all(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: date | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Reload the core tables, ingest both feeds, then build, test and publish every model.

    ``source`` contains the landed exports, sheet responses and rate responses. Any spend and rate tables
    there seed the two feeds on the first run. The ``core``, ``marketing``, ``rates`` and ``models``
    stores are written under ``target``, each with its reports of rejected or skipped input.
    ``target`` can then be used as the data directory for any query.

    Invalid input does not block other work. Each load commits its checkpoint with its data, so rerunning
    after an interruption resumes without loading anything twice. Returns each model's audit row.
    """
    core_dir, marketing_dir, rates_dir = (
        f"{target}/{name}" for name in ("core", "marketing", "rates")
    )

    def find_seed(table: Table) -> str | None:
        return (
            table_path(source, table)
            if exists(spark, table_path(source, table))
            else None
        )

    run_concurrently(
        spark,
        lambda: reload_core_tables(spark, table_path(source, EXPORT_RECORDS), core_dir),
        lambda: ingest_sheets(
            spark,
            table_path(source, SHEET_RESPONSES),
            marketing_dir,
            find_seed(MARKETING_SPEND),
        ),
        lambda: ingest_rates(
            spark,
            table_path(source, RATE_RESPONSES),
            rates_dir,
            initial=find_seed(EXCHANGE_RATES),
        ),
    )
    table_dirs = dict.fromkeys(CORE_TABLES, core_dir) | {
        MARKETING_SPEND: marketing_dir,
        EXCHANGE_RATES: rates_dir,
    }
    return publish_models(spark, table_dirs, f"{target}/models", as_of, database)
