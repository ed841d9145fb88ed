"""Command-line interface with one subcommand per job and query, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

from pyspark.sql.streaming import StreamingQuery

from tillbook.ingest import queries as ingest_queries
from tillbook.learning import queries as learning_queries
from tillbook.models import queries as model_queries
from tillbook.plans.core_export import export_core_dataset, load_core_files
from tillbook.plans.core_reload import load_with_quarantine, reload_core_tables
from tillbook.plans.dashboards import publish_dashboards, refresh_dashboards
from tillbook.plans.database_sync import (
    deliver_raw_tables,
    deliver_stored_marts,
    extract_table,
)
from tillbook.plans.history import extend_history
from tillbook.plans.incremental import refresh_from_folder
from tillbook.plans.layout import store_with_layout
from tillbook.plans.marketing_ingest import ingest_sheets
from tillbook.plans.rate_ingest import ingest_rates
from tillbook.plans.refresh import refresh_all
from tillbook.plans.warehouse import build_warehouse, open_warehouse
from tillbook.quality import queries as quality_queries
from tillbook.reports import queries as report_queries
from tillbook.session import build_session
from tillbook.sources.database import Database
from tillbook.sources.store import TableStore
from tillbook.streaming import jobs as streams

JOBS = {
    "daily-refresh": refresh_all,
    "refresh-dashboards": refresh_dashboards,
    "publish-dashboards": publish_dashboards,
    "reload-core": reload_core_tables,
    "reload-with-quarantine": load_with_quarantine,
    "keep-history": extend_history,
    "export-core": export_core_dataset,
    "load-core-files": load_core_files,
    "ingest-sheets": ingest_sheets,
    "ingest-rates": ingest_rates,
    "build-warehouse": build_warehouse,
    "open-warehouse": open_warehouse,
    "refresh-order-marts": refresh_from_folder,
    "store-with-layout": store_with_layout,
    "extract-table": extract_table,
    "deliver-raw-tables": deliver_raw_tables,
    "deliver-marts": deliver_stored_marts,
    "stream-sheets": streams.stream_sheets,
    "stream-rates": streams.stream_rates,
    "stream-revenue": streams.stream_revenue,
    "stream-products": streams.stream_products,
    "stream-segments": streams.stream_segments,
    "stream-payments": streams.stream_payments,
}

QUERIES = {
    name: function
    for module in (
        model_queries,
        ingest_queries,
        quality_queries,
        report_queries,
        learning_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _connection_file(path: str) -> Database:
    """Load database connection settings from a JSON file, keeping the password off the command line."""
    return Database(**json.loads(Path(path).read_text()))


# Maps a job parameter's type annotation to its add_argument() keyword arguments.
_OPTION_TYPES = {
    "str": {},
    "int": {"type": int},
    "Decimal": {"type": Decimal},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Database": {"type": _connection_file, "metavar": "CONNECTION.json"},
}


def _add_command(
    subparsers: argparse._SubParsersAction, name: str, function: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand with options derived from the function's signature, so the two stay in sync."""
    description = inspect.getdoc(function).replace("``", "")
    subparser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    subparser.set_defaults(function=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        required = parameter.default is parameter.empty
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=None if required else parameter.default,
            **_OPTION_TYPES[parameter.annotation.removesuffix(" | None")],
        )
    return subparser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Load, check, model and report on a shop's data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_command(subparsers, name, job)
    query_parser = subparsers.add_parser(
        "query", help="Run one model, check, report or forecast on a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, function in QUERIES.items():
        _add_command(query_subparsers, name, function).add_argument(
            "--save-to", help="a store to keep the whole result in"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job or query and print the first rows of its result. Exit with a non-zero status on failure."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    save_to = options.pop("save_to", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)

    spark = build_session(f"tillbook {function.__name__}")
    result = function(spark, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return
    if save_to:
        with TableStore(spark, save_to).transaction() as txn:
            result = txn.replace(function.__name__, result)
    result.show(truncate=False)
