"""Read Parquet tables using their declared schemas.

A **data folder** holds each table either as ``<table>.parquet`` or in a table store written by a load job. The store
may be the folder itself or one of its subfolders, so any reader of a data folder can also read load output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.relational import empty_dataframe
from tillbook.schemas import RAW_TABLES, Table, table_named
from tillbook.session import concurrently
from tillbook.sources import folders
from tillbook.sources.store import TableStore


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from the stored data or has a different type."""


def table_path(data_dir: str, table: Table) -> str:
    """Return a table's path in a data folder, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{table.name}.parquet"


def table_locations(spark: SparkSession, data_dir: str, table: Table) -> list[str]:
    """Resolve a table's current paths in a data folder. An empty table in a store may have none."""
    if folders.exists(spark, table_path(data_dir, table)):
        return [table_path(data_dir, table)]
    subfolders = [
        f"{data_dir}/{name}"
        for name in folders.list_names(spark, data_dir)
        if "." not in name
    ]
    stores = (TableStore(spark, root) for root in (data_dir, *subfolders))
    # A table with a load_date column holds multiple loads, so it is not a raw table.
    matches = [
        store
        for store in stores
        if table.name in store and "load_date" not in store.schema(table.name).names
    ]
    if len(matches) != 1:
        roots = " and ".join(store.root for store in matches)
        raise LookupError(
            f"{table.name} is stored in {roots}"
            if matches
            else f"{data_dir} has no table {table.name}"
        )
    return matches[0].folders(table.name)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a data folder for reporting. No data file is opened until an action runs."""
    locations = table_locations(spark, data_dir, table)
    return (
        spark.read.schema(table.ddl).parquet(*locations)
        if locations
        else empty_dataframe(spark, table.ddl)
    )


def read_verified(spark: SparkSession, table: Table, *locations: str) -> DataFrame:
    """Read the declared columns from ``locations`` with schema validation, for jobs that write output.

    Fails fast with :class:`SchemaMismatch`, whereas a plain read would fill a missing column with nulls.
    """
    df = (
        spark.read.parquet(*locations)
        if locations
        else empty_dataframe(spark, table.ddl)
    )
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.type}"
        for field in table.fields
        if actual_types.get(field.name) != field.type
    ]
    if mismatches:
        raise SchemaMismatch(f"{table.name} at {locations[0]}: {'; '.join(mismatches)}")
    return df.select(*table.columns)


def landing_options(location: str) -> dict[str, str]:
    """Return reader options for landed files: JSON Lines if the location ends in ``.json``, otherwise Parquet.

    JSON Lines lets a fetcher write files without extra libraries. A line that violates the schema fails
    the load, and timestamps without an offset are read as UTC.
    """
    if location.rstrip("/").endswith(".json"):
        return {"format": "json", "mode": "FAILFAST", "timeZone": "UTC"}
    return {"format": "parquet"}


def read_landed(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read landed files with their declared schema, in the format selected by :func:`landing_options`."""
    options = landing_options(location)
    if options["format"] == "parquet":
        return read_verified(spark, table, location)
    return spark.read.load(location, schema=table.ddl, **options)


def scan_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by name, failing on an unknown name, a missing column or a type mismatch."""
    table = table_named(name)
    return read_verified(spark, table, *table_locations(spark, data_dir, table))


def scan_tables(
    spark: SparkSession, data_dir: str, tables: tuple[Table, ...] = RAW_TABLES
) -> dict[str, DataFrame]:
    """Read tables from a data folder with schema validation and return them keyed by name."""
    names = [table.name for table in tables]
    return dict(
        zip(
            names,
            concurrently(spark, lambda name: scan_source(spark, data_dir, name), names),
        )
    )
