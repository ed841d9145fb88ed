"""Read and write CSV files in the dialect of a database bulk loader.

Files are UTF-8 with a header. Quoted fields may contain commas, line breaks and doubled quotes.
Backslashes are literal, whitespace is preserved, and empty fields are null.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from tillbook.functions.parsing import parse_value
from tillbook.schemas import Field, Table
from tillbook.session import concurrently
from tillbook.sources import folders

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # This defaults to the NUL character, which the reader then drops when it is next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so cap each file at a size that one task can handle.
_RECORDS_PER_FILE = 2_000_000
# Marker file in each table folder, containing the ID of the export that wrote it.
_EXPORT_MARKER = "_EXPORT"


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame as CSV files to a new folder."""
    df.write.options(
        **_CSV_OPTIONS,
        emptyValue="",
        dateFormat="yyyy-MM-dd",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_RECORDS_PER_FILE,
    ).csv(folder)


def read_csv(
    spark: SparkSession, paths: Sequence[str], table: Table, line_separator: str = "\n"
) -> DataFrame:
    """Read CSV files into the table's schema. Columns are matched by position, ignoring header names.

    Reading fails on a record with the wrong number of fields or an unparseable value.
    """
    string_schema = ", ".join(f"{column} string" for column in table.columns)
    options = _CSV_OPTIONS | {
        "lineSep": line_separator,
        "multiLine": "true",
        "mode": "FAILFAST",
    }
    raw_df = (
        spark.read.schema(string_schema)
        .options(**options, unescapedQuoteHandling="RAISE_ERROR")
        .csv(list(paths))
    )
    return raw_df.select(*(_parse_or_raise(table, field) for field in table.fields))


def _parse_or_raise(table: Table, field: Field) -> Column:
    raw_value = col(field.name)
    error = raise_error(
        concat(lit(f"unreadable {table.name}.{field.name}: "), raw_value)
    )
    return when(
        raw_value != "", coalesce(parse_value(field.name, field.type), error)
    ).alias(field.name)


def write_export(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    derived: Mapping[str, Callable[[str], DataFrame]] | None = None,
) -> None:
    """Export each table as CSV files under ``<folder>/<table>.csv/``, replacing any previous export.

    Empty tables produce no CSV files. Folders are swapped in only after all tables are staged, and a target that was
    not written by an export raises an error. Replaced files are archived under ``_replaced`` until a retention
    policy removes them. They also get a ``_replaced`` suffix so that searches for CSV files do not match them.

    ``derived`` tables are written last. Each is a function that takes the staging folder, from which it can load
    ``tables`` with :func:`read_export`.
    """
    derived = derived or {}
    names = [*tables, *derived]
    for name in names:
        if folders.exists(spark, f"{folder}/{name}.csv") and not read_export_id(
            spark, folder, name
        ):
            raise FileExistsError(f"{folder}/{name}.csv is not from an earlier export")
    export_id = uuid.uuid4().hex
    with folders.scratch_scope(spark):
        staging_folder = folders.create_scratch_folder(
            spark, "export", within=f"{folder}/_incoming"
        )

        def stage(name: str) -> str:
            csv_path = f"{staging_folder}/{name}.csv"
            write_csv(
                tables[name] if name in tables else derived[name](staging_folder),
                csv_path,
            )
            staged_path = (
                csv_path
                if _has_records(spark, csv_path)
                else f"{staging_folder}/{name}.empty"
            )
            folders.create_text(spark, f"{staged_path}/{_EXPORT_MARKER}", export_id)
            return staged_path

        for name, staged_path in zip(
            names,
            concurrently(spark, stage, tables) + concurrently(spark, stage, derived),
        ):
            if previous_id := read_export_id(spark, folder, name):
                _archive_previous_export(
                    spark,
                    f"{folder}/{name}.csv",
                    f"{folder}/_replaced/{previous_id}/{name}",
                )
            folders.move(spark, staged_path, f"{folder}/{name}.csv")


def read_export(
    spark: SparkSession, folder: str, table: Table, line_separator: str = "\n"
) -> DataFrame:
    """Read a table from ``<folder>/<table>.csv``, which may be a single file or a folder."""
    return read_csv(spark, [f"{folder}/{table.name}.csv"], table, line_separator)


def read_export_id(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the export ID that :func:`write_export` recorded for a table, or None if there is no marker."""
    marker_path = f"{folder}/{name}.csv/{_EXPORT_MARKER}"
    return (
        folders.read_text(spark, marker_path)
        if folders.exists(spark, marker_path)
        else None
    )


def _has_records(spark: SparkSession, folder: str) -> bool:
    """Return whether CSV output has data rows. Spark writes a single header-only file for an empty DataFrame."""
    csv_files = [
        name for name in folders.list_names(spark, folder) if name.endswith(".csv")
    ]
    return len(csv_files) > 1 or len(spark.read.text(folder).take(2)) > 1


def _archive_previous_export(
    spark: SparkSession, export_path: str, archive_path: str
) -> None:
    folders.move(spark, export_path, archive_path)
    for name in folders.list_names(spark, archive_path):
        if name.endswith(".csv"):
            folders.move(
                spark, f"{archive_path}/{name}", f"{archive_path}/{name}_replaced"
            )
