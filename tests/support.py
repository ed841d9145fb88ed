"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from configparser import ConfigParser
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import LANDED_TABLES, RAW_TABLES, Table
from tillbook.sources.tables import table_path

ALL_TABLES = (*RAW_TABLES, *LANDED_TABLES)
SHEET_HEADER = [
    "campaign_id",
    "campaign_name",
    "channel",
    "spend_date",
    "amount_ngn",
    "clicks",
    "conversions",
]


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


_ARROW_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    "timestamp": (pa.timestamp("us", "UTC"), instant),
    "decimal(10,2)": (pa.decimal128(10, 2), Decimal),
    "decimal(12,2)": (pa.decimal128(12, 2), Decimal),
    "decimal(14,6)": (pa.decimal128(14, 6), Decimal),
}


def create_arrow_table(table: Table, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``. Dates, timestamps and decimals may be given as strings."""
    columns = {}
    for position, field in enumerate(table.fields):
        arrow_type, convert = _ARROW_TYPES[field.type]
        values = [
            None if row[position] is None else convert(str(row[position]))
            for row in rows
        ]
        columns[field.name] = pa.array(values, arrow_type)
    return pa.table(columns)


def create_df(spark: SparkSession, table: Table, rows: Sequence[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.ddl)


def write_data_dir(
    data_dir: Path, rows_by_table: Mapping[Table, Sequence[Sequence]]
) -> str:
    """Write all ten tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            create_arrow_table(table, rows_by_table.get(table, [])),
            table_path(str(data_dir), table),
        )
    return str(data_dir)


def write_landing_file(
    landing_dir: Path, table: Table, rows: Sequence[Sequence]
) -> str:
    """Atomically add a Parquet file to ``landing_dir`` so a running stream never reads a partial file."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"delivery-{len(list(landing_dir.iterdir()))}.parquet"
    pq.write_table(create_arrow_table(table, rows), landing_dir / f".{file_name}")
    (landing_dir / f".{file_name}").rename(landing_dir / file_name)
    return str(landing_dir)


def make_export_rows(
    loads: Mapping[str, Mapping[str, Sequence[str]]], first_id: int = 1
) -> list[tuple]:
    """Build export records from ``{load date: {table name: CSV records}}``, prepending a header to each file."""
    files = [
        (load_date, table_name, csv_records)
        for load_date, tables in loads.items()
        for table_name, csv_records in tables.items()
    ]
    records = [
        (load_date, table_name, f"{table_name}.csv", record_number, text)
        for load_date, table_name, csv_records in files
        for record_number, text in enumerate(["a header", *csv_records], start=1)
    ]
    return [
        (record_id, *record) for record_id, record in enumerate(records, start=first_id)
    ]


def make_sheet_body(
    *rows: Sequence, header: Sequence[str] = tuple(SHEET_HEADER)
) -> str:
    return json.dumps({"values": [header, *rows]})


def make_rate_body(
    rate: object = 1500.5,
    time: str | None = "Tue, 01 Dec 2026 09:01:15 +0100",
    **overrides: object,
) -> str:
    return json.dumps(
        {
            "result": "success",
            "time_last_update_utc": time,
            "rates": {"EUR": 0.9, "NGN": rate},
        }
        | overrides
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    return _sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` matches the SQL result, ignoring row and column order. Only doubles use a small tolerance."""
    expected = run_sql(data_dir, sql)
    assert sorted(df.columns) == sorted(expected.column_names)
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(_to_tuples(expected.select(df.columns)))
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{df.columns}: {actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_expected_schema(
    df: DataFrame, query_name: str, test_dir: Path = Path(__file__).parent
) -> None:
    """Assert the names, order and types that ``result_columns.ini`` in a folder of tests lists for a query."""
    schema_config = ConfigParser()
    schema_config.read(test_dir / "result_columns.ini")
    expected_schema = " ".join(schema_config["columns"][query_name].split()).replace(
        " money", " decimal(38,2)"
    )
    assert ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes) == expected_schema


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and wanted is not None:
        return math.isclose(actual, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return actual == wanted
