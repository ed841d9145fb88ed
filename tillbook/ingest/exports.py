"""Parse the nightly CSV exports of the core tables, landed as one row per record.

Records from all five tables are parsed in a single pass into a superset schema with every table's columns.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, format_string, raise_error, when

from tillbook.functions.parsing import parse_value, split_csv_record
from tillbook.operators.relational import pushdown_barrier, filter_without_pushdown
from tillbook.schemas import CORE_TABLES, Field, Table

# Columns with the same name have the same type in every table.
CORE_COLUMN_TYPES = {
    field.name: field.type for table in CORE_TABLES for field in table.fields
}
RECORD_KEY_COLUMNS = ["record_id", "load_date", "table_name"]

# Patterns for values guaranteed to parse: numbers too short to overflow, and dates valid in any year.
_FAST_PATH_DATE = (
    r"[12]\d{3}-(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
)
_FAST_PATH_PATTERNS = {
    "int": r"[1-9]\d{0,8}+",
    "bigint": r"[1-9]\d{0,17}+",
    "decimal(10,2)": r"[1-9]\d{0,7}+\.\d\d",
    "date": _FAST_PATH_DATE,
    "timestamp_ntz": rf"{_FAST_PATH_DATE} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}


def raw_column_name(column: str) -> str:
    """Return the name of the column that holds a field's raw text in a parsed record."""
    return f"{column}_text"


def is_data_record(*tables: Table) -> Column:
    """Check whether a record is a data row of one of ``tables``, excluding headers and records from other files."""
    return (col("record_no") > 1) & col("table_name").isin(
        [table.name for table in tables]
    )


def case_by_table(exprs_by_table: Mapping[str, object]) -> str:
    """Build a SQL CASE expression on ``table_name`` that evaluates to null for unlisted tables."""
    cases = " ".join(
        f"WHEN '{name}' THEN {expr}" for name, expr in exprs_by_table.items()
    )
    return f"CASE table_name {cases} END"


def count_records(records: DataFrame) -> DataFrame:
    """Return ``records_read`` per load date and core table, with 0 where a load has no data for a table."""
    counts = records.groupBy("load_date").agg(
        *(count_if(is_data_record(table)).alias(table.name) for table in CORE_TABLES)
    )
    return counts.unpivot("load_date", None, "table_name", "records_read")


def parse_records(
    records: DataFrame, tables: Sequence[Table] = CORE_TABLES
) -> DataFrame:
    """Parse the data records of ``tables``, returning each field as both raw text and a typed value.

    Fields map to columns by position. An empty field has null text; an unparseable field has text but a
    null value. A record with malformed quoting or the wrong field count is not ``well_formed``, and all
    its fields are null.
    """
    # A well-formed record's layout is its table's index, which is cheaper to compare than the table name.
    layout_exprs = {
        table.name: f"if(array_size(fields) = {len(table.fields)}, {table_index}, NULL)"
        for table_index, table in enumerate(tables)
    }
    column_cases: dict[str, list[str]] = {}
    for table_index, table in enumerate(tables):
        for position, column in enumerate(table.columns):
            column_cases.setdefault(column, []).append(
                f"WHEN {table_index} THEN get(fields, {position})"
            )

    tokenized = records.where(is_data_record(*tables)).withColumn(
        "fields", pushdown_barrier(split_csv_record("csv_text"))
    )
    raw_fields = tokenized.withColumn(
        "layout", F.expr(case_by_table(layout_exprs))
    ).selectExpr(
        *RECORD_KEY_COLUMNS,
        "csv_text",
        "layout IS NOT NULL AS well_formed",
        *(
            f"CASE layout {' '.join(cases)} END AS {raw_column_name(column)}"
            for column, cases in column_cases.items()
        ),
    )
    return raw_fields.withColumns(
        {
            column: parse_value(raw_column_name(column), CORE_COLUMN_TYPES[column])
            for column in column_cases
        }
    )


def suspect_records(records: DataFrame) -> DataFrame:
    """Return the records that may fail row-level validation.

    One fast-path regex per table matches records whose fields all use a common format and satisfy their
    constraints. Most records match, and so skip the much more expensive per-field validation.
    """
    fast_path_predicates = {
        table.name: rf"csv_text RLIKE r'\A{','.join(map(_fast_path_pattern, table.fields))}\z'"
        for table in CORE_TABLES
    }
    return records.where(f"NOT {case_by_table(fast_path_predicates)}")


def _fast_path_pattern(field: Field) -> str:
    if field.accepted:
        pattern = "|".join(map(re.escape, field.accepted))
    elif field.type == "string":
        pattern = rf'[^",\r\n]{{1,{field.max_length or ""}}}+'
    else:
        # The numeric patterns only guarantee a value of at least 1, so a higher minimum uses a never-matching pattern.
        pattern = (
            _FAST_PATH_PATTERNS[field.type] if (field.minimum or 0) <= 1 else "(?!)"
        )
    return f"(?:{pattern})" if field.required else f"(?:{pattern})?"


def is_unparseable(column: str) -> str:
    """Build a SQL predicate that is true when the column has raw text that failed to parse as its type."""
    return f"{raw_column_name(column)} IS NOT NULL AND {column} IS NULL"


def read_typed(records: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split data records into typed rows and rejected records with a ``reject_reason``.

    Unparseable values are never coerced to null. With ``strict``, evaluating the typed rows raises an
    error on the first unparseable record instead of filtering it out.
    """
    parse_error_cases = " ".join(
        f"WHEN {is_unparseable(column)} THEN '{column} is not a readable {data_type}'"
        for column, data_type in CORE_COLUMN_TYPES.items()
        if data_type != "string"
    )
    reason_sql = f"CASE WHEN NOT well_formed THEN 'wrong number of fields or broken quoting' {parse_error_cases} END"
    parsed, reject_candidates = (
        parse_records(df).withColumn("reject_reason", F.expr(reason_sql))
        for df in (records, suspect_records(records))
    )

    is_valid = col("reject_reason").isNull()
    parse_error = raise_error(
        format_string("record %d of %s: %s", "record_id", "table_name", "reject_reason")
    )
    valid_rows = filter_without_pushdown(
        parsed, when(is_valid, True).otherwise(parse_error) if strict else is_valid
    )
    return (
        valid_rows.select("load_date", "table_name", *CORE_COLUMN_TYPES),
        filter_without_pushdown(reject_candidates, ~is_valid).select(
            *RECORD_KEY_COLUMNS, "csv_text", "reject_reason"
        ),
    )


def select_table_rows(parsed: DataFrame, table: Table) -> DataFrame:
    """Filter parsed records to one table and select its declared columns."""
    return parsed.where(col("table_name") == table.name).select(*table.columns)
