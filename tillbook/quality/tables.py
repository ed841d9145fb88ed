"""Constraint checks and profiling for typed tables. Parquet enforces no constraints, so each is checked by a query."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit

from tillbook.operators.relational import union_all
from tillbook.quality.rules import build_violation_predicates
from tillbook.schemas import Field, Table, table_named


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Compute row count, null count, exact distinct count and maximum string length per column in one scan."""
    profile_exprs = [
        f"""named_struct(
            'column_name', '{field.name}', 'column_position', {position},
            'row_count', count(*), 'null_count', count(*) - count({field.name}),
            'distinct_count', count(DISTINCT {field.name}),
            'max_length', {f"max(length({field.name}))" if field.type == "string" else "int(NULL)"})"""
        for position, field in enumerate(table.fields, start=1)
    ]
    summary = df.selectExpr(f"array({', '.join(profile_exprs)}) AS profiles")
    return summary.select(lit(table.name).alias("table_name"), inline("profiles"))


def find_duplicate_values(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Find duplicate values of a single or composite key. Keys containing nulls are ignored."""
    key_counts = (
        df.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .agg(count("*").alias("occurrences"))
    )
    return key_counts.where("occurrences > 1")


def _find_missing_parents(
    tables: Mapping[str, DataFrame], table: Table, field: Field
) -> DataFrame:
    """Count orphan rows per missing parent id, aggregating before the join so each id is looked up once."""
    grouped = (
        tables[table.name]
        .dropna(subset=field.name)
        .groupBy(col(field.name).alias("missing_id"))
    )
    reference_counts = grouped.agg(
        count("*").alias("orphan_rows"), F.min(table.key[0]).alias("first_row_id")
    )
    parent_keys = tables[field.references].select(
        col(table_named(field.references).key[0]).alias("missing_id")
    )
    return reference_counts.join(parent_keys.distinct(), "missing_id", "left_anti")


def find_missing_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find foreign key values in the given tables that are missing from their parent tables."""
    return union_all(
        _find_missing_parents(tables, table, field).select(
            lit(table.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            "*",
        )
        for table in map(table_named, tables)
        for field in table.references
    )


def build_constraint_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per declared constraint of the given tables, with the number of rows that violate it.

    A column may have a wider type than declared; a value that does not fit the declared type violates ``type``.
    """
    reports = []
    for table in map(table_named, tables):
        checks = [_count_value_failures(tables[table.name], table)]
        for key in table.unique_keys:
            checks.append(
                _count_failures(
                    find_duplicate_values(tables[table.name], key),
                    ",".join(key),
                    "unique",
                    "occurrences",
                )
            )
        for field in table.references:
            checks.append(
                _count_failures(
                    _find_missing_parents(tables, table, field),
                    field.name,
                    "foreign_key",
                    "orphan_rows",
                )
            )
        reports.append(
            union_all(checks).selectExpr(
                f"'{table.name}' AS table_name", "*", "failed_rows = 0 AS passed"
            )
        )
    return union_all(reports)


def _count_failures(
    violations: DataFrame, column: str, rule: str, count_column: str
) -> DataFrame:
    return violations.selectExpr(
        f"'{column}' AS column_name",
        f"'{rule}' AS rule",
        f"zeroifnull(sum({count_column})) AS failed_rows",
    )


def _count_value_failures(df: DataFrame, table: Table) -> DataFrame:
    """Count violations of all value-level rules in one scan."""
    count_exprs = []
    for field in table.fields:
        predicates = build_violation_predicates(field)
        if field.type != "string":
            predicates["type"] = (
                f"{field.name} IS NOT NULL AND try_cast({field.name} AS {field.type}) IS NULL"
            )
        count_exprs += [
            f"named_struct('column_name', '{field.name}', 'rule', '{rule}', 'failed_rows', count_if({predicate}))"
            for rule, predicate in predicates.items()
        ]
    return df.selectExpr(f"array({', '.join(count_exprs)}) AS counts").select(
        inline("counts")
    )
