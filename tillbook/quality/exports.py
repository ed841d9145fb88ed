"""Data quality checks for nightly exports. Each load is validated independently, using database constraint semantics.

A malformed record gets only a ``shape`` violation and is excluded from all other checks, including parent lookups.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    zeroifnull,
)

from tillbook.ingest.exports import (
    CORE_COLUMN_TYPES,
    RECORD_KEY_COLUMNS,
    count_records,
    is_unparseable,
    parse_records,
    case_by_table,
    suspect_records,
    raw_column_name,
)
from tillbook.operators.relational import filter_without_pushdown, join_skewed_summary
from tillbook.quality.rules import build_violation_predicates
from tillbook.schemas import CORE_TABLES, Field, Table
from tillbook.session import run_concurrently
from tillbook.sources.folders import materialize

RECORD_VIOLATION_TYPES = (
    "shape",
    "not_null",
    "type",
    "length",
    "accepted_values",
    "range",
)
ALL_VIOLATION_TYPES = (*RECORD_VIOLATION_TYPES, "unique", "foreign_key")

LOAD_TABLE_KEYS = ["load_date", "table_name"]

_PARENT_NAMES = {
    field.references for table in CORE_TABLES for field in table.references
}
_PARENT_TABLES = [table for table in CORE_TABLES if table.name in _PARENT_NAMES]
_CHILD_TABLES = [table for table in CORE_TABLES if table.references]
_KEY_COLUMNS = [column for table in CORE_TABLES for (column,) in table.unique_keys]
# Keys are shuffled as a column index and a numeric id. Only emails need key_text.
_JOIN_KEYS = ["load_date", "key_column", "key_id", "key_text"]


def _field_checks(field: Field) -> dict[str, str]:
    """Return a parsed field's violation predicates. Unparseable text violates ``type`` rather than ``not_null``."""
    predicates = build_violation_predicates(field)
    if field.required:
        predicates["not_null"] = f"{raw_column_name(field.name)} IS NULL"
    if field.type != "string":
        predicates["type"] = is_unparseable(field.name)
    return predicates


def _violation_struct_sql(column: str, violation_type: str, value_expr: str) -> str:
    return f"named_struct('column_name', '{column}', 'fault', '{violation_type}', 'bad_value', {value_expr})"


def _table_violation_exprs(table: Table, violation_types: Collection[str]) -> list[str]:
    return [
        f"if({predicate}, {_violation_struct_sql(field.name, violation_type, raw_column_name(field.name))}, NULL)"
        for field in table.fields
        for violation_type, predicate in _field_checks(field).items()
        if violation_type in violation_types
    ]


def _record_violations_array(violation_types: Collection[str]) -> Column:
    """Build an array of a parsed record's violations of the given types; null or empty if there are none."""
    exprs_by_table = {
        table.name: _table_violation_exprs(table, violation_types)
        for table in CORE_TABLES
    }
    fields_sql = case_by_table(
        {
            name: f"array({', '.join(exprs)})"
            for name, exprs in exprs_by_table.items()
            if exprs
        }
    )
    shape_sql = (
        f"array({_violation_struct_sql('*', 'shape', 'csv_text')})"
        if "shape" in violation_types
        else "NULL"
    )
    return expr(f"if(well_formed, array_compact({fields_sql}), {shape_sql})")


def find_record_violations(
    records: DataFrame, violation_types: Collection[str] = RECORD_VIOLATION_TYPES
) -> DataFrame:
    """Return record-level violations, one row per record, column and ``fault``, with the raw text as ``bad_value``."""
    tables = [
        table
        for table in CORE_TABLES
        if "shape" in violation_types or _table_violation_exprs(table, violation_types)
    ]
    candidates = parse_records(suspect_records(records), tables)
    return candidates.select(
        *RECORD_KEY_COLUMNS, inline(_record_violations_array(violation_types))
    )


def _key_occurrence_sql(column: str, is_reference: bool) -> str:
    is_string = CORE_COLUMN_TYPES[column] == "string"
    fields = {
        "key_column": f"{_KEY_COLUMNS.index(column)}Y",
        "key_id": f"nvl2({column}, 0L, NULL)" if is_string else column,
        "key_text": column if is_string else "''",
        "is_reference": is_reference,
    }
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def _extract_key_occurrences(
    parsed: DataFrame, tables: Sequence[Table], own: bool = True, referring: bool = True
) -> DataFrame:
    """Return one row for each parseable unique key (``own``) or foreign key (``referring``) in a record.

    Unique key columns have distinct names, and a foreign key is named after the key it references. The
    column and its value therefore identify a key on both sides, so all key checks can share one shuffle.
    """
    exprs_by_table = {}
    for table in tables:
        unique_keys = [
            _key_occurrence_sql(column, is_reference=False)
            for (column,) in table.unique_keys
            if own
        ]
        foreign_keys = [
            _key_occurrence_sql(field.name, is_reference=True)
            for field in table.references
            if referring
        ]
        exprs_by_table[table.name] = f"array({', '.join(unique_keys + foreign_keys)})"
    occurrences = parsed.selectExpr(
        *RECORD_KEY_COLUMNS, f"inline({case_by_table(exprs_by_table)})"
    ).dropna(subset="key_id")
    decoded_columns = {
        "column_name": lit(_KEY_COLUMNS)[col("key_column")],
        "key_value": expr("if(key_text = '', string(key_id), key_text)"),
    }
    return occurrences.withColumns(decoded_columns)


def find_duplicate_keys(records: DataFrame) -> DataFrame:
    """Find duplicate ids and emails within each load and table. Ids are compared numerically."""
    occurrences = _extract_key_occurrences(
        parse_records(records), CORE_TABLES, referring=False
    )
    key_counts = occurrences.groupBy(*LOAD_TABLE_KEYS, "column_name", "key_value").agg(
        count("*").alias("occurrences"), F.min("record_id").alias("first_record_id")
    )
    return key_counts.where("occurrences > 1")


def find_orphan_records(records: DataFrame) -> DataFrame:
    """Find foreign keys with no well-formed parent record in the same load. Violations do not cascade."""
    foreign_keys = _extract_key_occurrences(
        parse_records(records, _CHILD_TABLES), _CHILD_TABLES, own=False
    )
    parent_keys = _extract_key_occurrences(
        parse_records(records, _PARENT_TABLES), _PARENT_TABLES, referring=False
    )
    orphans = join_skewed_summary(
        foreign_keys,
        parent_keys.select(*_JOIN_KEYS).distinct(),
        _JOIN_KEYS,
        "left_anti",
    )
    return orphans.select(
        *RECORD_KEY_COLUMNS,
        "column_name",
        col("key_value").cast("bigint").alias("missing_id"),
    )


@dataclass(frozen=True)
class ExportAudit:
    """Audit result: typed data ``records``, and ``faults`` with one row per record, column and violation type."""

    records: DataFrame
    faults: DataFrame


def audit_exports(records: DataFrame, keep: Sequence[str] = ()) -> ExportAudit:
    """Run all eight check types. The audited records contain the key columns and the columns in ``keep``.

    Each record is parsed once; the key checks then read a few columns of the materialized result.
    """

    def check_keys() -> tuple[DataFrame, DataFrame]:
        parsed = parse_records(records).select(
            *RECORD_KEY_COLUMNS, *dict.fromkeys([*_KEY_COLUMNS, *keep])
        )
        # Partition when extra columns are kept, since those callers read one load or table at a time.
        typed_records = materialize(
            parsed, partition_by=LOAD_TABLE_KEYS if keep else ()
        )
        return typed_records, materialize(_find_key_violations(typed_records))

    (typed_records, key_violations), record_violations = run_concurrently(
        records.sparkSession,
        check_keys,
        lambda: materialize(find_record_violations(records)),
    )
    return ExportAudit(typed_records, record_violations.unionByName(key_violations))


def _find_key_violations(typed_records: DataFrame) -> DataFrame:
    """Find every occurrence of a duplicate key and every foreign key with no parent record."""
    occurrences = _extract_key_occurrences(typed_records, CORE_TABLES)
    key_counts = occurrences.groupBy(*_JOIN_KEYS).agg(
        expr("count_if(NOT is_reference)").alias("holders")
    )
    invalid_keys = materialize(
        key_counts.where("holders <> 1").selectExpr(
            *_JOIN_KEYS, "holders = 0 AS is_reference"
        )
    )
    return occurrences.join(invalid_keys, invalid_keys.columns, "left_semi").selectExpr(
        *RECORD_KEY_COLUMNS,
        "column_name",
        "if(is_reference, 'foreign_key', 'unique') AS fault",
        "key_value AS bad_value",
    )


def summarise_violations(records: DataFrame) -> DataFrame:
    """Count failed records per load, core table and violation type, and flag whether the whole load passed."""
    grouped_violations = audit_exports(records).faults.groupBy(
        *LOAD_TABLE_KEYS, "fault"
    )
    failure_counts = grouped_violations.agg(
        count_distinct("record_id").alias("failed_records")
    )
    checks = count_records(records).withColumn(
        "fault", explode(lit(list(ALL_VIOLATION_TYPES)))
    )
    passed = isnull("failed_records")
    return checks.join(failure_counts, [*LOAD_TABLE_KEYS, "fault"], "left").select(
        *LOAD_TABLE_KEYS,
        "fault",
        "records_read",
        zeroifnull("failed_records").alias("failed_records"),
        passed.alias("passed"),
        bool_and(passed).over(Window.partitionBy("load_date")).alias("load_passed"),
    )


def count_changes_between_loads(records: DataFrame) -> DataFrame:
    """Count inserted, deleted, changed and unchanged ids per table between consecutive loads.

    Only parseable records with an id are counted, deduplicated by keeping the highest ``record_id`` per id.
    Typed values are compared, so differences in quoting and number formatting are ignored.
    """
    loads = count_records(records).select(*LOAD_TABLE_KEYS)
    load_window = Window.partitionBy("table_name").orderBy("load_date")
    loads = loads.withColumn("previous_load_date", lag("load_date").over(load_window))

    row_id = expr(case_by_table({table.name: table.key[0] for table in CORE_TABLES}))
    has_parse_error = expr(
        " OR ".join(is_unparseable(column) for column in CORE_COLUMN_TYPES)
    )
    parseable_records = filter_without_pushdown(
        parse_records(records), row_id.isNotNull() & ~has_parse_error
    )
    versions = parseable_records.groupBy(
        "table_name", row_id.alias("row_id"), "load_date"
    ).agg(max_by(struct(*CORE_COLUMN_TYPES), "record_id").alias("content"))
    # An id has at most one version per load.
    version_window = Window.partitionBy("table_name", "row_id").orderBy("load_date")
    comparisons = versions.select(
        *LOAD_TABLE_KEYS,
        lag("load_date").over(version_window).alias("last_seen"),
        lag("content").over(version_window).eqNullSafe(col("content")).alias("same"),
    )
    comparison_counts = loads.join(
        comparisons.groupBy(*comparisons.columns).count(), LOAD_TABLE_KEYS, "left"
    )
    id_counts = comparison_counts.groupBy(*loads.columns).agg(
        expr("zeroifnull(sum(count))").alias("ids"),
        expr("sum(if(last_seen = previous_load_date, count, 0))").alias("kept"),
        expr("sum(if(last_seen = previous_load_date AND same, count, 0))").alias(
            "unchanged"
        ),
    )
    summary = id_counts.withColumn("previous_ids", lag("ids").over(load_window)).dropna(
        subset="previous_load_date"
    )
    return summary.selectExpr(
        *loads.columns,
        "ids - kept AS inserted",
        "previous_ids - kept AS deleted",
        "kept - unchanged AS changed",
        "unchanged",
    )
