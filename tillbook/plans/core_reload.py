"""Reload the five core tables from nightly exports, either all-or-nothing or with invalid records quarantined."""

from __future__ import annotations

import logging
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillbook.ingest.exports import (
    CORE_COLUMN_TYPES,
    RECORD_KEY_COLUMNS,
    count_records,
    select_table_rows,
)
from tillbook.operators.relational import union_all
from tillbook.plans.measures import core_totals
from tillbook.quality.exports import LOAD_TABLE_KEYS, ExportAudit, audit_exports
from tillbook.schemas import CORE_TABLES, EXPORT_RECORDS, Table
from tillbook.session import concurrently, run_concurrently
from tillbook.sources.folders import materialize, scratch_scope
from tillbook.sources.store import TableStore, Transaction, by_day, get_partition_values
from tillbook.sources.tables import read_landed

log = logging.getLogger(__name__)

LOAD_LOG = "load_log"
LOAD_FAULTS = "load_faults"
QUARANTINE = "quarantine"
QUARANTINE_LOG = "quarantine_log"

_CURRENT_LOAD = "current_load"
_REJECTED_FILES = "refused_files"


def reload_core_tables(spark: SparkSession, exports: str, target: str) -> DataFrame:
    """Apply the loads in ``exports`` that are newer than the current load, oldest first.

    The five tables start empty. A valid load replaces them all in one commit, so they stay on a single load
    even if the job is interrupted. Any validation fault rejects the whole load: its faults go to ``load_faults``,
    and it is revalidated only if its files change. A load that arrives after a newer one was applied is skipped
    with a warning. Returns ``load_log``, with the outcome and resulting stored totals per load and table.
    """
    store = TableStore(spark, target)
    records = read_landed(spark, exports, EXPORT_RECORDS)
    get_fingerprints = cache(partial(_file_fingerprints, records))
    if LOAD_LOG in store:
        records = records.where(
            col("load_date").isin(_get_pending_loads(store, get_fingerprints()))
        )

    with scratch_scope(spark):
        audit, fingerprints = run_concurrently(
            spark,
            partial(audit_exports, records, list(CORE_COLUMN_TYPES)),
            get_fingerprints,
        )
        invalid_counts = audit.faults.groupBy(*LOAD_TABLE_KEYS).agg(
            count_distinct("record_id").alias("faulty_records")
        )
        record_counts = materialize(
            count_records(records)
            .join(invalid_counts, LOAD_TABLE_KEYS, "left")
            .fillna(0)
        )
        # Safe to collect: there is only one row per nightly load.
        for load_date, is_valid in sorted(
            record_counts.groupBy("load_date")
            .agg(F.sum("faulty_records") == 0)
            .collect()
        ):
            with store.transaction() as txn:
                _apply_load(txn, load_date, is_valid, audit, record_counts)
                rejected_fingerprints = txn.progress(_REJECTED_FILES, {}) | {
                    load_date.isoformat(): fingerprints[load_date]
                }
                txn.mark(_REJECTED_FILES, {} if is_valid else rejected_fingerprints)
    if LOAD_LOG not in store:
        with store.transaction() as txn:
            _init_missing_tables(txn)
            txn.clear(
                LOAD_LOG, _build_log_entries(txn, record_counts, accepted=False).schema
            )
    return store.read(LOAD_LOG)


def _file_fingerprints(records: DataFrame) -> dict[date, int]:
    """Hash each load's file metadata for change detection. The only data column read is ``load_date``."""
    file_hash = xxhash64(
        *(f"_metadata.file_{attr}" for attr in ("path", "size", "modification_time"))
    ).alias("file")
    return dict(
        records.select("load_date", file_hash)
        .groupBy("load_date")
        .agg(expr("bit_xor(DISTINCT file)"))
        .collect()
    )


def _get_pending_loads(store: TableStore, fingerprints: dict[date, int]) -> list[date]:
    current_load = store.progress(_CURRENT_LOAD, "")
    rejected_fingerprints = store.progress(_REJECTED_FILES, {})
    for load_date in sorted(map(date.isoformat, fingerprints)):
        if load_date < current_load and not store.folders(LOAD_LOG, [load_date]):
            log.warning(
                "load %s landed after the newer load %s was applied, and is left out",
                load_date,
                current_load,
            )
    return [
        load_date
        for load_date, fingerprint in fingerprints.items()
        if str(load_date) > current_load
        and rejected_fingerprints.get(str(load_date)) != fingerprint
    ]


def _init_missing_tables(txn: Transaction) -> None:
    for table in CORE_TABLES:
        if table.name not in txn:
            txn.clear(table.name, StructType.fromDDL(table.ddl))


def _apply_load(
    txn: Transaction,
    load_date: date,
    accepted: bool,
    audit: ExportAudit,
    record_counts: DataFrame,
) -> None:
    load_filter = col("load_date") == load_date
    load_id = load_date.isoformat()
    if accepted:
        records = audit.records.where(load_filter)
        concurrently(
            txn.spark,
            lambda table: txn.replace(table.name, select_table_rows(records, table)),
            CORE_TABLES,
        )
        txn.mark(_CURRENT_LOAD, load_id)
    else:
        _init_missing_tables(txn)
        txn.append(LOAD_FAULTS, audit.faults.where(load_filter), load_id)
        log.warning("load %s refused; see %s in %s", load_id, LOAD_FAULTS, txn.root)
    txn.append(
        LOAD_LOG,
        _build_log_entries(txn, record_counts.where(load_filter), accepted),
        load_id,
    )


def _build_log_entries(
    txn: Transaction, record_counts: DataFrame, accepted: bool
) -> DataFrame:
    """Build a load's log rows. A rejected load leaves the tables unchanged, so logged totals are reused to avoid a scan."""
    total_cols = ["rows_stored", "stored_value_ngn"]
    if not accepted and (current_load := txn.progress(_CURRENT_LOAD)):
        stored_totals = txn.read(LOAD_LOG, [current_load]).select(
            "table_name", *total_cols
        )
    else:
        computed_totals = union_all(
            core_totals(txn.read(table.name), table) for table in CORE_TABLES
        )
        stored_totals = computed_totals.select(
            "table_name", "row_count", "value_ngn"
        ).toDF("table_name", *total_cols)
    return stored_totals.join(record_counts, "table_name").select(
        *record_counts.columns, lit(accepted).alias("accepted"), *total_cols
    )


def load_with_quarantine(spark: SparkSession, exports: str, target: str) -> DataFrame:
    """Load the valid records of every load in ``exports`` and quarantine the rest.

    Writes the five typed tables to ``target``, partitioned by ``load_date``, plus ``quarantine`` with the raw
    text and rejection reason of each record that is invalid or has a quarantined parent. Loaded rows satisfy
    every declared constraint. Returns record counts by outcome, per load and table.
    """
    store = TableStore(spark, target)
    records = read_landed(spark, exports, EXPORT_RECORDS)
    with scratch_scope(spark), store.transaction() as txn:
        classified = _assign_quarantine_reasons(
            spark, audit_exports(records, keep=["csv_text", *CORE_COLUMN_TYPES])
        )
        outcomes = union_all(
            df.select(*RECORD_KEY_COLUMNS, "csv_text", "faulty", "reason")
            for df in classified.values()
        )
        outcome_counts = outcomes.groupBy(*LOAD_TABLE_KEYS).agg(
            count_if("faulty").alias("faulty_records"),
            expr("count_if(NOT faulty AND reason IS NOT NULL)").alias(
                "dependent_records"
            ),
            expr("count_if(reason IS NULL)").alias("rows_loaded"),
        )
        outputs = {
            table.name: classified[table.name]
            .where("reason IS NULL")
            .select("load_date", *table.columns)
            for table in CORE_TABLES
        }
        outputs[QUARANTINE] = outcomes.dropna(subset="reason")
        outputs[QUARANTINE_LOG] = (
            count_records(records)
            .join(outcome_counts, LOAD_TABLE_KEYS, "left")
            .fillna(0)
        )
        load_dates = get_partition_values(records, by_day("load_date"))
        concurrently(
            spark,
            lambda name: txn.replace_partitions(
                name, outputs[name], by_day("load_date"), load_dates
            ),
            outputs,
        )
    return store.read(QUARANTINE_LOG)


def _assign_quarantine_reasons(
    spark: SparkSession, audit: ExportAudit
) -> dict[str, DataFrame]:
    """Return each table's records with their quarantine ``reason``, if any. Parent tables are processed first."""
    # A record has at most a few faults per column, so the collected list is bounded.
    reasons = audit.faults.groupBy("record_id").agg(
        array_join(
            sort_array(collect_list(concat_ws(": ", "fault", "column_name"))), "; "
        ).alias("reason")
    )
    records = audit.records.join(materialize(reasons), "record_id", "left").withColumn(
        "faulty", isnotnull("reason")
    )
    classified: dict[str, DataFrame] = {}

    def classify_records(table: Table) -> tuple[str, DataFrame]:
        columns = [*RECORD_KEY_COLUMNS, "csv_text", *table.columns, "faulty"]
        df = records.where(col("table_name") == table.name).select(*columns, "reason")
        for field in table.references:
            valid_parents = classified[field.references].where("reason IS NULL")
            parent_keys = valid_parents.selectExpr(
                "load_date", field.name, "true AS loaded"
            )
            orphan_reason = when(isnull("loaded"), f"parent set aside: {field.name}")
            df = df.join(parent_keys, ["load_date", field.name], "left")
            df = df.select(*columns, coalesce("reason", orphan_reason).alias("reason"))
        return table.name, materialize(df)

    while remaining_tables := [
        table for table in CORE_TABLES if table.name not in classified
    ]:
        ready_tables = [
            table
            for table in remaining_tables
            if all(field.references in classified for field in table.references)
        ]
        classified.update(concurrently(spark, classify_records, ready_tables))
    return classified
