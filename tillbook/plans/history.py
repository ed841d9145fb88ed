"""Maintain SCD Type 2 history for the core tables, preserving the row versions that a full reload overwrites."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillbook.ingest.exports import CORE_COLUMN_TYPES
from tillbook.operators.relational import union_all
from tillbook.quality.exports import audit_exports
from tillbook.schemas import CORE_TABLES, EXPORT_RECORDS, Table
from tillbook.session import concurrently
from tillbook.sources.folders import materialize, scratch_scope
from tillbook.sources.store import TableStore, Transaction
from tillbook.sources.tables import read_landed

log = logging.getLogger(__name__)

HISTORY_FAULTS = "history_faults"

_VERSION_SCHEMA = "version_no int, valid_from date, valid_to date, end_reason string, record_id bigint"
_LAST_LOAD = "last_load"
# The history partition that holds each id's latest version. Superseded versions are written once and never rewritten.
_LATEST_PARTITION = "latest"


def history_table_name(table: Table) -> str:
    return f"{table.name}_history"


def extend_history(spark: SparkSession, exports: str, target: str) -> DataFrame:
    """Merge the loads in ``exports`` that are newer than the last applied load into the five history tables in ``target``.

    A valid record opens a new version if its id has no open version or any value differs; an existing open version is
    then closed as ``changed``. A version is closed as ``deleted`` when a load has no well-formed record with its id. An
    invalid record only confirms that its row still exists, and its faults go to ``history_faults``. Each load is one
    commit, so reruns and restarts never duplicate a version. Returns the metadata of all versions, without their values.
    """
    store = TableStore(spark, target)
    with store.transaction() as txn:
        for table in CORE_TABLES:
            if history_table_name(table) not in txn:
                txn.clear(
                    history_table_name(table),
                    StructType.fromDDL(f"{table.ddl}, {_VERSION_SCHEMA}"),
                )

    records = read_landed(spark, exports, EXPORT_RECORDS)
    if last_load := store.progress(_LAST_LOAD):
        records = records.where(col("load_date") > date.fromisoformat(last_load))
    with scratch_scope(spark):
        audit = audit_exports(records, keep=list(CORE_COLUMN_TYPES))
        # Safe to collect: there is only one row per nightly load.
        for (load_date,) in sorted(records.select("load_date").distinct().collect()):
            with store.transaction() as txn:
                load_filter = col("load_date") == load_date
                faults = txn.append(
                    HISTORY_FAULTS,
                    audit.faults.where(load_filter),
                    load_date.isoformat(),
                )
                apply_to_table = partial(
                    _apply_load,
                    txn,
                    load_date,
                    audit.records.where(load_filter),
                    faults,
                )
                concurrently(spark, apply_to_table, CORE_TABLES)
                txn.mark(_LAST_LOAD, load_date.isoformat())
            if not faults.isEmpty():
                log.warning(
                    "load %s has faulty records; see %s in %s",
                    load_date,
                    HISTORY_FAULTS,
                    store.root,
                )

    version_cols = StructType.fromDDL(_VERSION_SCHEMA).names
    return union_all(
        store.read(history_table_name(table)).selectExpr(
            f"'{table.name}' table_name", f"{table.key[0]} row_id", *version_cols
        )
        for table in CORE_TABLES
    )


def _apply_load(
    pending: Transaction,
    load: date,
    records: DataFrame,
    faults: DataFrame,
    table: Table,
) -> None:
    (key,), history_name = table.key, history_table_name(table)
    table_records = records.where(col("table_name") == table.name).dropna(subset=key)
    valid_records = table_records.join(faults, "record_id", "left_anti").select(
        key, struct(*table.columns).alias("new"), "record_id"
    )
    # A duplicate id invalidates every record that has it, so the valid and invalid ids are disjoint.
    incoming = valid_records.unionByName(
        table_records.join(faults, "record_id", "left_semi").select(key).distinct(),
        True,
    )
    existing = pending.read(history_name, [_LATEST_PARTITION]).select(
        key, struct(*table.columns).alias("values"), struct("*").alias("old")
    )
    joined = existing.join(incoming.withColumn("present", lit(True)), key, "full")

    is_open = expr("old IS NOT NULL AND old.valid_to IS NULL")
    needs_new_version = isnotnull("new") & ~(
        is_open & col("new").eqNullSafe(col("values"))
    )
    end_reason = when(is_open & needs_new_version, "changed").when(
        is_open & isnull("present"), "deleted"
    )
    closed_version = (
        col("old").withField("valid_to", lit(load)).withField("end_reason", end_reason)
    )
    old_version = when(end_reason.isNull(), col("old")).otherwise(closed_version)
    new_version = struct(
        "new.*",
        zeroifnull("old.version_no") + 1,
        lit(load),
        lit(None),
        lit(None),
        "record_id",
    )
    latest_version = when(
        needs_new_version, new_version.cast(pending.schema(history_name))
    ).otherwise(old_version)

    versions = materialize(
        joined.select(
            latest_version.alias("latest"),
            when(needs_new_version, old_version).alias("superseded"),
        )
    )
    for struct_col, partition in {
        "superseded": load.isoformat(),
        "latest": _LATEST_PARTITION,
    }.items():
        pending.append(
            history_name,
            versions.dropna(subset=struct_col).select(f"{struct_col}.*"),
            partition,
        )
